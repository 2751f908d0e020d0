"""Files landed in a folder or stored as rows (``path, modified_at, content``):
plain CSV files and zip archives of CSV members, decoded inside tasks.

Archives do not split, so parallelism is one task slice per file; each file
is parsed with the streaming ``csv`` module and emitted in bounded chunks, so
a file's rows never have to sit in memory as one table.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.sources.files import name_matches
from tableworks.sources.headers import ColumnType, parse_csv_texts
from tableworks.session import ship_by_value

ship_by_value(__name__)

MONTH_HEADER = re.compile(r"^\s*[0-9]{4}-[0-9]{2}\s*$")
CELL_SCHEMA = "path string, member string, modified_at timestamp, region_id bigint, month_text string, value bigint"
_CHUNK = 50_000


def csv_members(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    """``(member, bytes)`` of each CSV inside a file: the file itself for
    ``.csv`` (member ``""``), every ``.csv`` member for ``.zip``."""
    lower = path.lower()
    if lower.endswith(".csv"):
        yield "", content
    elif lower.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir() and info.filename.lower().endswith(".csv"):
                    yield info.filename, zf.read(info)


def _int_or_none(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    if t in ("", "NA"):
        return None
    try:
        return int(t)
    except ValueError:
        try:
            f = float(t)
        except ValueError:
            return None
        return int(f) if f.is_integer() else None


def month_cells(path: str, member: str, modified_at, data: bytes, id_column: str = "region_id") -> Iterator[list]:
    """One ``[path, member, modified_at, region_id, month_text, value]`` per
    row and month column of a wide monthly CSV (columns named ``yyyy-MM``)."""
    reader = csv.reader(io.StringIO(data.decode("utf-8-sig", errors="replace")))
    header = next(reader, None)
    if not header:
        return
    names = [h.strip() for h in header]
    if id_column not in names:
        return
    id_at = names.index(id_column)
    months = [(i, names[i]) for i, h in enumerate(header) if MONTH_HEADER.match(h)]
    for rec in reader:
        if not rec or id_at >= len(rec):
            continue
        region = _int_or_none(rec[id_at])
        if region is None:
            continue
        for i, month in months:
            if i < len(rec):
                yield [path, member, modified_at, region, month, _int_or_none(rec[i])]


def landed_month_cells(files: DataFrame) -> DataFrame:
    """Long candidates ``path, member, modified_at, region_id, month_text, value``
    from every ``.csv`` file and ``.csv`` zip member among ``files``."""
    wanted = files.filter(name_matches(F.col("path"), [".csv", ".zip"])).select("path", "modified_at", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["path", "member", "modified_at", "region_id", "month_text", "value"]
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                chunk = []
                for member, data in csv_members(row.path, bytes(row.content)):
                    for cell in month_cells(row.path, member, row.modified_at, data):
                        chunk.append(cell)
                        if len(chunk) >= _CHUNK:
                            yield pd.DataFrame(chunk, columns=cols).astype({"value": "Int64", "region_id": "Int64"})
                            chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=cols).astype({"value": "Int64", "region_id": "Int64"})

    # One file per task slice: a file is the unit of work that cannot split.
    n = files.sparkSession.sparkContext.defaultParallelism
    return wanted.repartition(n, "path").mapInPandas(run, CELL_SCHEMA)


def landed_cells(files: DataFrame) -> DataFrame:
    """Every cell of the CSV files and CSV zip members among ``files`` as text, under its column's name in the header.

    Returns ``path, modified_at, member, column_name, cell``.  A NULL cell
    stands for the header itself, and a NULL column for the file, so that files
    without rows or without any CSV count too.  Cells beyond the header have no
    column; bytes that are no UTF-8 become U+FFFD.
    """
    names = ["path", "modified_at", "member", "column_name", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for row in (row for batch in batches for row in batch.to_pylist()):
            def cells(member: str | None, columns: list, values: list) -> pa.RecordBatch:
                n = len(values)
                return pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * n, pa.string()), pa.array([row["modified_at"]] * n, pa.timestamp("us", "UTC")), pa.array([member] * n, pa.string()),
                     pa.array(columns, pa.string()), pa.array(values, pa.string())], names=names)

            yield cells(None, [None], [None])
            for member, data in csv_members(row["path"], row["content"]):
                records = csv.reader(io.StringIO(data.decode("utf-8-sig", errors="replace"), newline=""))
                header = next(records, [])
                yield cells(member, header, [None] * len(header))
                while some := list(itertools.islice(records, max(1, _CHUNK // max(1, len(header))))):
                    pairs = [pair for record in some for pair in zip(header, record)]
                    yield cells(member, [name for name, _ in pairs], [cell for _, cell in pairs])

    # One file per task slice, as for month cells.
    n = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("path", "modified_at", "content").repartition(n, "path")
            .mapInArrow(run, "path string, modified_at timestamp, member string, column_name string, cell string"))


def read_landed_folder(spark, path: str, recursive: bool = True) -> DataFrame:
    """Files of a landing folder as rows ``path, modified_at, content``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
            .select("path", F.col("modificationTime").alias("modified_at"), "content"))


def zipped_csv_texts(files: DataFrame) -> DataFrame:
    """The CSV members of the zip archives among ``files``: ``path, member, body``.

    One archive is one unit of work: zip files do not split.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                for member, data in csv_members(row.path, bytes(row.content)):
                    yield pd.DataFrame([[row.path, member, data.decode("utf-8-sig")]], columns=["path", "member", "body"])

    zips = files.filter(name_matches(F.col("path"), [".zip"])).select("path", "content")
    n = files.sparkSession.sparkContext.defaultParallelism
    return zips.repartition(n, "path").mapInPandas(run, "path string, member string, body string")


def read_zipped_csv(files: DataFrame, column_type: ColumnType | None = None) -> DataFrame:
    """Every record of the CSV members of the zip archives among ``files``, after
    ``path`` and ``member``, with all columns that any member's header names."""
    return parse_csv_texts(zipped_csv_texts(files), column_type)
