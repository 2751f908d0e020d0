"""CSV files of different layouts read as one table, matched by header name.

Every column that any file has is in the result; a file that lacks it gives
NULL there.  Columns stand in the order in which the longest headers list them.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.profile import empty_columns
from tableworks.operators.reshape import qcol
from tableworks.session import ship_by_value
from tableworks.sources.files import read_csv

ship_by_value(__name__)

#: The SQL type of a column, by its name.
ColumnType = Callable[[str], str]
_CHUNK = 20_000


def split_header(line: str) -> list[str]:
    """The column names of a header line, without a byte order mark and outer spaces."""
    return [name.strip() for name in next(csv.reader([line.removeprefix("﻿").rstrip("\r\n")]), [])]


def all_columns(headers: list[list[str]]) -> list[str]:
    """Every name of the headers once, those of long headers first and months in order among themselves.

    Names that differ only in case are one, in the spelling that comes first.
    """
    found: dict[str, str] = {}
    for header in sorted(headers, key=lambda h: (-len(h), h)):
        for name in header:
            found.setdefault(name.lower(), name)
    names = list(found.values())
    months = iter(sorted(filter(is_month, names)))
    return [next(months) if is_month(name) else name for name in names]


def distinct_names(names: list[str]) -> list[str]:
    """The names of one header; one that comes up again, in any case, gets its place added."""
    return [f"{name}_{place}" if name.lower() in map(str.lower, names[:place]) else name for place, name in enumerate(names)]


def is_month(name: str) -> bool:
    """True for a column name of the form ``yyyy-MM``."""
    return len(name) == 7 and name[4] == "-" and name[:4].isdigit() and name[5:].isdigit()


def first_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files below ``path`` by their first line."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
             .filter("at = 0").withColumn("place", F.monotonically_increasing_id()))
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "place").alias("line")).collect():
        found.setdefault(row["line"], []).append(row["file"])
    return found


def common_type(types: list[T.DataType]) -> T.DataType:
    """The narrowest type that holds values of all ``types``; text if they have nothing else in common."""
    kinds = {*types}
    if len(kinds) == 1:
        return kinds.pop()
    whole = (T.IntegerType(), T.LongType())
    if kinds <= {*whole}:
        return T.LongType()
    return T.DoubleType() if kinds <= {*whole, T.DoubleType()} else T.StringType()


def read_csv_by_header(spark: SparkSession, path: str, column_type: ColumnType | None = None, infer: bool = False,
                       null_value: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read all CSV files below ``path``, however their headers differ.

    Columns are text unless ``column_type`` names their types or ``infer`` finds
    them in the data.  Files with equal headers are read together.  Set
    ``multi_line`` only for data with line breaks inside quotes: such files
    can't be split between tasks.
    """
    groups = [(split_header(line), files) for line, files in first_lines(spark, path).items()]
    if not groups:
        return spark.createDataFrame([], T.StructType())

    def read(names: list[str], files: list[str], types: dict[str, T.DataType] | None) -> DataFrame:
        schema = types and T.StructType([T.StructField(name, types[name]) for name in names])
        return read_csv(spark, files, schema=schema, infer=infer and types is None, null_value=null_value,
                        multi_line=multi_line)

    groups = [(distinct_names(names), files) for names, files in groups]
    columns, types = all_columns([names for names, _ in groups]), {}
    spelling = {name.lower(): name for name in columns}
    groups = [([spelling[name.lower()] for name in names], files) for names, files in groups]
    if column_type:
        types = {name: T.StructType.fromDDL(f"c {column_type(name)}")["c"].dataType for name in columns}
    elif infer:
        seen: dict[str, list[T.DataType]] = {}
        for names, files in groups:
            rows = read(names, files, None).toDF(*names)
            # Spark calls a column text if it has no value here; other files then say what it is.
            texts = rows.select(*[qcol(field.name) for field in rows.schema if field.dataType == T.StringType()])
            empty = {*empty_columns(texts)} if rows.take(1) else {*names}
            for name, field in zip(names, rows.schema):
                seen.setdefault(name, []).extend([] if name in empty else [field.dataType])
        types = {name: common_type(kinds) if kinds else T.StringType() for name, kinds in seen.items()}
    else:
        types = dict.fromkeys(columns, T.StringType())
    parts = [read(names, files, types) for names, files in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*map(qcol, columns))


def parse_csv_texts(texts: DataFrame, column_type: ColumnType | None = None,
                    null_values: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """One row per record of the CSV file in each row's ``body``; the other columns come first.

    Columns are found by header name over all bodies.  Values that don't fit the
    type that ``column_type`` gives them become NULL; without it all are text.
    """
    keys = [name for name in texts.columns if name != "body"]
    head = F.regexp_extract("body", "^[^\\n]*", 0)
    names = all_columns([distinct_names(split_header(row[0])) for row in texts.select(head).distinct().collect() if row[0]])
    places = {name.lower(): place for place, name in enumerate(names)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                records = csv.reader(io.StringIO((row["body"] or "").removeprefix("﻿"), newline=""))
                own = [places[name.lower()] for name in distinct_names([name.strip() for name in next(records, [])])]
                chunk = []
                for record in records:
                    cells = [None] * len(names)
                    for place, cell in zip(own, record):
                        cells[place] = None if cell in null_values else cell
                    if record:
                        chunk.append([*(row[key] for key in keys), cells])
                    if len(chunk) == _CHUNK:
                        yield pd.DataFrame(chunk, columns=[*keys, "_cells"])
                        chunk = []
                yield pd.DataFrame(chunk, columns=[*keys, "_cells"])

    schema = T.StructType([texts.schema[key] for key in keys]).add("_cells", T.ArrayType(T.StringType()))
    cells = texts.mapInPandas(run, schema)
    typed = [F.col("_cells")[place].try_cast(column_type(name) if column_type else "string").alias(name)
             for place, name in enumerate(names)]
    return cells.select(*map(qcol, keys), *typed)
