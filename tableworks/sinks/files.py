"""Writers for CSV, Parquet, Delta and catalog tables, and dataset copies."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.reshape import qcol
from tableworks.session import DEFAULT_SCHEMA, ensure_schema, work_path

# CSV options that make a write lossless when read back with the same options:
# no trimming, RFC 4180 quote doubling, and an explicit null marker.
LOSSLESS_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


#: Folders that this process has written; only these are ever replaced.
_written: set[str] = set()


def save(df: DataFrame, path: str, fmt: str, mode: str, options: dict[str, str] | None = None,
         partition_by: list[str] | None = None) -> None:
    """Write a folder.  ``overwrite`` replaces what this process wrote there
    before; a folder from elsewhere is left alone and makes the write fail."""
    if mode == "overwrite" and path not in _written:
        mode = "errorifexists"
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
    if mode == "errorifexists":
        _written.add(path)


def csv_options(null_value: str | None = None, header: bool = True, sep: str = ",",
                multi_line: bool = True) -> dict[str, str]:
    opts = dict(LOSSLESS_CSV, header=str(header).lower(), sep=sep, multiLine=str(multi_line).lower())
    if null_value is not None:
        opts["nullValue"] = null_value
    return opts


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text value has a line break, so that its CSV file can only be read as a whole."""
    texts = [qcol(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return not df.filter(F.concat_ws("", *texts).rlike(r"[\r\n]")).isEmpty()


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
              null_value: str | None = None, single_file: bool = False) -> str:
    """Write a CSV folder.

    ``single_file`` produces one part file (for a download).  All tasks first
    store their rows in compressed columns, in the shared folder; one task then
    reads these, which are much smaller than the rows, and writes the file.
    """
    if single_file:
        staged = work_path(df.sparkSession, "single_file")
        df.write.option("compression", "zstd").parquet(staged)
        df = df.sparkSession.read.schema(df.schema).parquet(staged).coalesce(1)
    save(df, path, "csv", mode, csv_options(null_value, header))
    return path


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    """Write a Parquet, Delta, ORC or JSON folder (default: replace what this process wrote there)."""
    try:
        save(df, path, fmt, mode, partition_by=partition_by)
    except Exception as exc:
        if fmt == "delta" and "DATA_SOURCE_NOT_FOUND" in str(exc):
            raise RuntimeError("format 'delta' needs the Delta Lake connector on the classpath") from exc
        raise
    return path


def write_table(df: DataFrame, name: str, schema: str = DEFAULT_SCHEMA, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Create the schema if missing, then replace (or append to) ``schema.name``.

    Safe to rerun.  Every replacement gets a folder of its own, so a reader of
    the version before it can finish; remove old folders by age.  Returns the
    qualified table name.
    """
    ensure_schema(df.sparkSession, schema)
    full = f"`{schema}`.`{name}`"
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("path", work_path(df.sparkSession, "tables", name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full)
    df.sparkSession.catalog.refreshTable(full)
    return full


@dataclass(frozen=True)
class Sink:
    """Where a copy goes: a format, a path and writer options."""

    fmt: str
    path: str
    options: dict[str, str] = field(default_factory=dict)
    mode: str = "overwrite"


def copy_dataset(source: DataFrame, sink: Sink | None) -> str:
    """Copy a dataset's rows to a sink of any format.  A sink is required."""
    if sink is None:
        raise ValueError("copy_dataset needs a sink; refusing to read without writing")
    save(source, sink.path, sink.fmt, sink.mode, sink.options)
    return sink.path
