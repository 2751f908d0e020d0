"""Readers for CSV, Parquet, Delta and catalog tables, and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableworks.sinks.files import csv_options


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             infer: bool = False, header: bool = True, sep: str = ",",
             null_value: str | None = None, recursive: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV files of one layout.

    With ``schema`` the types are declared (no inference pass); with
    ``infer`` they are inferred from the data (one extra scan); otherwise every
    column is a string named by the header.  Without ``multi_line`` a large
    file is split between tasks; that suits data without line breaks in values.
    """
    reader = spark.read.options(**csv_options(null_value, header, sep, multi_line))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a Parquet, Delta, ORC or JSON folder with its stored types."""
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except Exception as exc:
        if fmt == "delta" and "DATA_SOURCE_NOT_FOUND" in str(exc):
            raise RuntimeError("format 'delta' needs the Delta Lake connector on the classpath") from exc
        raise


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """A folder's files as a table ``path, length, modified_at``, content never read.

    Only the listing columns are selected, so the binary file source prunes
    ``content`` and opens no file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", F.col("modificationTime").alias("modified_at"))


def name_matches(path_col, patterns: list[str]):
    """True when the file name (text after the last '/') ends with one of the
    extensions in ``patterns`` (such as ``.csv``), case ignored."""
    name = F.lower(F.substring_index(path_col, "/", -1))
    cond = None
    for ext in patterns:
        hit = name.endswith(ext.lower())
        cond = hit if cond is None else (cond | hit)
    return cond
