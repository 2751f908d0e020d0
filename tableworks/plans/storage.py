"""Storage round trips and dataset copies that prove themselves by reading back.

Outputs go below the session's shared folder (``spark.checkpoint.dir``), one
fresh folder per call, so reruns never collide and no local scratch space is
used on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.session import load_table, work_path
from tableworks.sinks.files import Sink, copy_dataset, csv_options, write_csv, write_dataset
from tableworks.sources.files import read_csv, read_dataset

NULL_MARKER = "\\N"


def csv_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the roster as CSV (header, null marker, no trimming) and read it
    back with its declared schema; the rows come back unchanged."""
    roster = load_table(spark, data_dir, "roster")
    out_path = out_path or work_path(spark, "csv_round_trip")
    write_csv(roster, out_path, header=True, mode="overwrite", null_value=NULL_MARKER)
    return read_csv(spark, out_path, schema=roster.schema, null_value=NULL_MARKER)


def parquet_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Replace a Parquet folder with the wide gradebook and read it back."""
    grades = load_table(spark, data_dir, "grades")
    out_path = out_path or work_path(spark, "parquet_round_trip")
    write_dataset(grades, out_path, "parquet", mode="overwrite")
    return read_dataset(spark, out_path, "parquet")


def delta_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the gradebook to a Delta path twice (the second replaces the
    first) and read the current snapshot.  Needs the Delta Lake connector."""
    grades = load_table(spark, data_dir, "grades")
    out_path = out_path or work_path(spark, "delta_round_trip")
    write_dataset(grades, out_path, "delta", mode="overwrite")
    write_dataset(grades, out_path, "delta", mode="overwrite")
    return read_dataset(spark, out_path, "delta")


def dataset_copy(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Copy the stored API responses to a CSV folder and read the copy back
    with the source's schema to prove it."""
    source = load_table(spark, data_dir, "api_responses")
    out_path = out_path or work_path(spark, "dataset_copy")
    copy_dataset(source, Sink("csv", out_path, csv_options(NULL_MARKER)))
    return read_csv(spark, out_path, schema=source.schema, null_value=NULL_MARKER)


CSV_ROUND_TRIP_SQL = "SELECT * FROM roster"
PARQUET_ROUND_TRIP_SQL = "SELECT * FROM grades"
DATASET_COPY_SQL = "SELECT * FROM api_responses"
