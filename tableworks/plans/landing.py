"""Profiles of landed CSV files that grow with the files.

Each file is read once and leaves a summary per column: exact counts and
range, a sketch of its distinct texts and one of its numbers.  Summaries of any
number of files combine in any order, so a profile of all files costs as much
as reading the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import DEFAULT_SCHEMA, durable_path, ensure_schema, load_table, read_stored, scoped_name
from tableworks.sources.files import name_matches
from tableworks.sources.landed import landed_cells

#: Texts that stand for a missing value.
MISSING = ("", "NA")
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
#: The distinct sketch has 2^14 registers: its standard error is 0.8 %.
DISTINCT_BITS = 14
#: Size of the quantile sketch: 99 of 100 ranks are off by less than 0.4 %.
QUANTILE_SIZE = 1_000
SUMMARY = ("path string, modified_at timestamp, member string, column_name string, present bigint, missing bigint, texts binary, "
           "numbers bigint, min double, max double, quantiles binary")


def summaries(cells: DataFrame) -> DataFrame:
    """One summary per file, member and column; one without a column says that the file has been read."""
    missing = F.col("cell").isin(*MISSING)
    text = F.when(~missing, F.col("cell"))
    number = F.when(F.col("cell").rlike(DECIMAL), F.col("cell").try_cast("double"))
    return cells.groupBy("path", "modified_at", "member", "column_name").agg(
        F.count(text).alias("present"), F.count_if(missing).alias("missing"), F.hll_sketch_agg(text, DISTINCT_BITS).alias("texts"),
        F.count(number).alias("numbers"), F.min(number).alias("min"), F.max(number).alias("max"),
        F.kll_sketch_agg_double(number, QUANTILE_SIZE).alias("quantiles"))


def combined(stored: DataFrame) -> DataFrame:
    """The profile of all files together, from their summaries."""
    quantile = lambda share: F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(share)))
    counted = F.when(F.col("numbers") > 0, F.col("quantiles"))
    return (stored.filter("column_name IS NOT NULL").groupBy("column_name").agg(
        F.count("*").alias("files"), F.sum("present").alias("present"), F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("distinct_approx"), F.sum("numbers").alias("numbers"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double(counted).alias("quantiles"))
        .select("column_name", "files", "present", "missing", "distinct_approx", "numbers", "min", "max",
                quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")))


def profile_files(files: DataFrame, table: str) -> DataFrame:
    """Profile the columns of all CSV files and CSV zip members among ``files`` (``path, modified_at, content``).

    Only files without a summary in the stored ``table`` are read.  A file that
    has been modified counts as new, and summaries of files that are no longer
    there are left out.
    """
    spark, full = files.sparkSession, f"`{DEFAULT_SCHEMA}`.`{table}`"
    ensure_schema(spark)
    if not spark.catalog.tableExists(f"{DEFAULT_SCHEMA}.{table}"):
        spark.catalog.createTable(full, path=durable_path(spark, "tables", table), source="parquet", schema=spark.createDataFrame([], SUMMARY).schema)
    version = ["path", "modified_at"]
    listed = files.filter(name_matches(F.col("path"), [".csv", ".zip"]))
    new = listed.join(read_stored(spark, full).select(*version).distinct(), version, "left_anti")
    summaries(landed_cells(new)).write.insertInto(full)
    # A file that two runs read at the same time has two equal summaries.
    stored = read_stored(spark, full).dropDuplicates([*version, "member", "column_name"])
    return combined(stored.join(listed.select(*version), version, "left_semi"))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of all landed CSV files, with a table of summaries per input folder."""
    return profile_files(load_table(spark, data_dir, "landed_files"), scoped_name("file_summaries", data_dir))
