"""Monthly metro-area counts landed as CSV files and zip archives.

Later files restate earlier ones, so the merged table keeps, per (region,
month), the value from the newest file (then the greater path, member name and
value).  A rerun with the same files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tableworks.functions.scalars import month_start
from tableworks.operators.latest import latest_by
from tableworks.operators.profile import drop_empty_columns
from tableworks.session import DEFAULT_SCHEMA, load_table, materialize, read_stored, scoped_name
from tableworks.sinks.files import write_table
from tableworks.sinks.tables import NewestTable
from tableworks.sources.files import name_matches
from tableworks.sources.headers import is_month, parse_csv_texts
from tableworks.sources.landed import landed_month_cells, read_zipped_csv

KEY = ["region_id", "month"]
ORDER = ["modified_at", "path", "member", "sales_count"]


def candidates(files: DataFrame) -> DataFrame:
    """Every (region, month, value) a landed file states, with its provenance."""
    cells = landed_month_cells(files)
    return cells.select("region_id", month_start("month_text").alias("month"),
                        F.col("value").alias("sales_count"), "modified_at", "path", "member")


def counts_table(spark: SparkSession, name: str) -> NewestTable:
    """The stored region-month table, created if missing."""
    columns = "region_id bigint, month date, modified_at timestamp, path string, member string, sales_count bigint"
    return NewestTable(spark, name, columns, KEY, ORDER)


def reported(table: NewestTable) -> DataFrame:
    return table.current().select("region_id", "month", "sales_count", "modified_at")


def manifest(files: DataFrame) -> DataFrame:
    """Data files (``*.csv``, ``*.zip``, case ignored, any depth) without their content."""
    return files.filter(name_matches(F.col("path"), [".csv", ".zip"])).select("path", "length", "modified_at")


def metro_counts_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every landed file's counts into the stored region-month table
    (by default one table per input folder)."""
    counts = counts_table(spark, table or scoped_name("metro_counts", data_dir))
    counts.merge(candidates(load_table(spark, data_dir, "landed_files")))
    return reported(counts)


def yearly_growth(counts: DataFrame) -> DataFrame:
    """Each region's sales in the twelve months up to every month, and their ratio to the twelve before.

    Calendar months count: a total that spans a month without a count is NULL.
    """
    at = W.partitionBy("region_id").orderBy("n")
    year = at.rangeBetween(-11, 0)
    total = F.when(F.count("sales_count").over(year) == 12, F.sum("sales_count").over(year))
    totals = (counts.withColumn("n", 12 * F.year("month") + F.month("month")).withColumn("year_total", total)
              .withColumn("before", F.max("year_total").over(at.rangeBetween(-12, -12))))
    growth = F.when(F.col("before") != 0, F.col("year_total") / F.col("before"))
    return totals.select("region_id", "month", "year_total", growth.alias("growth"))


def metro_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_growth(metro_counts_upsert(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest(load_table(spark, data_dir, "landed_files"))


FILE_MANIFEST_SQL = """
SELECT path, length, modified_at FROM landed_files
WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.csv' OR lower(regexp_extract(path, '[^/]*$')) LIKE '%.zip'
"""


#: Types of a metro file's numeric columns; months hold counts, everything else is text.
NUMBERS = {"region_id": "bigint", "size_rank": "int"}


def column_type(name: str) -> str:
    """The type of a metro file's column, by its name in the header."""
    return "bigint" if is_month(name) else NUMBERS.get(name, "string")


def archive_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every CSV record inside the landed zip archives."""
    return read_zipped_csv(load_table(spark, data_dir, "landed_files"), column_type)


def downloads(responses: DataFrame, failures: str | None = None) -> DataFrame:
    """The newest successful answer to each download request, as ``request_id`` and ``body``.

    A request that only ever failed is an error.  To go on without it, name a
    table for ``failures``, which then lists each such request with its last status.
    """
    last = latest_by(responses.withColumn("good", F.col("status").between(200, 299) & F.col("body").isNotNull()), ["request_id"],
                     ["good", "fetched_at", "response_id"], ["good", "status", "response_id", "fetched_at"])
    last = materialize(last)
    failed = last.filter("NOT good").select("request_id", "status", "fetched_at")
    if failures:
        write_table(failed, failures)
    elif first := failed.first():
        raise RuntimeError(f"request {first.request_id}: download failed ({first.status})")
    return responses.join(last.filter("good").select("response_id"), "response_id", "left_semi").select("request_id", "body")


def url_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all downloaded CSV files, whatever months and column order each has.

    Requests without any file are listed in the table ``failed_downloads``.
    """
    return parse_csv_texts(downloads(load_table(spark, data_dir, "csv_responses"), "failed_downloads"), column_type)


def ingest_remote_csv(spark: SparkSession, data_dir: str, table: str = "metro_downloads") -> DataFrame:
    """Store the downloaded records without columns that hold no value, replacing the table."""
    write_table(drop_empty_columns(materialize(url_csv_scan(spark, data_dir))), table)
    return read_stored(spark, f"`{DEFAULT_SCHEMA}`.`{table}`")
