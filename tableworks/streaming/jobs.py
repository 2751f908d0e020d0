"""Streaming versions of the crew, metro and directory jobs.

Each job reads its input as a file stream, merges every micro-batch into a
stored table, and returns the stored table.  The result after all input has
arrived, in any order and however late, equals the batch job over the whole
input: merges choose winners by data order (timestamps and ids), never by
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.scalars import hour_start
from tableworks.plans import crew, directory, metro
from tableworks.session import durable_path, load_table, scoped_name, table_glob
from tableworks.sinks.tables import NewestTable
from tableworks.streaming.runner import run_until_caught_up, stream_source


# ------------------------------------------------------------ crew: latest roster

def latest_crews(polls: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep, per feed, the latest accepted poll (by polled_at, then poll_id);
    return one row per distinct (craft, name) of that poll."""
    gated = crew.accepted(polls).select("feed_id", "polled_at", "poll_id", "body")
    newest = NewestTable(polls.sparkSession, table, gated.schema, ["feed_id"], ["polled_at", "poll_id"])
    run_until_caught_up(gated, lambda batch, batch_id: newest.merge(batch), checkpoint)
    return (crew.with_people(newest.current()).select("feed_id", "poll_id", "polled_at", F.inline("people"))
            .select("feed_id", "craft", "name", "poll_id", "polled_at").distinct())


# ------------------------------------------------------- crew: hourly poll health

def hourly_health(polls: DataFrame, partials_path: str, checkpoint: str) -> DataFrame:
    """Polls and accepted polls per feed and UTC hour, every row counted however late.

    Each micro-batch writes its own partial counts to ``<partials_path>/batch_id=<n>``
    (a replayed batch overwrites its own folder, never adds twice); the hourly
    result sums the partials, so a late row simply lands in a later batch's
    partial for its hour and nothing is ever dropped.  The partials are tiny
    (one row per feed-hour touched by a batch) and can be compacted at will.
    """
    spark = polls.sparkSession
    ok = (F.col("status") == 200) & crew.message_equals("body", "success")
    counted = polls.select("feed_id", hour_start("polled_at").alias("hour"), ok.alias("ok"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy("feed_id", "hour")
                .agg(F.count(F.lit(1)).alias("polls"), F.count_if("ok").alias("accepted")))
        part.write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    run_until_caught_up(counted, merge, checkpoint)
    return (spark.read.schema("feed_id bigint, hour timestamp, polls bigint, accepted bigint, batch_id bigint")
            .parquet(partials_path).groupBy("feed_id", "hour")
            .agg(F.sum("polls").cast("bigint").alias("polls"), F.sum("accepted").cast("bigint").alias("accepted")))


# ----------------------------------------------------------------- metro files

def metro_stream(files: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merge each arriving batch of landed files into the region-month table."""
    counts = metro.counts_table(files.sparkSession, table)
    run_until_caught_up(files, lambda batch, batch_id: counts.merge(metro.candidates(batch)), checkpoint)
    return metro.reported(counts)


# ---------------------------------------------------------- directory responses

def venue_stream(responses: DataFrame, requests: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the venue directory current while its responses arrive, in any order."""
    venues = directory.VenueDirectory(responses.sparkSession, table)
    run_until_caught_up(responses, lambda batch, batch_id: venues.merge(requests, batch), checkpoint)
    return venues.venues()


# ---------------------------------------------------------------- stored jobs
# Tables and checkpoints are named after the job and the input folder, so a
# later call, also from a new session, reads only what has arrived since.

def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = load_table(spark, data_dir, name).schema
    return stream_source(spark, table_glob(data_dir, name), schema)


def _checkpoint(spark: SparkSession, name: str) -> str:
    return durable_path(spark, "checkpoints", name)


def crew_roster_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    name = scoped_name("crew_latest", data_dir)
    return latest_crews(_stream_of(spark, data_dir, "crew_polls"), name, _checkpoint(spark, name))


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    name = scoped_name("poll_health", data_dir)
    return hourly_health(_stream_of(spark, data_dir, "crew_polls"), durable_path(spark, "partials", name),
                         _checkpoint(spark, name))


def metro_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    name = scoped_name("metro_stream", data_dir)
    return metro_stream(_stream_of(spark, data_dir, "landed_files"), name, _checkpoint(spark, name))


def venue_directory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    name = scoped_name("venues_stream", data_dir)
    return venue_stream(_stream_of(spark, data_dir, "api_responses"), load_table(spark, data_dir, "api_requests"),
                        name, _checkpoint(spark, name))


# ------------------------------------------- expected results in SQL (DuckDB)
_ACCEPTED = ("CASE WHEN status = 200 AND starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{') "
             "AND json_valid(body) THEN json_extract_string(body, '$.message') = 'success' ELSE false END")

CREW_ROSTER_LATEST_SQL = f"""
WITH latest AS (
  SELECT * FROM crew_polls WHERE {_ACCEPTED}
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT DISTINCT feed_id, json_extract_string(p, '$.craft') AS craft, json_extract_string(p, '$.name') AS name,
       poll_id, polled_at
FROM latest, (SELECT unnest(coalesce(json_extract(body, '$.people[*]'), [])) AS p) AS t
"""

POLL_HEALTH_HOURLY_SQL = f"""
SELECT feed_id, make_timestamp((epoch_us(polled_at) // 3600000000) * 3600000000) AS hour,
       count(*) AS polls, count(*) FILTER (WHERE {_ACCEPTED}) AS accepted
FROM crew_polls GROUP BY ALL
"""
