"""Crew-list polls: status gating, roster unwrap, and crew changes over time.

A poll counts only when its status is 200 and its body is a JSON object whose
``message`` is exactly ``success``.  Polls can arrive late (out of id order);
everything here orders by ``polled_at`` then ``poll_id``, never by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.payloads import message_equals
from tableworks.functions.scalars import text_to_int
from tableworks.operators.sequence import with_predecessor
from tableworks.session import load_table, materialize, work_path
from tableworks.sinks.files import write_csv, write_dataset, write_table

CREW_SCHEMA = "struct<people:array<struct<craft:string,name:string>>,number:string,message:string>"


def accepted(polls: DataFrame) -> DataFrame:
    """Polls whose response reports success; columns unchanged."""
    return polls.filter((F.col("status") == 200) & message_equals("body", "success"))


def with_people(polls: DataFrame) -> DataFrame:
    """Add the parsed ``people`` array (NULL when absent)."""
    return polls.withColumn("people", F.from_json("body", CREW_SCHEMA)["people"])


def crew_rows(polls: DataFrame) -> DataFrame:
    """One row per listed person of each accepted poll."""
    people = with_people(accepted(polls))
    return people.select("poll_id", "feed_id", "polled_at", F.inline("people")).select(
        "poll_id", "feed_id", "polled_at", "craft", "name")


def head_counts(polls: DataFrame) -> DataFrame:
    """Declared head count against the people listed, per accepted poll."""
    parsed = accepted(polls).withColumn("_b", F.from_json("body", CREW_SCHEMA))
    declared = text_to_int(F.col("_b.number"), "bigint")
    listed = F.coalesce(F.when(F.col("_b.people").isNotNull(), F.size("_b.people")), F.lit(0)).cast("bigint")
    return parsed.select("poll_id", "feed_id", declared.alias("declared"), listed.alias("listed"),
                         (declared - listed).alias("shortfall"))


def name_sets(polls: DataFrame) -> DataFrame:
    """Accepted polls with their set of names (craft ignored, NULL names dropped)."""
    people = with_people(accepted(polls))
    names = F.array_distinct(F.array_compact(F.transform(F.coalesce("people", F.array()), lambda p: p["name"])))
    return people.select("feed_id", "poll_id", "polled_at", names.alias("names"))


def sequenced(polls: DataFrame) -> DataFrame:
    """Accepted polls per feed in (polled_at, poll_id) order with the previous
    poll's names and time, and the poll's position ``seq``.

    The bodies are parsed once into a small per-poll name set, which the
    sequencing stores and reads several times.
    """
    return with_predecessor(name_sets(polls), "feed_id", ["polled_at", "poll_id"],
                            ["names", "polled_at"])


def _changes(seq: DataFrame) -> DataFrame:
    """One row per name that joins or leaves at each poll, in a single pass."""
    prev = F.coalesce(F.col("prev_names"), F.array().cast("array<string>"))
    both = F.array(F.struct(F.lit("joined").alias("change"), F.array_except("names", prev).alias("who")),
                   F.struct(F.lit("left").alias("change"), F.array_except(prev, "names").alias("who")))
    return (seq.select("feed_id", "poll_id", "polled_at", "seq", "prev_polled_at", F.inline(both))
            .select("feed_id", "poll_id", "polled_at", "seq", "prev_polled_at", "change",
                    F.explode("who").alias("name")))


def membership_changes(polls: DataFrame) -> DataFrame:
    """Who joins and who leaves each feed's crew, poll by poll."""
    return _changes(sequenced(polls)).select("feed_id", "poll_id", "name", "polled_at", "change")


def stays(polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive accepted polls of a feed that list a name.

    A run starts where the name joins and ends at the poll before the one where
    it leaves (or at the feed's last poll).  Joins and leaves of one (feed,
    name) alternate, so the k-th join pairs with the k-th leave.
    """
    seq = materialize(sequenced(polls))
    changes = _changes(seq)
    starts = changes.filter(F.col("change") == "joined").select(
        "feed_id", "name", F.col("seq").alias("start_seq"), F.col("polled_at").alias("stay_start"))
    ends = changes.filter(F.col("change") == "left").select(
        "feed_id", "name", F.col("seq").alias("end_seq"), F.col("prev_polled_at").alias("stay_end"))
    starts = starts.withColumn("k", F.row_number().over(Window.partitionBy("feed_id", "name").orderBy("start_seq")))
    ends = ends.withColumn("k", F.row_number().over(Window.partitionBy("feed_id", "name").orderBy("end_seq")))
    last = seq.groupBy("feed_id").agg(F.max("seq").alias("last_seq"),
                                      F.max_by("polled_at", "seq").alias("last_polled_at"))
    runs = starts.join(ends, ["feed_id", "name", "k"], "left").join(last, "feed_id", "inner")
    return runs.select(
        "feed_id", "name", "stay_start",
        F.coalesce("stay_end", "last_polled_at").alias("stay_end"),
        F.coalesce(F.col("end_seq") - F.col("start_seq"), F.col("last_seq") - F.col("start_seq") + 1)
        .cast("bigint").alias("polls"))


# ---------------------------------------------------------------- stored jobs

def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crew_polls")


def json_status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(_polls(spark, data_dir))


def crew_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_counts(_polls(spark, data_dir))


def ingest_crew_roster(spark: SparkSession, data_dir: str, table: str = "crew_roster",
                       out_dir: str | None = None) -> DataFrame:
    """Unwrap accepted polls and store them as a Parquet folder, one CSV file
    and a catalog table.  Raises before writing anything when no poll is
    accepted, so a failed feed never overwrites good output.

    The bodies are parsed once, into the Parquet folder; the CSV file and the
    catalog table are written from that stored copy.
    """
    polls = _polls(spark, data_dir)
    if accepted(polls).limit(1).count() == 0:
        raise RuntimeError("no crew poll was accepted; stored crew outputs were left untouched")
    out_dir = out_dir or work_path(spark, "crew_roster")
    write_dataset(crew_rows(polls), f"{out_dir}/parquet", "parquet")
    stored = spark.read.parquet(f"{out_dir}/parquet")
    write_csv(stored, f"{out_dir}/csv", header=True, mode="overwrite", single_file=True)
    write_table(stored, table)
    return stored


def crew_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership_changes(_polls(spark, data_dir))


def crew_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays(_polls(spark, data_dir))


JSON_STATUS_GATE_SQL = """
SELECT * FROM crew_polls
WHERE CASE WHEN status = 200 AND starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{')
  AND json_valid(body) THEN json_extract_string(body, '$.message') = 'success' ELSE false END
"""

CREW_COMPLETENESS_SQL = """
SELECT poll_id, feed_id,
       CASE WHEN regexp_matches(trim(json_extract_string(body, '$.number')), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(json_extract_string(body, '$.number')) AS BIGINT) END AS declared,
       CAST(coalesce(json_array_length(body, '$.people'), 0) AS BIGINT) AS listed,
       declared - listed AS shortfall
FROM crew_polls
WHERE CASE WHEN status = 200 AND starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{')
  AND json_valid(body) THEN json_extract_string(body, '$.message') = 'success' ELSE false END
"""

_ACCEPTED_SQL = """
acc AS (
  SELECT * FROM crew_polls
  WHERE CASE WHEN status = 200 AND starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{')
    AND json_valid(body) THEN json_extract_string(body, '$.message') = 'success' ELSE false END
),
named AS (
  SELECT feed_id, poll_id, polled_at,
         list_distinct(list_filter(coalesce(json_extract_string(body, '$.people[*].name'), []), lambda x: x IS NOT NULL)) AS names
  FROM acc
),
seq AS (
  SELECT *, lag(names) OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS prev,
         row_number() OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS s
  FROM named
)"""

CREW_MEMBERSHIP_CHANGES_SQL = "WITH " + _ACCEPTED_SQL + """
SELECT feed_id, poll_id, unnest(list_filter(names, lambda x: NOT list_contains(coalesce(prev, []), x))) AS name,
       polled_at, 'joined' AS change FROM seq
UNION ALL
SELECT feed_id, poll_id, unnest(list_filter(coalesce(prev, []), lambda x: NOT list_contains(names, x))) AS name,
       polled_at, 'left' AS change FROM seq
"""

CREW_STAYS_SQL = "WITH " + _ACCEPTED_SQL + """,
present AS (SELECT feed_id, unnest(names) AS name, s, polled_at FROM seq),
islands AS (SELECT *, s - row_number() OVER (PARTITION BY feed_id, name ORDER BY s) AS grp FROM present)
SELECT feed_id, name, min(polled_at) AS stay_start, max(polled_at) AS stay_end, count(*) AS polls
FROM islands GROUP BY feed_id, name, grp
"""

INGEST_CREW_ROSTER_SQL = "WITH " + _ACCEPTED_SQL + """
SELECT poll_id, feed_id, polled_at, json_extract_string(p, '$.craft') AS craft, json_extract_string(p, '$.name') AS name
FROM acc, (SELECT unnest(coalesce(json_extract(body, '$.people[*]'), [])) AS p) AS t
"""
