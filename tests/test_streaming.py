"""Streams fed file by file in shuffled order must end where the batch jobs end."""

import random

from pyspark.sql import functions as F

from tableworks.plans import crew, directory, metro
from tableworks.streaming import jobs
from tableworks.streaming.runner import stream_source


def _split(spark, src, folder, parts, seed):
    """Write ``src`` as ``parts`` files whose order of arrival is shuffled."""
    df = spark.read.parquet(src)
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    chunks = df.withColumn("_part", (F.abs(F.hash(*df.columns)) % parts).cast("int"))
    for arrival, part in enumerate(order):
        chunks.filter(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/arrival_{arrival:03d}")
    return df.schema


def _stream(spark, folder, schema):
    return stream_source(spark, f"{folder}/arrival_*", schema, max_files_per_trigger=1)


def test_crew_streams_match_batch(spark, mid_dir, tmp_path):
    schema = _split(spark, f"{mid_dir}/crew_polls.parquet", str(tmp_path / "polls"), 6, seed=3)
    latest = jobs.latest_crews(_stream(spark, tmp_path / "polls", schema), "crew_latest_t",
                               str(tmp_path / "ck1")).collect()
    polls = spark.read.parquet(f"{mid_dir}/crew_polls.parquet")
    acc = crew.accepted(polls).collect()
    newest = {}
    for r in acc:
        if r.feed_id not in newest or (r.polled_at, r.poll_id) > (newest[r.feed_id].polled_at, newest[r.feed_id].poll_id):
            newest[r.feed_id] = r
    import json
    want = {(f, p["craft"], p["name"], r.poll_id, r.polled_at) for f, r in newest.items()
            for p in json.loads(r.body)["people"]}
    assert set(map(tuple, latest)) == want and len(latest) == len(want)

    health = jobs.hourly_health(_stream(spark, tmp_path / "polls", schema), str(tmp_path / "parts"), str(tmp_path / "ck2"))
    batch = (polls.groupBy("feed_id", F.date_trunc("hour", "polled_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("polls"),
                  F.count_if((F.col("status") == 200) & crew.message_equals("body", "success")).alias("accepted")))
    assert sorted(map(tuple, health.collect())) == sorted(map(tuple, batch.collect()))


def test_restart_resumes_without_loss(spark, mid_dir, tmp_path):
    schema = _split(spark, f"{mid_dir}/crew_polls.parquet", str(tmp_path / "polls"), 4, seed=5)
    ck = str(tmp_path / "ck")
    src = stream_source(spark, f"{tmp_path / 'polls'}/arrival_00[01]", schema)
    jobs.hourly_health(src, str(tmp_path / "parts"), ck)
    full = jobs.hourly_health(_stream(spark, tmp_path / "polls", schema), str(tmp_path / "parts"), ck)
    want = crew.accepted(spark.read.parquet(f"{mid_dir}/crew_polls.parquet")).count()
    assert full.agg(F.sum("accepted")).first()[0] == want


def test_metro_and_venue_streams_match_batch(spark, mid_dir, tmp_path):
    schema = _split(spark, f"{mid_dir}/landed_files.parquet", str(tmp_path / "files"), 3, seed=1)
    got = jobs.metro_stream(_stream(spark, tmp_path / "files", schema), "metro_t", str(tmp_path / "ck1"))
    want = metro.metro_counts_upsert(spark, mid_dir, table="metro_t_batch")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    schema = _split(spark, f"{mid_dir}/api_responses.parquet", str(tmp_path / "resp"), 5, seed=2)
    reqs = spark.read.parquet(f"{mid_dir}/api_requests.parquet")
    got = jobs.venue_stream(_stream(spark, tmp_path / "resp", schema), reqs, "venues_t", str(tmp_path / "ck2"))
    want = directory.venue_directory_upsert(spark, mid_dir, table="venues_t_batch")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_metro_stream_from_a_landing_folder(spark, mid_dir, tmp_path):
    """Files written to a folder in two drops are merged once each, across a restart."""
    import os
    import time

    from tableworks.sources.files import list_files
    from tableworks.streaming.runner import landed_file_stream

    rows = spark.read.parquet(f"{mid_dir}/landed_files.parquet").collect()
    folder = tmp_path / "landing"
    os.makedirs(folder)

    def drop(batch):
        for r in batch:
            target = folder / r.path.replace("/", "_")
            target.write_bytes(bytes(r.content))
            ts = r.modified_at.timestamp()
            os.utime(target, (ts, ts))

    half = len(rows) // 2 or 1
    drop(rows[:half])
    ck = str(tmp_path / "ck")
    jobs.metro_stream(landed_file_stream(spark, str(folder), max_files_per_trigger=1), "metro_folder", ck)
    drop(rows[half:])
    got = jobs.metro_stream(landed_file_stream(spark, str(folder), max_files_per_trigger=1), "metro_folder", ck)
    want = metro.metro_counts_upsert(spark, mid_dir, table="metro_folder_batch")
    # File systems report modification times in milliseconds; the table holds microseconds.
    got = got.withColumn("modified_at", F.date_trunc("millisecond", "modified_at"))
    want = want.withColumn("modified_at", F.date_trunc("millisecond", "modified_at"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    listed = list_files(spark, str(folder))
    assert listed.columns == ["path", "length", "modified_at"] and listed.count() == len(rows)
    assert "content" not in listed._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1][:200]


def _listing(*ids):
    return "[" + ",".join(f'{{"id": "{i}"}}' for i in ids) + "]"


def test_venues_follow_the_chosen_fetches_in_any_order(spark, tmp_path):
    """Made-up fetches: a newer one lacks venue c, and a newer short page ends the second listing early."""
    import itertools

    full = _listing(*(f"v{n}" for n in range(100)))
    fetches = [(1, 1, 1, _listing("a", "b", "c"), 1), (2, 1, 1, _listing("a", "b"), 2),
               (3, 2, 1, full, 1), (4, 2, 2, _listing("late"), 1), (5, 2, 1, _listing("v0", "v1"), 3)]
    rows = spark.createDataFrame([(r, q, p, 200, b, t) for r, q, p, b, t in fetches],
                                 "response_id long, request_id long, page int, status int, body string, t int")
    rows = rows.withColumn("fetched_at", F.timestamp_seconds("t")).drop("t")
    requests = spark.createDataFrame([(1, "directory"), (2, "directory")], "request_id long, source string")
    for number, order in enumerate([*itertools.permutations(range(1, 6))][::31]):
        venues = directory.VenueDirectory(spark, f"venues_order_{number}")
        for response in order:
            venues.merge(requests, rows.filter(F.col("response_id") == response))
        venues.merge(requests, rows)
        assert {r.id for r in venues.venues().collect()} == {"a", "b", "v0", "v1"}


def test_registered_stream_reads_only_what_is_new(spark, mid_dir, tmp_path):
    """A later call goes on where the last one stopped; a first batch without a usable poll gives no rows."""
    polls = spark.read.parquet(f"{mid_dir}/crew_polls.parquet")
    folder = tmp_path / "tables" / "crew_polls.parquet"
    polls.filter("status = 503").coalesce(1).write.parquet(str(folder))
    assert jobs.crew_roster_latest(spark, str(tmp_path / "tables")).count() == 0
    polls.filter("status <> 503").coalesce(1).write.mode("append").parquet(str(folder))
    spark.catalog.refreshByPath(str(folder))
    found = jobs.crew_roster_latest(spark, str(tmp_path / "tables"))
    want = jobs.crew_roster_latest(spark, mid_dir)
    assert found.count() > 0 and found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
