import json

from tableworks.plans import crew
from tests.conftest import assert_matches_sql


def _accepted_polls(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/crew_polls.parquet").collect()
    out = []
    for r in rows:
        if r.status != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("message") == "success":
            out.append((r.feed_id, r.polled_at, r.poll_id, body.get("people") or []))
    return sorted(out, key=lambda x: (x[0], x[1], x[2]))


def _brute_changes_and_stays(polls):
    changes, stays = set(), set()
    by_feed = {}
    for p in polls:
        by_feed.setdefault(p[0], []).append(p)
    for feed, seq in by_feed.items():
        prev, open_runs = set(), {}
        for i, (_, at, pid, people) in enumerate(seq):
            names = {p.get("name") for p in people if p.get("name") is not None}
            for n in names - prev:
                changes.add((feed, pid, n, at, "joined"))
                open_runs[n] = (at, i)
            for n in prev - names:
                changes.add((feed, pid, n, at, "left"))
                start, si = open_runs.pop(n)
                stays.add((feed, n, start, seq[i - 1][1], i - si))
            prev = names
        for n, (start, si) in open_runs.items():
            stays.add((feed, n, start, seq[-1][1], len(seq) - si))
    return changes, stays


def test_changes_and_stays_match_brute_force(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        want_changes, want_stays = _brute_changes_and_stays(_accepted_polls(spark, data))
        got_changes = {tuple(r) for r in crew.crew_membership_changes(spark, data).collect()}
        got_stays = {tuple(r) for r in crew.crew_stays(spark, data).collect()}
        assert got_changes == want_changes
        assert got_stays == want_stays


def test_gate_and_completeness_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(crew.json_status_gate(spark, data), crew.JSON_STATUS_GATE_SQL, data)
        assert_matches_sql(crew.crew_completeness(spark, data), crew.CREW_COMPLETENESS_SQL, data)


def test_gate_edge_bodies(spark):
    # Made-up poll bodies for the test.
    rows = [(1, 0, 200, '{"message": "success", "people": []}'), (2, 0, 200, '{"message": "Success"}'),
            (3, 0, 200, ""), (4, 0, 503, '{"message": "success"}'), (5, 0, 200, '[{"message": "success"}]'),
            (6, 0, 200, '{"message": "failure"}'), (7, 0, 200, "not json")]
    df = spark.createDataFrame(rows, "poll_id long, feed_id long, status int, body string")
    assert [r.poll_id for r in crew.accepted(df).collect()] == [1]


def test_ingest_crew_roster_refuses_without_accepted_polls(spark, tmp_path):
    import pytest
    folder = tmp_path / "polls"
    # Made-up failed polls for the test.
    spark.createDataFrame([(1, 0, 503, "")], "poll_id long, feed_id long, status int, body string") \
        .selectExpr("poll_id", "feed_id", "current_timestamp() AS polled_at", "status", "body") \
        .write.parquet(str(folder / "crew_polls.parquet"))
    with pytest.raises(RuntimeError):
        crew.ingest_crew_roster(spark, str(folder), table="crew_roster_refused", out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ingest_crew_roster_writes_all_sinks(spark, mid_dir, tmp_path):
    out = crew.ingest_crew_roster(spark, mid_dir, table="crew_roster_test", out_dir=str(tmp_path))
    parts = list((tmp_path / "csv").glob("part-*.csv"))
    assert len(parts) == 1
    assert spark.read.parquet(str(tmp_path / "parquet")).count() == out.count()
    assert out.count() == crew.crew_rows(spark.read.parquet(f"{mid_dir}/crew_polls.parquet")).count()


def test_a_key_with_most_rows_is_split(spark):
    from tableworks.operators.sequence import in_ordered_parts, with_predecessor
    events = spark.range(5_000).selectExpr("IF(id % 10 = 0, id, 1) AS feed", "id AS at", "id AS v")
    parts = in_ordered_parts(events, ["feed", "at"], 200).groupBy("_part").count().collect()
    assert len(parts) > 15 and max(r["count"] for r in parts) < 600
    want = {}
    for r in sorted(events.collect(), key=lambda r: (r.feed, r["at"])):
        want.setdefault(r.feed, []).append(r["at"])
    for r in with_predecessor(events, "feed", ["at"], ["v"], rows_per_part=200).collect():
        own = want[r.feed]
        assert own[r.seq - 1] == r["at"] and r.prev_v == (own[r.seq - 2] if r.seq > 1 else None)


def test_running_counts_are_exact_over_many_parts(spark):
    from tableworks.operators.profile import cumulative_counts
    freq = spark.range(3_000).selectExpr("IF(id < 2900, 'a', 'b') AS k", "CAST(id % 2900 AS double) AS v", "id % 7 AS w")
    total = {k: 0 for k in "ab"}
    want = {}
    for r in sorted(freq.collect(), key=lambda r: (r.k, r.v)):
        total[r.k] += r.w
        want[r.k, r.v] = total[r.k]
    for r in cumulative_counts(freq, "k", "v", "w", rows_per_part=100).collect():
        assert (r["cum"], r.n) == (want[r.k, r.v], total[r.k])
