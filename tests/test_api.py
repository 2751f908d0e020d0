import json

import pytest
from pyspark.sql import functions as F
from tableworks.plans import directory, prices, responses
from tests.conftest import assert_matches_sql


def _pages(spark, rows):
    return spark.createDataFrame(rows, "request_id long, page int, records int")


def _brute_directory(spark, data_dir):
    reqs = {r.request_id for r in spark.read.parquet(f"{data_dir}/api_requests.parquet").collect() if r.source == "directory"}
    chosen = {}
    for r in spark.read.parquet(f"{data_dir}/api_responses.parquet").collect():
        if r.request_id not in reqs or r.status != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        key = (r.request_id, r.page)
        if key not in chosen or (r.fetched_at, r.response_id) > (chosen[key][0], chosen[key][1]):
            chosen[key] = (r.fetched_at, r.response_id, body)
    kept, plan = {}, {}
    for req in reqs:
        page, n = 1, 0
        complete = False
        while (req, page) in chosen:
            kept[(req, page)] = chosen[(req, page)]
            n += 1
            if len(chosen[(req, page)][2]) < 100:
                complete = True
                break
            page += 1
        plan[req] = (n, complete, None if complete else n + 1)
    return kept, plan


def test_directory_matches_brute_force(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        kept, plan = _brute_directory(spark, data)
        got = {(r.request_id, r.page): (r.response_id, r.records) for r in directory.rest_paged_scan(spark, data).collect()}
        assert got == {k: (v[1], len(v[2])) for k, v in kept.items()}
        got_plan = {r.request_id: (r.kept_pages, r.complete, r.next_page)
                    for r in directory.directory_resume_plan(spark, data).collect()}
        assert got_plan == plan
        venues = {}
        for (req, page), (at, rid, body) in kept.items():
            for pos, rec in enumerate(body):
                if rec.get("id") is None:
                    continue
                rank = (at, rid, pos)
                if rec["id"] not in venues or rank > venues[rec["id"]][0]:
                    venues[rec["id"]] = (rank, rec)
        got_venues = {r.id: r for r in directory.venue_directory_upsert(spark, data).collect()}
        assert set(got_venues) == set(venues)
        for vid, (rank, rec) in venues.items():
            row = got_venues[vid]
            assert row.fetched_at == rank[0]
            assert all(row[f] == (None if rec.get(f) is None else str(rec.get(f))) for f in directory.VENUE_FIELDS)
        listing = directory.ingest_paged_directory(spark, data)
        assert listing.count() == sum(len(v[2]) for v in kept.values())
        assert "address_2" not in listing.columns and "id" in listing.columns


def test_upsert_rerun_changes_nothing(spark, mid_dir):
    first = directory.venue_directory_upsert(spark, mid_dir).collect()
    second = directory.venue_directory_upsert(spark, mid_dir).collect()
    assert sorted(first) == sorted(second)


def test_json_array_records_law(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        reqs = {r.request_id for r in spark.read.parquet(f"{data}/api_requests.parquet").collect() if r.source == "directory"}
        total = 0
        for r in spark.read.parquet(f"{data}/api_responses.parquet").collect():
            if r.request_id in reqs and r.status == 200:
                try:
                    body = json.loads(r.body)
                except ValueError:
                    continue
                if isinstance(body, list):
                    total += len(body)
        assert directory.json_array_records(spark, data).count() == total


def _brute_prices(spark, data_dir):
    reqs = {r.request_id for r in spark.read.parquet(f"{data_dir}/api_requests.parquet").collect() if r.source == "prices"}
    recs = []
    for r in spark.read.parquet(f"{data_dir}/api_responses.parquet").collect():
        if r.request_id not in reqs or r.status != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        data = body.get("response", {}).get("data") if isinstance(body, dict) else None
        if not isinstance(data, list):
            continue
        for pos, rec in enumerate(data):
            p = rec.get("price")
            try:
                price = float(p.strip()) if isinstance(p, str) and p.strip() not in ("", "NA") else None
            except ValueError:
                price = None
            recs.append(((rec.get("period"), rec.get("stateid"), rec.get("sectorid")), (r.fetched_at, r.response_id, pos), price))
    return recs


def test_price_revisions_and_merge_match_brute_force(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        recs = _brute_prices(spark, data)
        by_key = {}
        for key, rank, price in recs:
            by_key.setdefault(key, []).append((rank, price))
        want = {}
        for key, items in by_key.items():
            items.sort()
            priced = [p for _, p in items if p is not None]
            if len(set(priced)) > 1:
                want[key] = (priced[0], priced[-1], len(items), len(set(priced)))
        got = {(r.period.strftime("%Y-%m"), r.stateid, r.sectorid): (r.first_price, r.latest_price, r.fetches, r["values"])
               for r in prices.price_revisions(spark, data).collect()}
        assert got == want
        merged = {(r.period.strftime("%Y-%m"), r.stateid, r.sectorid): r.price
                  for r in prices.monthly_prices_upsert(spark, data).collect()}
        assert merged == {k: max(v)[1] for k, v in by_key.items()}


def test_response_errors_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(responses.response_errors(spark, data), responses.RESPONSE_ERRORS_SQL, data)


def test_completeness_edges(spark):
    # Made-up request and response rows for the test.
    reqs = spark.createDataFrame(
        [(1, "prices", {"length": "2"}), (2, "directory", {"per_page": "2"}), (3, "directory", {"per_page": "2"})],
        "request_id long, source string, params map<string,string>")
    env = lambda total, n: json.dumps({"response": {"total": total, "data": [{"period": "2020-01"}] * n}})
    resp = spark.createDataFrame(
        [(10, 1, 1, 200, env(5, 2)), (11, 1, 2, 200, env("5", 2)), (12, 1, 3, 200, '{"error": "x"}'),
         (20, 2, 1, 200, "[1, 2]"), (21, 2, 2, 503, "<html>")],
        "response_id long, request_id long, page int, status int, body string") \
        .withColumn("fetched_at", F.current_timestamp())
    got = {r.request_id: tuple(r)[1:] for r in responses.completeness(reqs, resp).collect()}
    assert got[1] == ("prices", 2, 4, 5, 1, 2, True)
    assert got[2] == ("directory", 1, 2, None, None, 2, True)
    assert got[3] == ("directory", 0, 0, None, None, 2, False)


def test_approx_distinct_venues_within_bounds(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        exact = directory.json_array_records(spark, data).filter(F.col("id").isNotNull()).select("id").distinct().count()
        got = directory.approx_distinct_venues(spark, data).first().distinct_venues
        assert abs(got - exact) <= max(1, 0.05 * exact)


def test_bodies_must_be_strict_json(spark):
    """Made-up bodies that lenient JSON functions would accept."""
    from tableworks.functions.payloads import array_length, message_equals
    bodies = {'{"message":"success"}': (True, None), "{'message':'success'}": (False, None),
              '{"message":"success"} trailing': (False, None), '{"message":"success"},{"a":1}': (False, None),
              ' [1, "a"] ': (False, 2), "[1] 2": (False, None), "['a']": (False, None), "": (False, None)}
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    found = rows.select("body", message_equals("body", "success").alias("ok"), array_length("body").alias("n")).collect()
    assert {r.body: (r.ok, r.n) for r in found} == bodies


def test_every_array_element_is_a_record(spark):
    from tableworks.plans.directory import records
    rows = spark.createDataFrame([(1, '["a", {"id": "b", "name": 1.5}, null]')], "response_id long, body string")
    found = records(rows, ["response_id"]).orderBy("position").collect()
    assert [(r.position, r.id, r.name) for r in found] == [(0, None, None), (1, "b", "1.5"), (2, None, None)]
