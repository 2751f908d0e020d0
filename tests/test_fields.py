"""Fields of JSON bodies against a plain count."""

from __future__ import annotations

import datetime as dt
from tableworks.plans import responses
from tableworks.session import load_table

SCHEMA = "source string, body string, seen_at timestamp"
DAY = dt.datetime(2025, 1, 1)


def test_stored_answers(spark, small_dir):
    found = {(row.source, row.path): row for row in responses.response_fields(spark, small_dir).collect()}
    assert {source for source, _ in found} == {"crew", "directory", "prices"}
    polls = [row for row in load_table(spark, small_dir, "crew_polls").collect() if row.body.startswith("{")]
    names = found["crew", "$.people[].name"]
    assert (names.types, names.occurrences) == ("string", sum(row.body.count('"name"') for row in polls))
    assert found["crew", "$"].bodies == len(polls) and found["crew", "$"].first_seen == min(row.polled_at for row in polls)
    assert found["prices", "$.response.data[].price"].types == "null,string"
