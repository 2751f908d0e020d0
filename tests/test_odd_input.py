"""Answers and files in forms that services do send: repeated keys, exact numbers, empty columns, failed downloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableworks.functions.payloads import is_json, message_equals
from tableworks.plans import directory, gradebook, metro
from tableworks.session import DEFAULT_SCHEMA
from tableworks.sources.headers import parse_csv_texts, read_csv_by_header

NOW = dt.datetime(2025, 1, 1)


def test_only_whole_strict_json_counts(spark):
    """Made-up bodies, some of them deliberately broken."""
    bodies = {'{"a": 1, "a": 2}': True, ' \n{"a": {"b": [1]}} ': True, "{}": True, '{"a": 1} x': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}]': False,
              '{"a": 1}, "end"]': False, "{'a': 1}": False, "{a: 1}": False, '{"a": NaN}': False, '{"a": 1': False, "[1]": False, "": False, "{": False}
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert {row.body: row.ok for row in df.select("body", is_json("body", "{").alias("ok")).collect()} == bodies
    twice = spark.createDataFrame([('{"number": 1, "number": 1, "message": "success"}',)], "body string")
    assert twice.filter(message_equals("body", "success")).count() == 1


def test_numbers_keep_their_text(spark):
    body = '[{"id": "1", "longitude": -97.10, "latitude": 12.123456789012345678, "phone": 1E5, "name": "é", "city": null, "country": {"a": [1.50, true]}}, 7, []]'
    rows = directory.records(spark.createDataFrame([(5, body), (6, "[]")], "response_id long, body string"), ["response_id"]).orderBy("position").collect()
    first = rows[0]
    assert (first.longitude, first.latitude, first.phone, first.name, first.city) == ("-97.10", "12.123456789012345678", "1E5", "é", None)
    assert first.country == '{"a":[1.50,true]}'
    assert [(row.response_id, row.position, row.id) for row in rows] == [(5, 0, "1"), (5, 1, None), (5, 2, None)]


def test_a_column_without_values_in_some_files_keeps_its_type(spark, tmp_path):
    for name, text in {"a": "id,x\n1,5\n", "b": "id,x,y\n3,,7\n", "c": "ID,z\n4,\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    df = read_csv_by_header(spark, str(tmp_path), infer=True)
    assert [(field.name.lower(), field.dataType.simpleString()) for field in df.schema] == [("id", "int"), ("x", "int"), ("y", "int"), ("z", "string")]
    assert sorted(tuple(row) for row in df.select("id", F.coalesce("x", F.lit(0))).collect()) == [(1, 5), (3, 0), (4, 0)]


def test_names_that_differ_in_case_are_one_column(spark, tmp_path):
    texts = {"a": "id,Name\n1,x\n", "b": "id,name\n2,y\n", "c": "id,name,NAME\n3,z,again\n"}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    bodies = spark.createDataFrame([(text,) for text in texts.values()], "body string")
    for df in (read_csv_by_header(spark, str(tmp_path)), parse_csv_texts(bodies)):
        assert [name.lower() for name in df.columns] == ["id", "name", "name_2"]
        assert sorted(tuple(row) for row in df.select("id", "name").collect()) == [("1", "x"), ("2", "y"), ("3", "z")]


def test_a_download_that_only_failed_is_an_error_or_listed(spark):
    answers = [(1, 10, 503, "busy", NOW), (2, 10, 200, "a\n1\n", NOW), (3, 11, 503, "", NOW), (4, 11, 404, None, NOW + dt.timedelta(1))]
    responses = spark.createDataFrame(answers, "response_id long, request_id long, status int, body string, fetched_at timestamp")
    with pytest.raises(RuntimeError, match="request 11: download failed .404."):
        metro.downloads(responses)
    assert [tuple(row) for row in metro.downloads(responses, "failures_in_test").collect()] == [(10, "a\n1\n")]
    assert [(row.request_id, row.status) for row in spark.table(f"{DEFAULT_SCHEMA}.failures_in_test").collect()] == [(11, 404)]
    assert metro.downloads(responses.filter("request_id = 10")).count() == 1


def test_a_grades_row_without_student_is_not_clean(spark, tmp_path):
    spark.createDataFrame([(1, 5), (None, 5), (2, 50)], "student_id long, quiz1 int").write.parquet(f"{tmp_path}/grades.parquet")
    spark.createDataFrame([("quiz1", 10)], "item string, total_points int").write.parquet(f"{tmp_path}/grade_items.parquet")
    spark.createDataFrame([(1,), (2,)], "student_id long").write.parquet(f"{tmp_path}/roster.parquet")
    faults = gradebook.gradebook_violations(spark, str(tmp_path), "faults_in_test", "clean_in_test")
    assert sorted((row.student_id or 0, row.reason) for row in faults.collect()) == [(0, "unknown student"), (2, "out of range")]
    assert [row.student_id for row in spark.table(f"{DEFAULT_SCHEMA}.clean_in_test").collect()] == [1]
