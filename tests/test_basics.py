import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tableworks.plans import basics, gradebook, metro
from tableworks.sinks import files
from tableworks.sources.landed import read_zipped_csv
from tableworks.sources.rest import range_requests
from tests.conftest import assert_matches_sql

CASES = [
    (basics.parquet_scan, basics.PARQUET_SCAN_SQL), (basics.table_sink_and_scan, basics.TABLE_SINK_AND_SCAN_SQL),
    (basics.csv_sink, basics.CSV_SINK_SQL), (basics.csv_single_file_sink, basics.CSV_SINGLE_FILE_SINK_SQL),
    (basics.select_columns, basics.SELECT_COLUMNS_SQL), (basics.drop_columns, basics.DROP_COLUMNS_SQL),
    (basics.filter_equals, basics.FILTER_EQUALS_SQL), (basics.filter_not_null, basics.FILTER_NOT_NULL_SQL),
    (basics.conditional_update, basics.CONDITIONAL_UPDATE_SQL),
    (basics.clean_column_names, basics.CLEAN_COLUMN_NAMES_SQL),
    (basics.drop_all_null_columns, basics.DROP_ALL_NULL_COLUMNS_SQL),
    (basics.unpivot_long, basics.UNPIVOT_LONG_SQL), (basics.cast_numeric, basics.CAST_NUMERIC_SQL),
    (basics.row_totals, basics.ROW_TOTALS_SQL), (basics.indicator_flag, basics.INDICATOR_FLAG_SQL),
    (basics.pass_fail_scores, basics.PASS_FAIL_SCORES_SQL), (basics.inner_join, basics.INNER_JOIN_SQL),
    (basics.left_join, gradebook.LEFT_JOIN_SQL), (basics.star_join, gradebook.STAR_JOIN_SQL),
    (basics.global_sum, basics.GLOBAL_SUM_SQL), (basics.group_count, basics.GROUP_COUNT_SQL),
    (basics.distinct_counts, basics.DISTINCT_COUNTS_SQL), (basics.union_all, gradebook.UNION_ALL_SQL),
    (basics.union_by_name, basics.UNION_BY_NAME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_matches_sql(spark, mid_dir, odd_dir, job, sql):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, data), sql, data)


def test_a_single_file_is_read_by_many_tasks_unless_a_value_breaks_lines(spark, tmp_path, monkeypatch):
    rows = [(i, f"Name {i}", None if i % 3 else "Art, \"new\"") for i in range(3000)]
    written = []
    monkeypatch.setattr(basics, "write_csv", lambda *args, **options: written.append(files.write_csv(*args, **options)) or written[-1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, more, split in (("plain", [], True), ("broken", [(-1, "Two\nlines", "\r\n")], False)):
            spark.createDataFrame(rows + more, "student_id long, full_name string, major string").write.parquet(f"{tmp_path}/{name}/roster.parquet")
            found = basics.csv_single_file_sink(spark, f"{tmp_path}/{name}")
            assert sorted(tuple(row) for row in found.collect()) == sorted(rows + more)
            assert (found.rdd.getNumPartitions() > 1) == split
            assert len(spark.read.format("binaryFile").load(written[-1]).select("path").collect()) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sort_and_head(spark, mid_dir):
    rows = basics.sort_desc(spark, mid_dir).select("war").collect()
    vals = [r.war for r in rows if r.war is not None]
    assert all(a >= b or a != a for a, b in zip(vals, vals[1:]))
    assert all(r.war is None for r in rows[len(vals):])
    top = basics.head_rows(spark, mid_dir).collect()
    assert len(top) == 10 and [r.war for r in top] == sorted([r.war for r in top], reverse=True)


def test_shape(spark, mid_dir):
    r = basics.shape(spark, mid_dir).first()
    assert r.columns == 20 and r.rows == spark.read.parquet(f"{mid_dir}/pitching_seasons.parquet").count()
    assert r.fields[0].name == "name" and r.fields[0].type == "string"


def test_month_cast(spark, mid_dir):
    for r in basics.cast_month_to_date(spark, mid_dir).collect():
        assert r.period.strftime("%Y-%m") == r.period_text


def test_zipped_csv_reader(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("dir/a.csv", 'id,name,n\n1,"x, y",5\n2,,NA\n3,z\n')
        zf.writestr("dir/b.CSV", "id,name,n\n4,w,notanumber\n")
        zf.writestr("readme.txt", "id\n9\n")
    # Made-up archive rows for the test.
    files = spark.createDataFrame([("land/a.zip", buf.getvalue()), ("land/c.csv", b"id\n1\n")],
                                  "path string, content binary")
    rows = sorted(tuple(r) for r in read_zipped_csv(files, {"id": "bigint", "name": "string", "n": "int"}.get).collect())
    assert rows == [("land/a.zip", "dir/a.csv", 1, "x, y", 5), ("land/a.zip", "dir/a.csv", 2, None, None),
                    ("land/a.zip", "dir/a.csv", 3, "z", None), ("land/a.zip", "dir/b.CSV", 4, "w", None)]


def test_archive_scan_returns_every_cell(spark, mid_dir):
    import csv
    want = []
    for r in spark.read.parquet(f"{mid_dir}/landed_files.parquet").collect():
        if r.path.lower().endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as zf:
                for m in zf.namelist():
                    if m.lower().endswith(".csv"):
                        want += [{**record, "path": r.path, "member": m}
                                 for record in csv.DictReader(io.StringIO(zf.read(m).decode()))]
    names = {name for record in want for name in record}
    text = lambda value: "" if value in (None, "NA") else str(value)
    key = lambda record: sorted((name, text(record.get(name))) for name in names)
    found = metro.archive_csv_scan(spark, mid_dir)
    assert set(found.columns) == names
    assert sorted(map(key, want)) == sorted(key(row.asDict()) for row in found.collect())


def test_range_requests(spark):
    rows = range_requests(spark, "http://h/stats", "season", 2022, 2024, {"qual": "0"}).orderBy("request_id").collect()
    assert [r.params["season"] for r in rows] == ["2022", "2023", "2024"]
    assert all(r.params["qual"] == "0" for r in rows)
    assert range_requests(spark, "http://h", "season", 2024, 2024).first().params == {"season": "2024"}


def test_csv_files_of_different_width_keep_every_cell(spark, tmp_path):
    from tableworks.sources.headers import read_csv_by_header
    # Made-up files: each has columns that the other lacks, in another order.
    files = {"a.csv": "id,2020-01\n1,5\n", "b.csv": "2020-02,id,2020-01\n7,2,6.5\n8,3,\n"}
    for names in (["a.csv", "b.csv"], ["b.csv", "a.csv"]):
        folder = tmp_path / names[0]
        folder.mkdir()
        for order, name in enumerate(names):
            (folder / f"{order}{name}").write_text(files[name])
        text = read_csv_by_header(spark, str(folder)).select("id", "2020-01", "2020-02")
        assert sorted(map(tuple, text.collect())) == [("1", "5", None), ("2", "6.5", "7"), ("3", None, "8")]
        typed = read_csv_by_header(spark, str(folder), infer=True).select("id", "2020-01", "2020-02")
        assert sorted(map(tuple, typed.collect()), key=lambda r: r[0]) == [(1, 5.0, None), (2, 6.5, 7), (3, None, 8)]


def test_large_csv_files_split(spark, tmp_path):
    from tableworks.sources.headers import read_csv_by_header
    (tmp_path / "big.csv").write_text("id,v\n" + "".join(f"{n},{'x' * 50}\n" for n in range(100_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        found = read_csv_by_header(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 3 and found.count() == 100_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_downloads_are_read_by_header(spark, mid_dir):
    import csv
    newest = {}
    for r in spark.read.parquet(f"{mid_dir}/csv_responses.parquet").filter("status = 200").collect():
        newest[r.request_id] = max(newest.get(r.request_id, r), r, key=lambda x: (x.fetched_at, x.response_id))
    want = [(r.request_id, *(record.get(name) or "" for name in ("region_id", "region_name", "2021-03", "2025-06")))
            for r in newest.values() for record in csv.DictReader(io.StringIO(r.body, newline=""))]
    found = metro.url_csv_scan(spark, mid_dir).select("request_id", "region_id", "region_name", "2021-03", "2025-06")
    text = lambda row: (row[0], *("" if v in (None, "NA") else str(v) for v in row[1:]))
    assert sorted(map(text, found.collect())) == sorted(map(text, want))
    stored = metro.ingest_remote_csv(spark, mid_dir)
    assert stored.count() == len(want) and "notes" not in stored.columns
