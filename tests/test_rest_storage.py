import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tableworks.plans import metro, storage
from tableworks.sinks.files import Sink, copy_dataset, write_dataset
from tableworks.sources.landed import landed_month_cells
from tableworks.sources.rest import fetch, fetch_linked, fetch_pages, land_responses, read_remote_csv
from tests.file_transport import FileTransport


def _write(root, segment, name, text):
    folder = os.path.join(root, segment)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name + ".body"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_fetch_and_paging_through_files(spark, tmp_path):
    root = str(tmp_path / "server")
    # Made-up listing pages: 250 records at page size 100, then an empty page.
    for page, n in ((1, 100), (2, 100), (3, 50), (4, 0)):
        _write(root, "venues", f"by_type=cafe&page={page}", "[" + ",".join(['{"id": "x"}'] * n) + "]")
    reqs = spark.createDataFrame([(1, "http://h/v1/venues", {"by_type": "cafe"})],
                                 "request_id long, url string, params map<string,string>")
    landed = []

    def land(df):
        path = str(tmp_path / f"landed_{len(landed)}")
        df.write.parquet(path)
        landed.append(path)
        return spark.read.parquet(path)

    pages = fetch_pages(reqs, lambda asked: fetch(asked, FileTransport(root)), land, page_size=100, wave=2).collect()
    ok = sorted((r.page, r.status) for r in pages)
    assert ok[:3] == [(1, 200), (2, 200), (3, 200)]
    assert len(landed) == 2
    one = fetch(reqs.withColumn("page", F.lit(3)), FileTransport(root)).first()
    assert one.status == 200 and one.body.count('"id"') == 50


def test_credentials_stay_out_of_rows_and_errors(spark, monkeypatch):
    from tableworks.sources.rest import HttpTransport
    # Made-up credential for the test.
    monkeypatch.setenv("TABLEWORKS_TEST_KEY", "s3cr3t-value")
    transport = HttpTransport(timeout=1, pause=0, secret_params={"api_key": "TABLEWORKS_TEST_KEY"})
    reqs = spark.createDataFrame([(1, "http://no-such-host.invalid/data?x=1")], "request_id long, url string")
    row = fetch(reqs, transport).first()
    assert row.status is None and "s3cr3t-value" not in (row.error or "") and "s3cr3t-value" not in row.url


def test_long_chains_end_and_loops_raise(spark):
    from tableworks.sources import rest

    class Chain(rest.HttpTransport):
        """Made-up server: each page links to the next, up to ``last``; /loop links back to its start."""

        def get(self, url, params=None):
            number = int(url.rsplit("/", 1)[1])
            after = (number + 1) % 3 if "loop" in url else number + 1
            headers = {"Link": f'<{after}>; rel="next"'} if number < 1001 else {}
            return 200, "[]", headers, None

    reqs = spark.createDataFrame([(1, "http://h/a/1")], "request_id long, url string")
    assert fetch_linked(reqs, Chain()).count() == 1001
    with pytest.raises(Exception, match="loop"):
        fetch_linked(reqs.withColumn("url", F.lit("http://h/loop/0")), Chain()).collect()


def test_remote_csv_parses_and_fails_on_error(spark, tmp_path):
    root = str(tmp_path / "server")
    # Made-up CSV downloads for the test; the second has other columns in another order.
    _write(root, "file.csv", "_", 'a,b\n1,"x, y"\n2,NA\n')
    _write(root, "more.csv", "_", 'c,a\r\n"two\nlines",3\r\n')
    reqs = spark.createDataFrame([(7, "http://h/file.csv"), (8, "http://h/more.csv")], "request_id long, url string")
    land = lambda answers: land_responses(answers, str(tmp_path / "landed"))
    types = lambda name: "int" if name == "a" else "string"
    rows = read_remote_csv(reqs, FileTransport(root), land, types).orderBy("a").select("request_id", "a", "b", "c")
    assert [tuple(r) for r in rows.collect()] == [(7, 1, "x, y", None), (7, 2, None, None), (8, 3, None, "two\nlines")]
    missing = spark.createDataFrame([(8, "http://h/none.csv")], "request_id long, url string")
    with pytest.raises(RuntimeError, match="download failed"):
        read_remote_csv(missing, FileTransport(root), land)


def test_round_trips_are_exact(spark, mid_dir, odd_dir, tmp_path):
    for i, data in enumerate((mid_dir, odd_dir)):
        for fn, table in ((storage.csv_round_trip, "roster"), (storage.parquet_round_trip, "grades"),
                          (storage.dataset_copy, "api_responses")):
            got = fn(spark, data, str(tmp_path / f"{fn.__name__}_{i}"))
            src = spark.read.parquet(f"{data}/{table}.parquet")
            assert got.schema == src.schema
            assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_csv_round_trip_odd_text(spark, tmp_path):
    # Made-up awkward text values for the test.
    rows = [(1, None, "", "  padded  ", 'a "quoted", comma'), (2, "line\nbreak", "é", "\\", "x")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string")
    from tableworks.sinks.files import write_csv
    from tableworks.sources.files import read_csv
    write_csv(df, str(tmp_path / "c"), null_value="\\N")
    back = read_csv(spark, str(tmp_path / "c"), schema=df.schema, null_value="\\N")
    assert sorted(back.collect()) == sorted(df.collect())


def test_copy_needs_a_sink_and_overwrites(spark, tmp_path):
    df = spark.range(3)
    with pytest.raises(ValueError):
        copy_dataset(df, None)
    path = str(tmp_path / "copy")
    copy_dataset(df, Sink("parquet", path))
    copy_dataset(df, Sink("parquet", path))
    assert spark.read.parquet(path).count() == 3


def test_delta_without_connector_is_a_clear_error(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Delta Lake connector"):
        write_dataset(spark.range(1), str(tmp_path / "d"), "delta")


def test_zip_and_csv_cells(spark, tmp_path):
    text = 'region_id,size_rank,region_name,region_type,state_code,notes,2020-01,2020-02\n5,1,"Big, City",msa,BC,,7,NA\n'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", text)
        zf.writestr("readme.txt", "not data")
    # Made-up landed files for the test.
    files = spark.createDataFrame(
        [("x/one.CSV", text.encode()), ("x/two.zip", buf.getvalue()), ("x/n.md", b"# note")],
        "path string, content binary").withColumn("modified_at", F.current_timestamp())
    cells = sorted((r.path, r.member, r.month_text, r.value) for r in landed_month_cells(files).collect())
    assert cells == [("x/one.CSV", "", "2020-01", 7), ("x/one.CSV", "", "2020-02", None),
                     ("x/two.zip", "a.csv", "2020-01", 7), ("x/two.zip", "a.csv", "2020-02", None)]


def test_metro_merge_matches_brute_force(spark, mid_dir, odd_dir):
    import csv
    for data in (mid_dir, odd_dir):
        best = {}
        for r in spark.read.parquet(f"{data}/landed_files.parquet").collect():
            name = r.path.rsplit("/", 1)[-1].lower()
            members = []
            if name.endswith(".csv"):
                members = [("", bytes(r.content))]
            elif name.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as zf:
                    members = [(m, zf.read(m)) for m in zf.namelist() if m.lower().endswith(".csv")]
            for member, blob in members:
                rd = csv.reader(io.StringIO(blob.decode("utf-8-sig")))
                header = next(rd)
                for rec in rd:
                    for i, h in enumerate(header):
                        if len(h) == 7 and h[4] == "-" and i < len(rec):
                            v = rec[i].strip()
                            val = None if v in ("", "NA") else int(v)
                            key = (int(rec[0]), h)
                            rank = (r.modified_at, r.path, member, -1 if val is None else 0, val or 0)
                            if key not in best or rank > best[key][0]:
                                best[key] = (rank, val)
        got = {(r.region_id, r.month.strftime("%Y-%m")): r.sales_count
               for r in metro.metro_counts_upsert(spark, data).collect()}
        assert got == {k: v[1] for k, v in best.items()}


def test_ingest_remote_csv_drops_empty_columns_and_fails_cleanly(spark, tmp_path):
    from tableworks.plans.ingest import ingest_remote_csv
    root = str(tmp_path / "server")
    # Made-up monthly CSV downloads for the test.
    _write(root, "a.csv", "_", "region_id,notes,2020-01\n1,,5\n2,,NA\n")
    _write(root, "b.csv", "_", "region_id,notes,2020-01\n3,,7\n")
    reqs = spark.createDataFrame([(1, "http://h/a.csv"), (2, "http://h/b.csv")], "request_id long, url string")
    out = ingest_remote_csv(reqs, FileTransport(root), "remote_csv_t", lambda name: "bigint")
    assert out.columns == ["request_id", "region_id", "2020-01"]
    assert sorted(tuple(r) for r in spark.read.table("bronze.remote_csv_t").collect()) == [(1, 1, 5), (1, 2, None), (2, 3, 7)]
    bad = spark.createDataFrame([(3, "http://h/missing.csv")], "request_id long, url string")
    with pytest.raises(Exception, match="download failed"):
        ingest_remote_csv(bad, FileTransport(root), "region_id bigint", "remote_csv_t")
    assert spark.read.table("bronze.remote_csv_t").count() == 3


def test_folders_from_elsewhere_are_never_replaced(spark, tmp_path):
    path = str(tmp_path / "kept")
    spark.range(5).write.parquet(path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_dataset(spark.range(1), path)
    assert spark.read.parquet(path).count() == 5
