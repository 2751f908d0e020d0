import math

import pytest

from pyspark.sql import functions as F
from tableworks.operators.profile import drop_empty_columns, histogram, null_counts
from tableworks.plans import pitching as pt
from tests.conftest import assert_matches_sql


def test_pitching_queries_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(pt.null_counts_report(spark, data), pt.NULL_COUNTS_SQL, data)
        assert_matches_sql(pt.era_histogram(spark, data), pt.HISTOGRAM_SQL, data)
        assert_matches_sql(pt.era_age_shape(spark, data), pt.DISTRIBUTION_SHAPE_SQL, data)
        assert_matches_sql(pt.column_profile_report(spark, data), pt.COLUMN_PROFILE_SQL, data)
        assert_matches_sql(pt.players_in_all_seasons(spark, data), pt.PRESENT_IN_ALL_PERIODS_SQL, data)
        assert_matches_sql(pt.answer_sheet_report(spark, data), pt.ANSWER_SHEET_SQL, data)
        assert_matches_sql(pt.ingest_season_stats(spark, data), pt.INGEST_SEASON_STATS_SQL, data)


def test_empty_columns_and_odd_names(spark):
    df = spark.createDataFrame([(None, float("nan"), "", 1)], "a int, `b.c` double, s string, k int")
    assert drop_empty_columns(df).columns == ["s", "k"]
    assert drop_empty_columns(df.limit(0)).columns == df.columns
    rows = {r.column_name: (r.missing, r.all_missing) for r in null_counts(df).collect()}
    assert rows == {"a": (1, True), "b.c": (1, True), "s": (0, False), "k": (0, False)}
    assert all(not r.all_missing for r in null_counts(df.limit(0)).collect())


def test_histogram_edges(spark):
    const = spark.createDataFrame([(3.0,), (3.0,), (None,)], "v double")
    rows = histogram(const, "v", 20).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].lower == 2.5 and math.isclose(rows[-1].upper, 3.5)
    assert sum(r["count"] for r in rows) == 2 and rows[10]["count"] == 2
    spread = spark.createDataFrame([(0.0,), (10.0,), (5.0,)], "v double")
    rows = histogram(spread, "v", 20).orderBy("bin").collect()
    assert rows[-1]["count"] == 1 and rows[0]["count"] == 1 and rows[10]["count"] == 1
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_shape_of_constant_is_null(spark):
    from tableworks.operators.profile import distribution_shape
    r = distribution_shape(spark.createDataFrame([(1.0,), (1.0,)], "v double"), ["v"]).first()
    assert r.n == 2 and r.skewness is None and r.excess_kurtosis is None and r.jarque_bera is None


def _nearest_rank(values, p):
    values = sorted(values)
    k = max(1, math.ceil(p * len(values)))
    return values, k


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_profile_within_bounds(spark, request, which):
    data = request.getfixturevalue(which)
    exact = {r.column_name: r for r in pt.column_profile_report(spark, data).collect()}
    approx = {r.column_name: r for r in pt.approx_column_profile_report(spark, data).collect()}
    assert set(exact) == set(approx) and len(exact) == 17
    df = spark.read.parquet(f"{data}/pitching_seasons.parquet")
    for name, e in exact.items():
        a = approx[name]
        assert (a.present, a.missing, a.min, a.max) == (e.present, e.missing, e.min, e.max)
        assert abs(a.distinct_approx - e.distinct) <= max(1, 0.05 * e.distinct)
        if e.present == 0:
            assert a.q1 is None
            continue
        vals = [r[0] for r in df.select(F.col(name).cast("double")).collect()
                if r[0] is not None and not math.isnan(r[0])]
        for p, got in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            ordered, k = _nearest_rank(vals, p)
            tol = max(1, int(0.01 * len(ordered)))
            lo, hi = ordered[max(0, k - 1 - tol)], ordered[min(len(ordered) - 1, k - 1 + tol)]
            assert lo <= got <= hi, (name, p, got, lo, hi)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_era_quantiles_within_bounds(spark, request, which):
    data = request.getfixturevalue(which)
    df = spark.read.parquet(f"{data}/pitching_seasons.parquet")
    by_season = {}
    for r in df.select("season", "era").collect():
        if r.era is not None and not math.isnan(r.era):
            by_season.setdefault(r.season, []).append(r.era)
    got = pt.approx_era_quantiles(spark, data).collect()
    assert {r.season for r in got} == set(by_season)
    for r in got:
        vals = by_season[r.season]
        assert r.n == len(vals)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ordered, k = _nearest_rank(vals, p)
            tol = max(1, int(0.01 * len(ordered)))
            assert ordered[max(0, k - 1 - tol)] <= v <= ordered[min(len(ordered) - 1, k - 1 + tol)]
