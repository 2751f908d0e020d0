"""Normality test and rank correlations against plain versions, with ties, missing values and many parts."""

from __future__ import annotations

import itertools
import math
import random
from statistics import NormalDist, fmean, stdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableworks.operators.statistics import anderson_darling, log_normal_cdf, rank_correlations
from tableworks.plans import pitching
from tableworks.session import load_table


def plain_a2(values: list[float]) -> float | None:
    values = sorted(v for v in values if v is not None and math.isfinite(v))
    n = len(values)
    if n < 2 or values[0] == values[-1]:
        return None
    mean, deviation = fmean(values), stdev(values)
    p = [(v - mean) / deviation for v in values]
    return -n - sum((2 * i + 1) * (log_normal_cdf(p[i]) + log_normal_cdf(-p[n - 1 - i])) for i in range(n)) / n


def plain_correlations(table: pd.DataFrame) -> dict:
    found = {}
    for a, b in itertools.combinations(table.columns, 2):
        both = table[[a, b]].dropna()
        ranks = both.rank()
        varied = len(both) > 1 and both[a].nunique() > 1 and both[b].nunique() > 1
        found[a, b] = (len(both), float(np.corrcoef(ranks[a], ranks[b])[0, 1]) if varied else None)
    return found


def assert_same(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert got[pair][0] == n, pair
        assert (got[pair][1] is None) == (value is None) and (value is None or math.isclose(got[pair][1], value, abs_tol=1e-9)), pair


def correlations(df, **options) -> dict:
    return {(row.column_a, row.column_b): (row.n, row.rank_correlation) for row in rank_correlations(df, **options).collect()}


def test_logarithm_of_the_normal_distribution():
    for z in (-5.0, -1.0, 0.0, 2.0, 5.0):
        assert math.isclose(log_normal_cdf(z), math.log(NormalDist().cdf(z)), rel_tol=1e-9)
    assert math.isclose(log_normal_cdf(-30.0001), log_normal_cdf(-29.9999), rel_tol=1e-4)
    assert math.isfinite(log_normal_cdf(-1e6)) and log_normal_cdf(40.0) == 0.0


@pytest.mark.parametrize("rows_per_part", [500_000, 20])
def test_normality_equals_a_plain_version(spark, rows_per_part):
    picks = random.Random(2)
    columns = {"bell": [picks.gauss(3, 2) for _ in range(400)], "ties": [float(picks.choice([1, 1, 1, 2, 5])) for _ in range(400)],
               "far": [picks.gauss(0, 1) for _ in range(399)] + [1e9], "gaps": [picks.choice([None, math.nan, math.inf, 1.5, 2.5]) for _ in range(400)],
               "one": [0.1] * 400, "none": [None] * 400}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{name} double" for name in columns))
    got = {row.column_name: row for row in anderson_darling(df, list(columns), rows_per_part).collect()}
    for name, values in columns.items():
        expected = plain_a2(values)
        assert got[name].n == sum(v is not None and math.isfinite(v) for v in values)
        assert (got[name].a2 is None) == (expected is None) and (expected is None or math.isclose(got[name].a2, expected, rel_tol=1e-8, abs_tol=1e-9))
    assert got["bell"].is_normal and got["ties"].is_normal is False and got["one"].is_normal is None
    moved = anderson_darling(df.select((F.col("bell") * 7 + 1e6).alias("bell")), ["bell"]).first()
    assert math.isclose(moved.a2, got["bell"].a2, rel_tol=1e-6)


@pytest.mark.parametrize("rows_per_part", [500_000, 30])
def test_correlations_equal_a_plain_version(spark, rows_per_part):
    picks = np.random.default_rng(4)
    base = picks.normal(size=300)
    table = pd.DataFrame({"a": base, "b": np.round(base + picks.normal(size=300)), "c": np.where(picks.random(300) < 0.3, np.nan, -base),
                          "d": picks.integers(0, 3, 300).astype(float), "e": 7.0, "f": np.nan, "g": np.where(picks.random(300) < 0.99, np.nan, base)})
    df = spark.createDataFrame([tuple(None if i % 2 and math.isnan(v) else float(v) for v in row) for i, row in enumerate(table.to_numpy())],
                               ", ".join(f"{name} double" for name in table))
    assert_same(correlations(df, rows_per_part=rows_per_part), plain_correlations(table))


def test_an_empty_table_has_no_statistics(spark):
    df = spark.createDataFrame([], "a double, b int")
    assert correlations(df) == {("a", "b"): (0, None)}
    assert [tuple(row) for row in anderson_darling(df, ["a"]).collect()] == [("a", 0, None, None, None)]


def test_season_statistics(spark, small_dir):
    table = load_table(spark, small_dir, "pitching_seasons")
    numbers = table.select([f.name for f in table.schema.fields if f.dataType.typeName() in ("integer", "double")])
    got = {(row.column_a, row.column_b): (row.n, row.rank_correlation) for row in pitching.column_associations(spark, small_dir).collect()}
    assert len(got) == 136
    assert_same(got, plain_correlations(numbers.toPandas().astype(float)))
    for row in pitching.normality_test(spark, small_dir).collect():
        assert math.isclose(row.a2, plain_a2([r[0] for r in table.select(row.column_name).collect()]), rel_tol=1e-8)
