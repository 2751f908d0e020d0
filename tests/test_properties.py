"""Property tests: invariants that must hold for any input, not just the stored tables."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tableworks.operators.profile import non_null_counts_by, null_counts
from tableworks.operators.reshape import to_long

NAMES = st.lists(st.text(alphabet="aB _%()/.-9", max_size=8), min_size=1, max_size=8)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.integers(0, 30), st.integers(1, 6))
def test_unpivot_row_count(spark, rows, width):
    df = spark.range(rows).selectExpr("id", *[f"CAST(id * {i} AS INT) AS c{i}" for i in range(width)])
    assert to_long(df, ["id"]).count() == rows * width


def _brute_runs(pages, size):
    kept, complete = 0, False
    while (kept + 1) in pages:
        kept += 1
        if pages[kept] < size:
            complete = True
            break
    return kept, complete, None if complete else kept + 1


PAGES = st.dictionaries(st.integers(0, 8), st.integers(0, 4), max_size=7)


CELLS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)),
                           st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))),
                 max_size=25)


@SLOW
@given(CELLS)
def test_missing_counts_agree_with_pandas(spark, cells):
    df = spark.createDataFrame(cells, "k string, i int, d double")
    pdf = pd.DataFrame(cells, columns=["k", "i", "d"], dtype=object)
    want = {c: int(pdf[c].map(lambda v: v is None or (isinstance(v, float) and math.isnan(v))).sum())
            for c in pdf.columns}
    got = {r.column_name: r.missing for r in null_counts(df).collect()}
    assert got == want
    groups = pdf[pdf["k"].notna()].groupby("k")
    by_pandas = {r.k: (r.i, r.d) for r in non_null_counts_by(df, "k", nan_is_missing=True).collect()}
    assert by_pandas == {k: (int(g["i"].notna().sum()), int(g["d"].notna().sum())) for k, g in groups}
    by_null = {r.k: (r.i, r.d) for r in non_null_counts_by(df, "k").collect()}
    assert by_null == {k: (int(g["i"].map(lambda v: v is not None).sum()),
                           int(g["d"].map(lambda v: v is not None).sum())) for k, g in groups}
