"""Profiling: shape, missing values, categories, duplicates, distributions.

Each profile is a single aggregate over the table (or a frequency table built
by one shuffle) and is turned into rows with ``unpivot``/``inline`` on the
tiny aggregated result.  No per-column actions and no rows on the driver,
except one-row aggregates where a schema decision needs them
(:func:`drop_empty_columns`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.scalars import is_missing
from tableworks.operators.reshape import qcol
from tableworks.operators.sequence import ROWS_PER_PART, in_ordered_parts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
#: Equal rows are looked for among so many groups of rows with equal hashes.
HASH_BUCKETS = 1 << 18


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the int-like and floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def present(df: DataFrame, name: str) -> Column:
    """True where the column holds a value (not NULL, and not NaN for floats)."""
    return ~is_missing(qcol(name), _is_floating(df, name))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``, plus each column's name and type."""
    fields = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
                       for f in df.schema.fields])
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"), fields.alias("fields"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass: ``column_name, missing, all_missing``.

    NULL counts as missing, and so does NaN in floating-point columns.
    ``all_missing`` is true only for a non-empty table whose column is missing
    in every row.
    """
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~present(df, c)).alias(f"_m{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                     for i, c in enumerate(names)])
    return (agg.select("_rows", F.inline(rows))
            .select("column_name", "missing",
                    ((F.col("missing") == F.col("_rows")) & (F.col("_rows") > 0)).alias("all_missing")))


def empty_columns(df: DataFrame) -> list[str]:
    """Columns with no value in any row, found by one aggregate (one action).

    An empty table reports none, so its columns are kept.
    """
    names = df.columns
    if not names:
        return []
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(present(df, c)).alias(f"_p{i}") for i, c in enumerate(names)]).first()
    if row["_rows"] == 0:
        return []
    return [c for i, c in enumerate(names) if row[f"_p{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds no value; an empty table keeps all columns."""
    return df.drop(*empty_columns(df))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's categories, NULL included, compared exactly."""
    return df.select(qcol(column)).distinct()


def distinct_count(df: DataFrame, column: str) -> Column:
    """Aggregate: exact distinct count in which NULL counts as one value."""
    return (F.count_distinct(qcol(column))
            + F.coalesce(F.max(F.when(qcol(column).isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint")


def duplicate_count(df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """One row: rows beyond the first of each group of identical rows.

    NULL equals NULL.  Rows are first dealt into parts of about
    ``rows_per_part``, so no task holds more distinct rows than that, however
    well the files are compressed.  Rows that come so often that they would
    overfill a part are combined where they are read.
    """
    names = [qcol(c) for c in df.columns]
    hashable = [qcol(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    bucket = F.pmod(F.xxhash64(*hashable), F.lit(HASH_BUCKETS)) if hashable else F.lit(0)
    crowded = F.when(F.col("rows") > rows_per_part, F.col("bucket"))
    total, often = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows")).agg(F.sum("rows"), F.collect_list(crowded)).first()
    parts = math.ceil((total or 0) / rows_per_part)
    if parts < 2 or not hashable:
        groups = df.groupBy(*names).count().select("count")
    else:
        groups = df.filter(~bucket.isin(often)).repartition(parts, *hashable).groupBy(*names).count().select("count")
        if often:
            groups = groups.union(df.filter(bucket.isin(often)).groupBy(*names).count().select("count"))
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def non_null_counts_by(df: DataFrame, key: str, nan_is_missing: bool = False) -> DataFrame:
    """Per value of ``key`` (NULL keys left out), the number of rows where each
    other column is not NULL.  With ``nan_is_missing`` a floating-point NaN
    also counts as missing, as pandas counts it."""
    others = [c for c in df.columns if c != key]

    def counted(c: str) -> Column:
        return F.count(F.when(present(df, c), F.lit(1))) if nan_is_missing else F.count(qcol(c))

    return (df.filter(qcol(key).isNotNull())
            .groupBy(qcol(key))
            .agg(*[counted(c).alias(c) for c in others]))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts: ``bin, lower, upper, count``.

    Spans min to max of the present values; value v lands in bin
    ``floor((v - min) / w)`` and the maximum in the last bin.  A constant column
    is widened by 0.5 on each side.  Empty bins are kept with count 0; with no
    values there are no rows.
    """
    v = qcol(column).cast("double")
    values = df.filter(present(df, column)).select(v.alias("v"))
    bounds = values.agg(F.min("v").alias("_min"), F.max("v").alias("_max"), F.count(F.lit(1)).alias("_n"))
    bounds = (bounds.filter(F.col("_n") > 0)
              .select(F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                      F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins)))
    # bounds is a one-row aggregate, so joining it to every row is a broadcast of one row.
    idx = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    counts = (values.crossJoin(F.broadcast(bounds))
              .select(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").count())
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def distribution_shape(df: DataFrame, columns: list[str]) -> DataFrame:
    """Skewness, excess kurtosis and Jarque-Bera per column (population moments).

    ``column_name, n, skewness, excess_kurtosis, jarque_bera``; NULL and NaN
    are skipped; the moments are NULL when n = 0 or the variance is 0.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.when(present(df, c), qcol(c).cast("double"))
        aggs += [F.count(x).alias(f"_n{i}"), F.var_pop(x).alias(f"_v{i}"),
                 F.skewness(x).alias(f"_s{i}"), F.kurtosis(x).alias(f"_k{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        ok = (F.col(f"_n{i}") > 0) & (F.col(f"_v{i}") > 0)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
                             F.when(ok, F.col(f"_s{i}")).alias("skewness"),
                             F.when(ok, F.col(f"_k{i}")).alias("excess_kurtosis")))
    out = one.select(F.inline(F.array(*rows)))
    jb = F.col("n") / 6.0 * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4.0)
    return out.withColumn("jarque_bera", jb)


def present_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``column_name, v`` of the present values of ``columns`` as double."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(present(df, c), qcol(c).cast("double")).alias("v"))
                      for c in columns])
    return df.select(F.inline(cells)).filter(F.col("v").isNotNull())


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows, present, min, max, mean, sample stddev."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.when(present(df, c), qcol(c).cast("double"))
        aggs += [F.count(x).alias(f"_p{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"),
                 F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_sd{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present"),
                              (F.col("_rows") - F.col(f"_p{i}")).alias("missing"),
                              F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"),
                              F.col(f"_mean{i}").alias("mean"),
                              F.when(F.col(f"_p{i}") >= 2, F.col(f"_sd{i}")).alias("stddev"))
                     for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def cumulative_counts(freq: DataFrame, key: str, value: str, weight: str,
                      rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``cum`` (total weight of rows with ``value`` <= this one, per ``key``)
    and ``n`` (total weight per key) to a frequency table.

    A running sum over ``Window.partitionBy(key)`` would sort every distinct
    value of a key in one task.  Instead the running sum runs per part of at
    most about ``rows_per_part`` rows, and each part adds the total of the key's
    parts below it, taken from a summary with one row per key and part.
    """
    parts = in_ordered_parts(freq, [key, value], rows_per_part)
    within = Window.partitionBy(key, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = parts.groupBy(key, "_part").agg(F.sum(weight).alias("_size"))
    below = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, "_part", F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_offset"),
                         F.sum("_size").over(Window.partitionBy(key)).alias("n"))
    return (parts.withColumn("_within", F.sum(weight).over(within)).join(sizes, [key, "_part"])
            .withColumn("cum", F.col("_offset") + F.col("_within"))
            .drop("_part", "_within", "_offset"))


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact per-column summary of numeric columns.

    ``column_name, present, missing, distinct, min, max, mean, stddev, q1,
    median, q3, mode``.  Quartiles are nearest-rank (the smallest v with at
    least p * present values <= v); the mode breaks ties toward the smaller
    value.  Quartiles, mode and distinct come from a frequency table (one row
    per column and distinct value), which is far smaller than the table for
    measured statistics, with running counts from :func:`cumulative_counts`;
    :func:`approx_column_profile` avoids the frequency table altogether.
    """
    columns = columns if columns is not None else numeric_columns(df)
    moments = _moments(df, columns)
    freq = present_long(df, columns).groupBy("column_name", "v").count()
    cum = cumulative_counts(freq, "column_name", "v", "count")
    stats = cum.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.when(F.col("cum") >= F.col("n") * 0.25, F.col("v"))).alias("q1"),
        F.min(F.when(F.col("cum") >= F.col("n") * 0.5, F.col("v"))).alias("median"),
        F.min(F.when(F.col("cum") >= F.col("n") * 0.75, F.col("v"))).alias("q3"),
        F.max_by("v", F.struct(F.col("count"), -F.col("v"))).alias("mode"))
    return (moments.join(stats, "column_name", "left")
           .select("column_name", "present", "missing",
                   F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
                   "min", "max", "mean", "stddev", "q1", "median", "q3", "mode"))


def approx_column_profile(df: DataFrame, columns: list[str] | None = None,
                          accuracy: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Column profile for very large tables without a frequency table.

    Counts, range, mean and stddev are exact; ``distinct_approx`` is a
    HyperLogLog++ estimate (relative standard deviation ``rsd``) and the
    quartiles come from a mergeable quantile sketch with rank error about
    1/accuracy.  The sketches are grouped by column over the long form, so
    each task keeps one small sketch per column and the shuffle carries one
    partial sketch per column and task.
    """
    columns = columns if columns is not None else numeric_columns(df)
    moments = _moments(df, columns)
    sketch = (present_long(df, columns).groupBy("column_name")
              .agg(F.approx_count_distinct("v", rsd).alias("distinct_approx"),
                   F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
              .select("column_name", "distinct_approx", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    return (moments.join(sketch, "column_name", "left")
            .select("column_name", "present", "missing",
                    F.coalesce(F.col("distinct_approx"), F.lit(0)).cast("bigint").alias("distinct_approx"),
                    "min", "max", "mean", "stddev", "q1", "median", "q3"))


def in_all_periods(df: DataFrame, entity: str, period: str, by: str = "periods") -> DataFrame:
    """Entities seen in every period of the table: ``entity, <count>``.

    ``by="periods"`` counts an entity's distinct periods; ``by="rows"`` counts its
    rows, so repeated entity-period pairs count again.  NULL periods do not
    count.  The period total is a one-row aggregate joined by broadcast.
    """
    total = df.agg(F.count_distinct(qcol(period)).alias("_all"))
    if by == "periods":
        per = (df.filter(qcol(period).isNotNull()).select(qcol(entity), qcol(period)).distinct()
               .groupBy(qcol(entity)).agg(F.count(F.lit(1)).alias("_n")))
    elif by == "rows":
        per = df.groupBy(qcol(entity)).agg(F.count(F.lit(1)).alias("_n"))
    else:
        raise ValueError(f"by must be 'periods' or 'rows', not {by!r}")
    return (per.crossJoin(F.broadcast(total)).filter(F.col("_n") == F.col("_all"))
            .select(qcol(entity), F.col("_n").cast("bigint").alias("periods")))
