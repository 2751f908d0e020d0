"""Statistics over the ranks of a whole table: a normality test and rank correlations.

Ranks come from frequency tables with running counts, so no task sorts a whole
column and a value that fills a third of the rows is counted once per task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.profile import cumulative_counts, numeric_columns, present, present_long
from tableworks.operators.reshape import qcol
from tableworks.operators.sequence import ROWS_PER_PART, in_ordered_parts
from tableworks.session import materialize, ship_by_value

ship_by_value(__name__)

#: The 5 % level of the adjusted Anderson-Darling statistic when mean and deviation are estimated.
NORMAL_BELOW = 0.752


def log_normal_cdf(z: float) -> float:
    """The logarithm of the probability that a standard normal variable is at most ``z``, also far from 0."""
    if z > 0:
        return math.log1p(-math.erfc(z / math.sqrt(2)) / 2)
    if z > -30:
        return math.log(math.erfc(-z / math.sqrt(2)) / 2)
    # The probability itself is too small for a float here; its asymptotic series is exact to twelve digits.
    tail = 1 - z**-2 + 3 * z**-4 - 15 * z**-6
    return -z * z / 2 - math.log(-z) - math.log(2 * math.pi) / 2 + math.log(tail)


@F.pandas_udf(T.DoubleType())
def log_probability(z: pd.Series) -> pd.Series:
    return z.map(log_normal_cdf)


def anderson_darling(df: DataFrame, columns: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Are the columns normally distributed?  ``column_name, n, a2, a2_adjusted, is_normal`` per column.

    NULL, NaN and infinite values are skipped and repeated values count.  With
    fewer than two values, or equal ones only, the last three are NULL.
    """
    values = present_long(df, columns).filter(F.abs("v") < float("inf"))
    moments = values.groupBy("column_name").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("deviation"),
                                                F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranked = cumulative_counts(values.groupBy("column_name", "v").count(), "column_name", "v", "count", rows_per_part).drop("n")
    spread = moments.filter("low < high").select("column_name", "mean", "deviation", "n")
    z = (F.col("v") - F.col("mean")) / F.col("deviation")
    tails = ranked.join(F.broadcast(spread), "column_name").withColumns({"below": log_probability(z), "above": log_probability(-z)})
    # Equal values share their logarithms, so each distinct one adds the weights of all ranks that it takes up.
    # Weights are taken relative to n, which keeps the terms small: their sum is the statistic itself.
    up, down = 2 * F.col("cum") - F.col("count"), 2 * (F.col("n") - F.col("cum")) + F.col("count")
    term = -F.col("count") * (1 + up / F.col("n") * F.col("below") + down / F.col("n") * F.col("above"))
    a2 = tails.groupBy("column_name").agg(F.sum(term).alias("a2"))
    names = df.sparkSession.createDataFrame([(name,) for name in columns], "column_name string")
    n = F.coalesce("n", F.lit(0))
    return (names.join(moments.select("column_name", "n"), "column_name", "left").join(a2, "column_name", "left")
            .select("column_name", n.alias("n"), "a2", (F.col("a2") * (1 + 0.75 / n + 2.25 / (n * n.cast("double")))).alias("a2_adjusted"))
            .withColumn("is_normal", F.col("a2_adjusted") < NORMAL_BELOW))


def centred_ranks(cells: DataFrame, columns: int, rows_per_part: int) -> DataFrame:
    """For every value of every column, its rank among the rows that also have each other column.

    Equal values share their mean rank, and ranks are counted from the middle.
    """
    with_other = [F.sum(F.when(F.getbit("filled", F.lit(other)) == 1, F.col("n")).otherwise(0)).alias(f"c{other}") for other in range(columns)]
    counts = cells.groupBy("place", "v", "filled").agg(F.count("*").alias("n")).groupBy("place", "v").agg(*with_other)
    parts = in_ordered_parts(counts, ["place", "v"], rows_per_part)
    names = [f"c{other}" for other in range(columns)]
    in_part = Window.partitionBy("place", "_part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    before, whole = Window.partitionBy("place").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("place")
    # One row per column and part.
    sums = parts.groupBy("place", "_part").agg(*[F.sum(name).alias(name) for name in names]).select(
        "place", "_part", F.array(*[F.coalesce(F.sum(name).over(before), F.lit(0)) for name in names]).alias("before"),
        F.array(*[F.sum(name).over(whole) for name in names]).alias("all"))
    rank = lambda i, name: F.col("before")[i] + F.col(f"up_to_{name}") - (F.col(name) - 1) / 2 - (F.col("all")[i] + 1) / 2
    return (parts.withColumns({f"up_to_{name}": F.sum(name).over(in_part) for name in names}).join(F.broadcast(sums), ["place", "_part"])
            .select("place", "v", F.array(*[rank(i, name) for i, name in enumerate(names)]).alias("ranks")))


def rank_correlations(df: DataFrame, columns: list[str] | None = None, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Spearman's coefficient of every pair of numeric columns: ``column_a, column_b, n, rank_correlation``.

    Each pair is ranked anew over the ``n`` rows in which neither value is
    missing (NULL or NaN); equal values share their mean rank.  The coefficient
    is NULL if a column has a single value there.  At most 63 columns.
    """
    columns = columns if columns is not None else numeric_columns(df)
    size = len(columns)
    if size > 63:
        raise ValueError(f"{size} columns are more than 63")
    filled: Column = F.lit(0).cast("bigint")
    for place, name in enumerate(columns):
        filled = filled + F.when(present(df, name), F.lit(1 << place)).otherwise(0)
    values = [F.struct(F.lit(place).alias("place"), F.when(present(df, name), qcol(name).cast("double")).alias("v")) for place, name in enumerate(columns)]
    # Stored, so that both uses see the same row numbers.
    numbered = df.select(F.monotonically_increasing_id().alias("row"), filled.alias("filled"), F.array(*values).alias("values"))
    cells = materialize(numbered.select("row", "filled", F.inline("values")).filter("v IS NOT NULL"))
    rows = (cells.join(centred_ranks(cells, size, rows_per_part), ["place", "v"]).groupBy("row")
            .agg(F.collect_list(F.struct("place", "ranks")).alias("cells")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the rows of a task: for each pair, how many have both, and the products of ranks."""
        both, squares, products = (np.zeros((size, size)) for _ in range(3))
        for batch in (whole.slice(first, 1_000) for whole in batches for first in range(0, whole.num_rows, 1_000)):
            lists = batch.column("cells")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            flat = lists.flatten()
            place = flat.field("place").to_numpy()
            ranks = np.zeros((batch.num_rows, size, size))
            ranks[row, place] = flat.field("ranks").flatten().to_numpy().reshape(-1, size)
            has = np.zeros((batch.num_rows, size))
            has[row, place] = 1
            both += has.T @ has
            squares += np.einsum("rab,rb->ab", ranks**2, has)
            products += np.einsum("rab,rba->ab", ranks, ranks)
        a, b = np.triu_indices(size, 1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (a, b, both[a, b], squares[a, b], squares[b, a], products[a, b])],
                                         names=["a", "b", "n", "aa", "bb", "ab"])

    sums = rows.mapInArrow(multiply, "a long, b long, n double, aa double, bb double, ab double").groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in ("n", "aa", "bb", "ab")])
    pairs = df.sparkSession.createDataFrame([(a, b, columns[a], columns[b]) for a, b in itertools.combinations(range(size), 2)],
                                            "a long, b long, column_a string, column_b string")
    varied = (F.col("aa") > 0) & (F.col("bb") > 0)
    ratio = F.col("ab") / F.sqrt("aa") / F.sqrt("bb")
    return pairs.join(sums, ["a", "b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("rank_correlation"))
