"""Position and predecessor of each event in a per-key ordered sequence.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts all of a key's events in
one task; when one key holds a third of all rows that task is the job.  Here
all rows are first cut into parts of a fixed size along the order, and the
window runs per key *and* part.  The first event of each part takes its
predecessor from the last event of the key's previous part, found in a summary
with one row per key and part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableworks.session import materialize

ROWS_PER_PART = 500_000


def in_ordered_parts(df: DataFrame, order: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``_part``: rows of a part follow those of lower parts in ``order``, and
    no part holds many more than ``rows_per_part`` rows unless they are equal there.

    The result is stored, so every later step sees the same parts.
    """
    stored = materialize(df)
    parts = math.ceil(stored.count() / rows_per_part)
    if parts < 2:
        return stored.withColumn("_part", F.lit(0))
    return materialize(stored.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))


def with_predecessor(df: DataFrame, key: str, order: list[str], carry: list[str],
                     rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` under ``order``) and
    ``prev_<c>`` for each ``c`` in ``carry`` (NULL for the first event).

    ``order`` must be unique per key.
    """
    rank = F.struct(*[F.col(c) for c in order])
    within = Window.partitionBy(key, "_part").orderBy(*order)
    events = in_ordered_parts(df, [key, *order], rows_per_part).withColumn("_pos", F.row_number().over(within))
    for c in carry:
        events = events.withColumn(f"_lag_{c}", F.lag(c).over(within))

    per_part = events.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_size"),
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), rank).alias("_last"))
    across = Window.partitionBy(key).orderBy("_part")
    per_part = per_part.select(
        key, "_part",
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"))

    out = events.join(per_part, [key, "_part"], "inner")
    prev = {f"prev_{c}": F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")) for c in carry}
    return (out.withColumns({"seq": (F.col("_offset") + F.col("_pos")).cast("bigint"), **prev})
            .drop("_part", "_pos", "_offset", "_before", *[f"_lag_{c}" for c in carry]))
