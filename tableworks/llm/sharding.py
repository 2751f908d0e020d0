"""Weighted rendezvous sharding of records by a stable key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tableworks.llm.batches import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for ``key``; shard ``i`` has ``weights[i]``.

    Each shard scores a key on its own, by ``weight / -ln(u)`` with ``u`` a hash
    of key and shard in (0, 1).  A shard therefore gets keys in proportion to
    its weight, and a further shard takes over only the keys it scores highest;
    no other key moves.  A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        unit = (bits + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((F.lit(float(weight)) / -F.log(unit)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_in_groups(rows: DataFrame, group: str, name: str, rows_per_block: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large a group is.

    Rows are spread evenly over blocks and numbered there; each block starts
    where the blocks before it end.  No task sorts more than about one block,
    also if all rows share a group.  ``rows`` should be narrow: they are stored
    once, so that counting and numbering see the same rows.
    """
    placed = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbering")
    blocks = max(1, math.ceil(placed.count() / rows_per_block))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    counts = placed.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = W.partitionBy(group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("_group"), F.col("_block").alias("_start_block"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(W.partitionBy(group, "_block").orderBy("_row"))
    return (placed.withColumn("_inside", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_start_block")))
            .withColumn(name, (F.col("_start") + F.col("_inside") - 1).cast("long"))
            .drop("_row", "_block", "_inside", "_group", "_start_block", "_start"))


def shard_records(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """Place every document in a shard by its ``doc_id`` alone.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``grown_shard`` (the shard once one more, of ``next_weight``, is
    there) and ``slot``, the row's place in its shard.  A null text has size 1.
    Rows that repeat an id share its shard and get slots of their own.  Other
    input columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"),
                         rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
                         rendezvous_shard(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"))
    return number_in_groups(placed, "shard", "slot")
