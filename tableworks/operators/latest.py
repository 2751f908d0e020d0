"""Pick one winning row per key.

Winners are chosen with ``max_by`` over a struct of ordering columns rather
than a window: the aggregate combines partially on the map side, so a key that
holds a third of all rows costs one small partial result per task instead of
one giant sorted partition in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.operators.reshape import qcol


def latest_by(df: DataFrame, keys: list[str], order: list[str],
              values: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns are compared left to right, so later columns break ties
    of earlier ones; make the tuple unique per key for a deterministic result.
    Returns ``keys`` followed by ``values`` (default: every other column).
    """
    values = values if values is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[qcol(c).alias(c) for c in values])
    rank = F.struct(*[qcol(c).alias(c) for c in order])
    won = df.groupBy(*[qcol(k) for k in keys]).agg(F.max_by(payload, rank).alias("_won"))
    return won.select(*[qcol(k) for k in keys], *[F.col("_won")[c].alias(c) for c in values])
