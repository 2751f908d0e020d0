"""Reshaping and join helpers: wide to long, star joins, anti joins, stacking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_long(df: DataFrame, ids: list[str], values: list[str] | None = None,
            name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column; NULL cells are kept.

    ``values`` defaults to every non-id column.  All value columns must share a
    type; cast them first otherwise.  Planned as a single ``Expand``, so the
    wide table is scanned once and column pruning still reaches the scan.
    """
    values = values if values is not None else [c for c in df.columns if c not in ids]
    return df.unpivot([qcol(c) for c in ids], [qcol(c) for c in values], name, value)


def enrich(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact table to several dimensions; orphan facts drop out.

    No join strategy is forced: Spark broadcasts a dimension only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles otherwise, and AQE re-plans on the sizes it observes.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` matches no row of ``right`` (left columns only)."""
    return left.join(right.select(key).distinct(), key, "left_anti")


def stack(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name; a column missing from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def head(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """First ``n`` rows under an explicit order (planned as a top-k)."""
    return df.orderBy(*order_by).limit(n)


def update_where(df: DataFrame, condition: Column, values: dict[str, object]) -> DataFrame:
    """Replace column values on rows matching ``condition`` only, in one projection."""
    return df.withColumns({
        c: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(qcol(c))
        for c, v in values.items()
    })
