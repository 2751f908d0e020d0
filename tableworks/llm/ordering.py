"""Places of rows in the order of their group, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import stored


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, the first at 0."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def number_in_order(rows: DataFrame, group: str, order: list[str], ranges: Sequence[str | Column] = ()) -> DataFrame:
    """Add ``place``, the number of each row from 0 within its ``group``, in ascending ``order`` with nulls first.

    All rows are cut into ranges along group and order, and each range is
    numbered as it streams by, so a group may span many tasks. ``ranges`` says
    by what to cut if the order columns are long; it must not contradict the
    order. ``group`` must not be null. The result is stored.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("place", T.LongType()), T.StructField("_range", T.IntegerType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(group).to_numpy(zero_copy_only=False)
            starts = run_starts(keys)
            places = np.arange(len(keys)) - np.repeat(starts, np.diff([*starts, len(keys)]))
            if keys[0] == last:
                places[:starts[1] if len(starts) > 1 else None] += seen
            last, seen = keys[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()),
                                              pa.array(np.full(len(keys), own, np.int32))], names=schema.names)

    cut = rows.repartitionByRange(group, *(ranges or order)).sortWithinPartitions(group, *order)
    numbered = stored(cut.mapInArrow(number, schema), "numbered")
    sizes = numbered.groupBy(group, "_range").agg((F.max("place") + 1).alias("_size"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most one group reaches from one range into the next, so these are no more rows than there are ranges.
    starts = sizes.select(group, "_range", F.sum("_size").over(before).alias("_before")).filter("_before > 0")
    return (numbered.join(F.broadcast(starts), [group, "_range"], "left")
            .withColumn("place", F.col("place") + F.coalesce("_before", F.lit(0))).select(*rows.columns, "place"))
