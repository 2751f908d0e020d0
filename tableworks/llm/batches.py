"""Helpers shared by the text operators: bounded Arrow batches and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableworks.session import work_path

#: Text handled at a time inside a task; numpy work arrays are a few times larger.
CHUNK_BYTES = 4_000_000


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes; a longer value stands alone.

    The column holds text, or lists whose elements count as 4 bytes.
    """
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    sizes = pc.multiply(pc.list_value_length(values), 4) if lists else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each value; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def add_columns(rows: DataFrame, schema: T.StructType, compute: Callable[[pa.RecordBatch], list],
                column: str = "text") -> DataFrame:
    """Append columns that Python computes from Arrow batches.

    ``compute`` gets a batch of limited size in ``column`` and returns one list
    or array per field of ``schema``.  All input columns stay, but a new column
    replaces an input column of the same name.  No rows move between tasks.
    """
    kept = [f for f in rows.schema.fields if f.name.lower() not in {n.lower() for n in schema.names}]
    out = T.StructType([*kept, *schema.fields])
    types = [field.type for field in arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, column):
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(compute(part), types)]
                olds = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*olds, *made], names=out.names)

    return rows.mapInArrow(run, out)


def pack(values, kind: str = "<u4") -> bytes:
    """Compress numbers of one numpy type, their bytes of equal weight side by side."""
    values = np.ascontiguousarray(np.asarray(values).astype(kind, copy=False))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes.ravel(), 3)


def unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def broadcast_value(spark: SparkSession, value) -> Callable[[], object]:
    """Send a value of known size to every executor once; the returned function gives it inside a task.

    The value's classes travel with it, so workers don't import this package.
    """
    held, loaded = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get():
        if not loaded:
            loaded.append(cloudpickle.loads(held.value))
        return loaded[0]

    return get


def stored(rows: DataFrame, *name: str) -> DataFrame:
    """Write an intermediate table once below the shared folder and read it back.

    Later steps then start from files that every executor can reach, whichever
    executors have been lost meanwhile.
    """
    path = work_path(rows.sparkSession, "llm", *name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
