"""Pack examples into training sequences under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns

#: Examples, and tokens, among which a task chooses at a time.
POOL, POOL_TOKENS = 1_000, 8_000_000

PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Packer:
    """Fills one sequence after another from a pool of examples."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.examples: list[tuple] = []
        #: Per example: ids already placed, all ids, and ids at the start that bear no loss.
        self.state = np.zeros((0, 3), np.int64)

    def add(self, doc_ids: list, ids: list[np.ndarray], prompts: np.ndarray) -> None:
        self.examples += zip(doc_ids, ids)
        self.state = np.concatenate([self.state, np.stack([np.zeros(len(ids), np.int64), [len(own) for own in ids], prompts], axis=1)])

    def full(self) -> bool:
        left = self.state[:, 1] - self.state[:, 0]
        return np.count_nonzero(left) >= POOL or int(left.sum()) >= POOL_TOKENS

    def empty(self) -> bool:
        return bool((self.state[:, 0] == self.state[:, 1]).all())

    def fill(self) -> list[tuple[int, int, int]]:
        """Choose the pieces of the next sequence, as example, start and end.

        Of the examples that fit, the one goes in whose needs point most in the
        direction of the room left, by their dot product. When none fits, the
        longest one is cut to fill the rest.
        """
        done, size, prompt = self.state.T
        room, pieces = self.limits.copy(), []
        needs = np.stack([size - done, np.ones_like(size), size - np.maximum(done, prompt.clip(max=size))], axis=1)
        waiting = needs[:, 0] > 0
        while room.min() > 0 and waiting.any():
            fits = waiting & (needs <= room).all(axis=1)
            if fits.any():
                one = int(np.where(fits, (needs / self.limits) @ (room / self.limits), -1).argmax())
                end = int(size[one])
            else:
                one = int(np.where(waiting, needs[:, 0], -1).argmax())
                end = int(min(size[one], done[one] + room[0], max(done[one], prompt[one]) + room[2]))
            start = int(done[one])
            pieces.append((one, start, end))
            room -= [end - start, 1, max(0, end - max(start, int(prompt[one])))]
            done[one], waiting[one] = end, False
        return pieces

    def drop_finished(self) -> None:
        left = np.flatnonzero(self.state[:, 0] < self.state[:, 1])
        self.examples, self.state = [self.examples[i] for i in left], self.state[left]


def cut_to_lengths(pieces: list[tuple[int, int, int]], full: int) -> Iterator[list[tuple[int, int, int, int]]]:
    """Divide a sequence that is not full into ones whose lengths are powers of two, which need no padding.

    Adds to each piece its offset.
    """
    left = sum(end - start for _, start, end in pieces)
    pieces = pieces[::-1]
    while left:
        length = left if left == full else 1 << (left.bit_length() - 1)
        sequence, offset = [], 0
        while offset < length:
            one, start, end = pieces.pop()
            cut = min(end, start + length - offset)
            sequence.append((one, start, cut, offset))
            offset += cut - start
            if cut < end:
                pieces.append((one, cut, end))
        yield sequence
        left -= length


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Place all ``ids`` of every example (``doc_id``, ``ids``) in sequences that keep to the ``limits``.

    Returns one row per piece: ``doc_id``, ``start`` (the example's ids before
    it), ``length``, ``ids``, ``doc_tokens`` (all ids of the example),
    ``sequence_id`` and ``offset``, its place in the sequence. Every id lies in
    exactly one piece. A sequence has either the full length or that of a power
    of two, so none needs padding.

    A column ``prompt_tokens``, if there is one, says how many ids at the start
    of an example bear no loss; without it, or where it is null, all ids do.
    Examples without ids have no pieces. Rows that repeat an id are examples of
    their own. Other columns are not read. Each task packs its own rows, so
    nothing moves; it holds a bounded pool of examples.
    """
    prompts = F.coalesce("prompt_tokens", F.lit(0)) if "prompt_tokens" in examples.columns else F.lit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(limits), TaskContext.get().partitionId() << 33

        def sequences(until_empty: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows: list[tuple] = []
            while packer.full() or until_empty and not packer.empty():
                for sequence in cut_to_lengths(packer.fill(), limits.tokens):
                    for one, start, end, offset in sequence:
                        doc_id, ids = packer.examples[one]
                        rows.append((doc_id, start, end - start, ids[start:end], len(ids), number, offset))
                    number += 1
                if len(rows) > 2_000:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)

        for batch in batches:
            lists = batch["ids"]
            for start in range(0, batch.num_rows, 100):
                part = lists.slice(start, 100)
                ids = [np.zeros(0, np.int32) if own.values is None else own.values.to_numpy(zero_copy_only=False).copy() for own in part]
                packer.add(batch["doc_id"].slice(start, 100).to_pylist(), ids,
                           batch["prompts"].slice(start, 100).to_numpy(zero_copy_only=False).astype(np.int64))
                packer.drop_finished()
                yield from sequences(until_empty=False)
        yield from sequences(until_empty=True)

    return examples.select(F.col("doc_id").cast("long"), "ids", prompts.cast("long").alias("prompts")).mapInArrow(run, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, length, ids, doc_tokens, sequence, offset = zip(*rows)
    longs = lambda values: pa.array(values, pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]).astype(np.int32)), pa.array(np.concatenate(ids).astype(np.int32)))
    return pa.RecordBatch.from_arrays(
        [longs(doc_id), longs(start), longs(length), lists, longs(doc_tokens), longs(sequence), longs(offset)],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def add_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of the ``ids`` as little-endian 32-bit numbers."""
    def check(batch: pa.RecordBatch) -> list:
        return [[zlib.crc32(own.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for own in batch["ids"]]]

    return add_columns(pieces, T.StructType([T.StructField("ids_crc32", T.LongType())]), check, column="ids")
