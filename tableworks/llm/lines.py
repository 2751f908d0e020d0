"""Drop lines that many documents share, looked up in a sharded minimal perfect hash."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, broadcast_value, byte_texts, chunks, stored

MIN_DOCS = 10
MIN_CHARS = 1
#: Lines per shard of the index; a shard takes about 13 bytes a line.
SHARD_LINES = 500_000
#: Lines broadcast at once, about 50 MB; a larger index is probed in several passes.
PASS_LINES = 4_000_000

INDEX = "shard int, sizes array<int>, words binary, fingerprints binary, counts binary"
MARKS = T.StructType([T.StructField("repeated", T.ArrayType(T.BooleanType()))])


def line_hashes(lines: list[bytes], min_chars: int = MIN_CHARS) -> list[bytes]:
    """A 16-byte hash of each line's key; b"" where the key is too short to count.

    The key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    keys = [line.strip().lower() for line in lines]
    return [xxhash.xxh3_128_digest(key) if len(key.decode()) >= min_chars else b"" for key in keys]


def as_pairs(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def document_counts(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The number of documents that hold each line, by line hash (``high``, ``low``).

    Each task first adds up its own documents, so a line found everywhere sends
    one row per batch, not one per document.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for part in chunks(batch, "text"):
                for text in byte_texts(part.column("text")):
                    found.update(set(line_hashes(text.split(b"\n"), min_chars)))
            found.pop(b"", None)
            pairs = as_pairs(list(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]),
                                              pa.array(list(found.values()), pa.int64())], ["high", "low", "n"])

    partial = docs.select("text").mapInArrow(count, "high long, low long, n long")
    return partial.groupBy("high", "low").agg(F.sum("n").alias("n_docs"))


def _slots(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (pairs[:, 0] ^ (pairs[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


class LineShard:
    """A minimal perfect hash over one shard's line hashes, with a fingerprint and a count per line.

    Every level is a bit array. A key that has its bit to itself stays there;
    keys that collide go to the next level. The number of bits set before a
    key's bit is its place in ``fingerprints`` and ``counts``. A line outside
    the index may reach a place too, but not with that place's fingerprint.
    """

    def __init__(self, sizes: list[int], words: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray):
        self.sizes, self.words, self.fingerprints, self.counts = sizes, words, fingerprints, counts
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.uint32)

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray) -> LineShard:
        sizes, words, left, level = [], [], np.arange(len(pairs)), 0
        while len(left):
            size = 64 * math.ceil(2 * len(left) / 64)
            slots = _slots(pairs[left], level, size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left, level = left[~alone[slots]], level + 1
        shard = cls(sizes, np.concatenate(words), np.zeros(len(pairs), np.uint64), np.zeros(len(pairs), np.uint32))
        places = shard._places(pairs)
        shard.fingerprints[places] = pairs[:, 1]
        shard.counts[places] = np.minimum(counts, 2**32 - 1)
        return shard

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each key; -1 where no level has its bit."""
        places, left, first = np.full(len(pairs), -1, np.int64), np.arange(len(pairs)), 0
        for level, size in enumerate(self.sizes):
            slots = _slots(pairs[left], level, size)
            word, bit = first + (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places[left[found]] = (self.before[word] + below)[found]
            left, first = left[~found], first + size // 64
        return places

    def count(self, pairs: np.ndarray) -> np.ndarray:
        """The number of documents of each line; 0 for a line outside the index."""
        places = self._places(pairs)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == pairs[known, 1]
        return np.where(known, self.counts[np.where(known, places, 0)], 0)


def shard_of(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (pairs[:, 0] >> np.uint64(32)) % np.uint64(shards)


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard, with the arrays of its ``LineShard``, built where the shard's lines meet."""
    def build(table: pa.Table) -> pa.Table:
        pairs = np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(np.uint64)
        index = LineShard.build(pairs, table["n_docs"].to_numpy())
        return pa.table({"shard": table["shard"][:1], "sizes": pa.array([index.sizes], pa.list_(pa.int32())),
                         "words": [index.words.tobytes()], "fingerprints": [index.fingerprints.tobytes()],
                         "counts": [index.counts.tobytes()]})

    number = F.pmod(F.shiftrightunsigned("high", 32), F.lit(shards)).cast("int")
    return lines.withColumn("shard", number).groupBy("shard").applyInArrow(build, INDEX)


def mark_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        shard_lines: int = SHARD_LINES, pass_lines: int = PASS_LINES) -> DataFrame:
    """Add ``repeated``: for each line of the text, whether at least ``min_docs`` documents hold it.

    Only lines held that often enter the index; the fingerprints turn all
    others away. The documents stay where they are and probe its arrays.
    """
    lines = stored(document_counts(docs, min_chars).filter(F.col("n_docs") >= min_docs), "lines")
    shards = max(1, math.ceil(lines.count() / shard_lines))
    index = stored(build_index(lines, shards), "line-index")
    per_pass = max(1, pass_lines // shard_lines)
    marked = docs.drop(*MARKS.names)
    for first in range(0, shards, per_pass):
        if first:
            marked = stored(marked, "line-marks")
        rows = index.filter(F.col("shard").between(first, first + per_pass - 1)).collect()
        held = broadcast_value(docs.sparkSession, {row["shard"]: _shard(row) for row in rows})
        marked = add_columns(marked, MARKS, _marker(held, shards, min_docs, min_chars, again=first > 0))
    return marked


def _shard(row) -> LineShard:
    return LineShard(row["sizes"], np.frombuffer(row["words"], np.uint64), np.frombuffer(row["fingerprints"], np.uint64),
                     np.frombuffer(row["counts"], np.uint32))


def _marker(held, shards: int, min_docs: int, min_chars: int, again: bool):
    def mark(batch: pa.RecordBatch) -> list:
        lines = [text.split(b"\n") for text in byte_texts(batch.column("text"))]
        hashes = line_hashes([line for own in lines for line in own], min_chars)
        there = np.array([bool(h) for h in hashes], bool)
        pairs = as_pairs([h for h in hashes if h])
        often, shard = np.zeros(len(pairs), bool), shard_of(pairs, shards)
        for number, index in held().items():
            own = shard == number
            often[own] = index.count(pairs[own]) >= min_docs
        marks = np.zeros(len(hashes), bool)
        marks[there] = often
        if again:
            marks |= batch.column("repeated").flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *map(len, lines)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(marks))]

    return mark


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Take lines that at least ``min_docs`` documents share out of every document.

    Lines count as equal without regard to white space at their ends and to the
    case of A-Z; a line of fewer than ``min_chars`` characters always stays, and
    a document counts once however often it repeats a line. All lines of such a
    key go, in every document, the first one too. Every row stays, with its
    other columns; ``text`` holds the lines left, and ``n_lines`` and
    ``n_dropped`` are added (or replaced). A null text is one empty line, and so
    becomes the empty text. An empty table gives an empty table.
    """
    marked = mark_repeated_lines(docs.drop("n_lines", "n_dropped"), min_docs, min_chars)
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    repeated = F.col("repeated")
    kept = F.filter(lines, lambda line, place: ~F.get(repeated, place))
    return (marked.withColumns({"n_lines": F.size(repeated).cast("long"),
                                "n_dropped": F.size(F.filter(repeated, lambda mark: mark)).cast("long"),
                                "text": F.array_join(kept, "\n")})
            .drop("repeated"))
