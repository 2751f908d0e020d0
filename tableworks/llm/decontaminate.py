"""Find benchmark passages in documents by Wu-Manber search over words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, broadcast_value, byte_texts, stored
from tableworks.llm.words import plain_words

WINDOW = 13
#: Benchmark text searched for in one pass over the documents; its tables take about 50 times as much memory.
PASS_BYTES = 2_000_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                         T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class WindowSearch:
    """Wu-Manber tables for word windows of one length.

    ``shift`` tells, for each block of words that occurs in a window, how far
    the search may move on when the text shows that block; an unknown block
    lets it skip almost a whole window.  Where a window may end, ``buckets``
    gives the windows with that last block, and a direct comparison decides.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], size: int):
        self.size, self.block = size, min(3, size)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                key = window[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, size), size - end)
            self.buckets.setdefault(window[-self.block:], {})[window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Yield the start and the items of every window that occurs in ``words``."""
        size, block, shift = self.size, self.block, self.shift
        unknown, end = size - block + 1, size
        while end <= len(words):
            last = tuple(words[end - block:end])
            jump = shift.get(last, unknown)
            if jump:
                end += jump
                continue
            items = self.buckets[last].get(tuple(words[end - size:end]))
            if items is not None:
                yield end - size, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length: items shorter than ``window`` are one window of their own length."""
    by_size: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = plain_words((text or "").encode())
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_size.setdefault(size, {}).setdefault(tuple(words[start:start + size]), set()).update(
                [] if item is None else [item])
    return [WindowSearch(windows, size) for size, windows in by_size.items()]


def spans(marks: bytearray) -> list[tuple[int, int]]:
    """The runs of set marks as (start, end), end exclusive."""
    found, start = [], marks.find(1)
    while start >= 0:
        end = marks.find(0, start)
        end = len(marks) if end < 0 else end
        found.append((start, end))
        start = marks.find(1, end)
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a passage of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``.  A passage is any ``window``
    consecutive words of an item, or a shorter item as a whole.  Every input
    column stays; ``n_words``, ``hit_spans`` (word positions, end exclusive) and
    ``items`` (distinct ids as strings, of items with a passage here) are added
    and replace columns of those names.  A text that is null, empty or without
    words has no words and no hits, and such an item matches nothing.  Words of
    an item without id count as hit, but it isn't listed.  An empty benchmark
    leaves all documents clean.

    The search tables of ``pass_bytes`` of benchmark text are broadcast; a
    larger benchmark is searched for in several passes of that size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = docs.drop(*FOUND.names)
    for number in range(passes):
        if number:
            found = stored(found, "passages")
        rows = items.filter(part == number).collect()
        searches = broadcast_value(spark, build_searches(((r.item, r.text) for r in rows), window))
        found = add_columns(found, FOUND, _marker(searches, again=number > 0))
    return found


def _marker(searches, again: bool):
    def mark(batch: pa.RecordBatch) -> list:
        counts, hits, names = [], [], []
        known = zip(batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist()) if again else None
        for text in byte_texts(batch.column("text")):
            words = plain_words(text)
            marks, items = bytearray(len(words)), set()
            if known:
                earlier, listed = next(known)
                items.update(listed)
                for span in earlier:
                    marks[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
            for search in searches():
                for start, owners in search.find(words):
                    marks[start:start + search.size] = b"\1" * search.size
                    items |= owners
            counts.append(len(words))
            hits.append([{"start": a, "end": b} for a, b in spans(marks)])
            names.append(sorted(items))
        return [counts, hits, names]

    return mark


def contaminated(hit_words, n_words):
    """True where at least a twentieth of a document's words lie in benchmark passages."""
    return (hit_words > 0) & (20 * hit_words >= n_words)


def n_hit_words():
    """The number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + (s["end"] - s["start"]))
