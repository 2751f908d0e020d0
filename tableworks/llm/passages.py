"""Remove word passages that already stand earlier in the collection, found by super-k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, byte_texts, chunks, pack, unpack

WINDOW = 20
#: Words per minimiser candidate; a few words in a row are rarely as frequent as one.
MINIMISER = 3
#: Buckets per shuffle partition; a task sorts one bucket at a time.
BUCKETS = 4
NO_ID = 2**63 - 1

#: One row per bucket and batch of documents: packed strings of words, and where each starts.
CELLS = "bucket int, strings binary, docs binary, texts binary, starts binary, counts binary"
SPANS = "doc long, text_hash int, start int, end int"
SPAN_SCHEMA = pa.schema([("doc", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def text_hash(text: bytes) -> int:
    """A signed 32-bit hash that tells apart the texts of rows with equal ids."""
    return int(np.uint32(xxhash.xxh32_intdigest(text)).astype(np.int32))


def hash_runs(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes."""
    runs = max(0, len(words) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for offset in range(size if runs else 0):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor) + words[offset:offset + runs]
    return mixed ^ (mixed >> np.uint64(29))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def super_kmers(words: list[bytes], window: int, minimiser: int) -> Iterator[tuple[int, int, int]]:
    """(minimiser, first word, end word) of each run of windows that share their smallest word run."""
    if len(words) < window:
        return
    smallest = sliding_min(hash_runs(word_hashes(words), minimiser, 0x9E3779B97F4A7C15), window - minimiser + 1)
    starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    ends = np.append(starts[1:], len(smallest)) + window - 1
    yield from zip(smallest[starts].tolist(), starts.tolist(), ends.tolist())


def cut_documents(docs: DataFrame, buckets: int, window: int, minimiser: int) -> DataFrame:
    """Send every super-k-mer, as a packed string, to the bucket of its minimiser.

    A string that a batch holds more than once travels with its earliest place.
    The later places repeat it for certain and travel without words, as spans.
    """
    names = [part.split(" ")[0] for part in CELLS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 16_000_000):
                texts = byte_texts(part["text"])
                keys = [(NO_ID if doc is None else doc, text_hash(text)) for doc, text in zip(part["doc_id"].to_pylist(), texts)]
                first: dict[bytes, tuple[int, int, int]] = {}
                cells: dict[int, tuple[list, list, list, list, list]] = {}
                for row in sorted(range(len(keys)), key=keys.__getitem__):
                    words = texts[row].split()
                    for value, start, end in super_kmers(words, window, minimiser):
                        string, place = b" ".join(words[start:end]), (*keys[row], start)
                        known = first.setdefault(string, place)
                        cell = cells.setdefault(value % buckets, ([], [], [], [], []))
                        if known is place:
                            cell[0].append(string)
                        elif known == place:
                            continue
                        for column, item in zip(cell[1:], (*place, 0 if known is place else end - start)):
                            column.append(item)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(cells), pa.int32()),
                     *(pa.array([pack_cell(cell) for cell in column], pa.binary()) for column, pack_cell in (
                         ([c[0] for c in cells.values()], lambda strings: zstandard.compress(b"\n".join(strings), 3)),
                         ([c[1] for c in cells.values()], lambda docs: pack(docs, "<i8")),
                         ([c[2] for c in cells.values()], lambda hashes: pack(hashes, "<i4")),
                         ([c[3] for c in cells.values()], pack), ([c[4] for c in cells.values()], pack)))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, CELLS)


def repeated_windows(doc: np.ndarray, text: np.ndarray, start: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The places of all windows that equal one at an earlier place, by sorting their hashes."""
    order = np.argsort(high, kind="stable")
    same = high[order][1:] == high[order][:-1]
    often = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    often = often[np.lexsort((start[often], text[often], doc[often], low[often], high[often]))]
    new = np.ones(len(often), bool)
    new[1:] = (high[often][1:] != high[often][:-1]) | (low[often][1:] != low[often][:-1])
    first = often[np.maximum.accumulate(np.where(new, np.arange(len(often)), 0))]
    return often[(doc[often] != doc[first]) | (text[often] != text[first]) | (start[often] != start[first])]


def merge_spans(doc: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    """Spans that touch in the same document become one; no span may hold another of its document."""
    order = np.lexsort((start, text, doc))
    doc, text, start, end = doc[order], text[order], start[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True) if len(new) else new
    return pa.table([doc[new], text[new], start[new].astype(np.int32), end[last].astype(np.int32)], schema=SPAN_SCHEMA)


def sort_bucket(cells: pa.Table, window: int) -> pa.Table:
    """Count the windows of one bucket and return the spans of those that stand earlier too."""
    whole = lambda name, kind="<u4": np.concatenate([unpack(data, kind) for data in cells[name].to_pylist()])
    doc, text, start, counts = whole("docs", "<i8"), whole("texts", "<i4"), whole("starts").astype(np.int64), whole("counts")
    sure = counts > 0
    strings = [s for data in cells["strings"].to_pylist() for s in zstandard.decompress(data).split(b"\n") if s]
    lengths = np.fromiter((s.count(b" ") + 1 for s in strings), np.int64, len(strings))
    hashes = word_hashes(b" ".join(strings).split())
    of = np.repeat(np.arange(len(strings)), lengths)[:max(0, len(hashes) - window + 1)]
    inside = np.arange(len(of)) - (np.cumsum(lengths) - lengths)[of]
    whole_window = inside + window <= lengths[of]
    high, low = (hash_runs(hashes, window, factor)[whole_window] for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
    of, inside = of[whole_window], inside[whole_window]
    own_doc, own_text, own_start = doc[~sure][of], text[~sure][of], start[~sure][of] + inside
    later = repeated_windows(own_doc, own_text, own_start, high, low)
    found = merge_spans(own_doc[later], own_text[later], own_start[later], own_start[later] + window)
    known = merge_spans(doc[sure], text[sure], start[sure], start[sure] + counts[sure])
    return pa.concat_tables([found, known])


def repeated_spans(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """The spans of words, by document, in which every word lies in a window that stands earlier too."""
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = cut_documents(docs, buckets, window, minimiser)
    return cells.groupBy("bucket").applyInArrow(lambda table: sort_bucket(table, window), SPANS)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """Take out every word of a passage of ``window`` or more words that already stands earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; the first occurrence stays. Words are split at ASCII white space
    and compared unchanged. Every row stays, with its other columns; ``text``
    holds the words left, joined by one space, and ``n_words`` and ``n_removed``
    are added (or replaced). A null text has no words and becomes the empty text.
    Rows with equal ids are ordered by a hash of their text; rows that repeat id
    and text are one document, so they keep the same words. Rows without id come last.
    """
    marked = (docs.drop("n_words", "n_removed")
              .withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))))
    marked = add_columns(marked, T.StructType([T.StructField("_hash", T.IntegerType())]),
                         lambda batch: [[text_hash(text) for text in byte_texts(batch["text"])]])
    spans = (repeated_spans(docs, window, minimiser).groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    added = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                          T.StructField("n_removed", T.LongType())])

    def remove(batch: pa.RecordBatch) -> list:
        texts, totals, removed = [], [], []
        for text, spans in zip(byte_texts(batch["text"]), batch["_spans"].to_pylist()):
            words = text.split()
            gone = bytearray(len(words))
            for span in spans or ():
                gone[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
            texts.append(b" ".join(word for word, out in zip(words, gone) if not out).decode())
            totals.append(len(words))
            removed.append(gone.count(1))
        return [texts, totals, removed]

    joined = marked.join(spans.hint("shuffle_hash"), ["_doc", "_hash"], "left")
    return add_columns(joined, added, remove).select(*docs.drop("n_words", "n_removed").columns, "n_words", "n_removed")
