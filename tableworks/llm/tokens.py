"""Byte-level BPE encoding and decoding of whole documents by way of their distinct words."""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, broadcast_value, chunks, pack, unpack

#: Splits a text into the words that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose words share one dictionary; it bounds what a task holds at a time.
BLOCK_BYTES = 16_000_000
#: Words whose slots or ids are put in place at a time; a longer text stands alone.
WORDS_AT_ONCE = 250_000
#: A byte that UTF-8 never uses.
BETWEEN = b"\xff"

#: Of a block's rows one has its documents and the positions of their words; each other one has words of one ``part``.
CELLS = "block long, part int, slots binary, words binary, doc_ids array<long>, lengths array<int>"
CELL_SCHEMA = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("slots", pa.binary()), ("words", pa.binary()),
                         ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])
CODES = "block long, slots binary, sizes binary, tokens binary, doc_ids array<long>, lengths array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordSlots(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


def split_block(texts: Iterable[str | None], parts: int) -> tuple[bytes, list[int], dict[int, tuple[bytes, bytes]]]:
    """A block's words by position, as slots of its own dictionary, and that dictionary cut up by task.

    Returns the packed slots of all texts in a row, the number of words per
    text, and for each part its packed slots and words. Frequent words get small
    slots. Texts are read one by one, and the positions are changed in place: of
    all that is made here, only the dictionary and one number per word stay in memory.
    """
    find, slots, found, lengths = regex.compile(SPLIT).findall, WordSlots(), array("I"), []
    for text in texts:
        words = find(text or "")
        found.extend(map(slots.__getitem__, words))
        lengths.append(len(words))
    words = list(slots)
    del slots
    sequence, counts = np.frombuffer(found, np.uint32), np.zeros(len(words), np.int64)
    runs = [sequence[start:start + WORDS_AT_ONCE] for start in range(0, len(sequence), WORDS_AT_ONCE)]
    for run in runs:
        counts += np.bincount(run, minlength=len(words))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    for run in runs:
        run[:] = rank[run]
    owner = np.fromiter((zlib.crc32(word.encode()) % parts for word in words), np.int64, len(words))[order]
    cells = {}
    for part in np.unique(owner).tolist():
        own = np.flatnonzero(owner == part)
        cells[part] = (pack(np.diff(own, prepend=0)),
                       zstandard.compress(BETWEEN.join(words[place].encode() for place in order[own].tolist())))
    del words
    return pack(sequence), lengths, cells


def explode_words(docs: DataFrame, parts: int) -> DataFrame:
    """Each block's positions, and its distinct words addressed to the tasks that encode them.

    A block is known by a hash of its ids and texts, so it keeps its name if its task runs again.
    """
    def explode_block(rows: pa.RecordBatch, task: int, number: int) -> pa.RecordBatch:
        ids = rows["doc_id"].to_pylist()
        name = xxhash.xxh3_64(repr((task, number, ids)))
        for text in rows["text"]:
            name.update(text.as_py() or "")
        block = int(np.uint64(name.intdigest()).astype(np.int64))
        sequence, lengths, cells = split_block((text.as_py() for text in rows["text"]), parts)
        return pa.RecordBatch.from_pylist(
            [{"block": block, "part": block % parts, "slots": sequence, "doc_ids": ids, "lengths": lengths},
             *({"block": block, "part": part, "slots": slots, "words": words} for part, (slots, words) in cells.items())],
            CELL_SCHEMA)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in chunks(batch, "text", BLOCK_BYTES):
                yield explode_block(rows, task, number)
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(explode, CELLS)


def encode_words(cells: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each distinct word once, and answer every block that asked for it; positions pass through."""
    held = broadcast_value(cells.sparkSession, ranks)

    def encode(batch: pa.Table) -> pa.Table:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=held(), special_tokens={})
        known: dict[bytes, list[int]] = {}
        sizes, tokens = [], []
        for data in batch["words"].to_pylist():
            if data is None:
                sizes.append(None)
                tokens.append(None)
                continue
            found = []
            for word in zstandard.decompress(data).split(BETWEEN):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encoding._encode_single_piece(word)
                found.append(ids)
            sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
            tokens.append(pack(np.array([token for ids in found for token in ids], np.uint32)))
        return pa.table([batch["block"], batch["slots"], pa.array(sizes, pa.binary()), pa.array(tokens, pa.binary()),
                         batch["doc_ids"], batch["lengths"]],
                        names=["block", "slots", "sizes", "tokens", "doc_ids", "lengths"])

    return cells.groupBy("part").applyInArrow(encode, CODES)


def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of one block's words back in the order of its texts, a few texts at a time."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    own = next(row for row in rows if row["doc_ids"] is not None)
    cells = [row for row in rows if row["doc_ids"] is None]
    gather = lambda arrays: np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int64)
    slots = gather(np.cumsum(unpack(row["slots"])) for row in cells)
    sizes = gather(unpack(row["sizes"]) for row in cells)
    tokens = gather(unpack(row["tokens"]) for row in cells).astype(np.int32)
    size_of, first_of = np.zeros(len(slots), np.int64), np.zeros(len(slots), np.int64)
    size_of[slots], first_of[slots] = sizes, np.cumsum(sizes) - sizes
    sequence, starts = unpack(own["slots"]), np.cumsum([0, *own["lengths"]])
    runs = [*np.unique(starts[:-1] // WORDS_AT_ONCE, return_index=True)[1].tolist(), len(own["doc_ids"])]
    for first, last in zip(runs, runs[1:]):
        words = sequence[starts[first]:starts[last]]
        lengths = size_of[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(first_of[words] - ends[:-1], lengths) + np.arange(ends[-1])
        offsets = ends[starts[first:last + 1] - starts[first]].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(own["doc_ids"][first:last], pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[places]))], names=["doc_id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole ``text`` and return ``doc_id`` and ``ids``, one row per input row.

    The texts stay in blocks of documents. Only their distinct words travel: each
    goes to one task, which encodes it once for all blocks, and its ids return to
    be put back by position. So a frequent word costs one entry per block.
    Special tokens are ordinary text. A text that is null or empty has no ids.
    Other input columns are not read; the ids must fit a long. The number of
    shuffle partitions sets over how many tasks the words are spread.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    codes = encode_words(explode_words(docs, parts), ranks)
    return codes.groupBy("block").applyInArrow(reassemble, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, by a join with the table of token bytes.

    The table has one entry per token, so it is joined where the ids are. Null
    ids, and ids with one that the table lacks, give null.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 2)
    for token, rank in ranks.items():
        table[rank] = token
    known = np.zeros(len(table), bool)
    known[list(ranks.values())] = True
    held = broadcast_value(tokens.sparkSession, (pa.array(table, pa.binary()), known))

    def look_up(batch: pa.RecordBatch) -> list:
        table, known = held()
        lists = batch["ids"]
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ids = np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1).astype(np.int64)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        wrong = np.concatenate([[0], np.cumsum(~known[ids])])[ends]
        found = table.take(pa.array(ids))
        places = np.frombuffer(found.buffers()[1], np.int32)[ends] if len(ids) else ends.astype(np.int32)
        decoded = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(places), found.buffers()[2] or pa.py_buffer(b"")])
        return [pc.if_else(pc.and_(lists.is_valid(), pa.array(wrong[1:] == wrong[:-1])), decoded, None)]

    return add_columns(tokens, T.StructType([T.StructField("decoded", T.BinaryType())]), look_up, column="ids")
