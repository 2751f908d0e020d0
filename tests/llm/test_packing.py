"""Packed sequences hold every id once and keep to all limits; token ids equal those of the tokenizer's own library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableworks.llm import reports, word_tokens
from tableworks.llm.packing import Limits, add_checksum, pack

SCHEMA = "doc_id long, ids array<int>, prompt_tokens int"


def check_pieces(pieces: list, examples: list[tuple], limits: Limits) -> None:
    sequences, rebuilt = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
        rebuilt[piece.doc_id].append(piece)
    prompts = {doc_id: prompt or 0 for doc_id, _, prompt in examples}
    for own in sequences.values():
        own.sort(key=lambda piece: piece.offset)
        ends = np.cumsum([piece.length for piece in own]).tolist()
        assert [piece.offset for piece in own] == [0, *ends[:-1]]
        assert ends[-1] == limits.tokens or ends[-1] & (ends[-1] - 1) == 0
        assert ends[-1] <= limits.tokens and len(own) <= limits.segments
        assert sum(max(0, p.start + p.length - max(p.start, prompts[p.doc_id])) for p in own) <= limits.loss_tokens
    for doc_id, ids, _ in examples:
        own = sorted(rebuilt.pop(doc_id, []), key=lambda piece: piece.start)
        assert [one for piece in own for one in piece.ids] == (ids or [])
        assert [piece.start for piece in own] == np.cumsum([0, *[piece.length for piece in own]]).tolist()[:-1]
        assert {piece.doc_tokens for piece in own} <= {len(ids or [])}
    assert not rebuilt


@pytest.mark.parametrize("limits", [Limits(64, 5, 64), Limits(64, 3, 20), Limits(1, 1, 1), Limits()])
def test_every_id_lies_in_one_piece_within_the_limits(spark, limits):
    picks = random.Random(limits.segments)
    examples = [(i, [picks.randrange(50_000) for _ in range(picks.choice([0, 1, 7, 30, 64, 300]))], picks.choice([None, 0, 3, 40, 1_000]))
                for i in range(150)] + [(1_000, None, None)]
    rows = spark.createDataFrame(examples, SCHEMA).withColumn("offset", F.lit("old"))
    check_pieces(pack(rows.repartition(3), limits).collect(), examples, limits)


def test_little_is_left_unfilled(spark):
    sizes = [random.Random(i).randrange(1, 900) for i in range(2_000)]
    rows = spark.range(2_000).select(F.col("id").alias("doc_id"), F.array_repeat(F.lit(1), F.element_at(F.lit(sizes), F.col("id").cast("int") + 1)).alias("ids"))
    pieces = pack(rows.coalesce(1)).groupBy("sequence_id").agg(F.sum("length").alias("length"))
    assert pieces.filter("length = 4096").count() == sum(sizes) // 4096


def test_limits_below_one_are_refused(spark):
    with pytest.raises(ValueError):
        Limits(segments=0)


def test_checksums_and_empty_tables(spark):
    one = add_checksum(pack(spark.createDataFrame([(1, [1, 2, 70_000], None)], SCHEMA))).orderBy("start").collect()
    assert [row.ids_crc32 for row in one] == [zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in one]
    assert add_checksum(pack(spark.createDataFrame([], SCHEMA))).count() == 0


def test_ids_equal_those_of_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], reports.WORD_TOKENIZER)
    exact = Tokenizer.from_file(path)
    exact.encode_special_tokens = True
    picks = random.Random(3)
    parts = ["'s", "'S", "ΑΣ", "ς", "İ", "<|endoftext|>", "</w>", " ", "̈", "é", "\n", "\t", "ab", "A", "12", "日本", " ", "\x1c", "\x85", "ſ", "Ᲊ"]
    texts = [None, "", " \n", "word " * 20_000, *["".join(picks.choice(parts) for _ in range(picks.randint(1, 12))) for _ in range(2_000)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("old"))
    with open(path, encoding="utf-8") as file:
        got = {row.doc_id: row.ids for row in word_tokens.encode_by_words(docs, file.read(), 2).collect()}
    assert got == {i: exact.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}
