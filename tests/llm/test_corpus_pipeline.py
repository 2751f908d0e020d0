"""Each stage of the corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ("repeated", "features", "n_words", "kept", "items", "record", "rows", "ids", "node", "base_failed", "n_lines", "a.b")


def prose(seed: int, words: int = 120) -> str:
    picks = random.Random(seed)
    return " ".join("".join(picks.choices("abcdefghijklmnop", k=5)) for _ in range(words))


ITEM = prose(999, 40)
BASE = prose(1)
ROWS = [(1, BASE), (2, BASE + " end"), (3, prose(3)), (3, prose(3)), (None, prose(4)), (None, prose(4)), (None, BASE),
        (5, "too short"), (6, None), (7, ""), (8, f"{prose(8)} {ITEM}"), (9, "again and again we say " * 30),
        *((20 + a, f"{prose(20 + a)}\nSubscribe to our list") for a in range(10))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.select("*", *(F.lit("own").alias(name) for name in CLASHES)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(rows) -> list:
    return sorted((row.doc_id for row in rows), key=lambda own: (own is None, own))


KEPT = {"keep_good_documents": [1, 2, 3, 3, 8, *range(20, 30), None, None, None],
        "drop_shared_lines": [1, 2, 3, 3, 5, 6, 7, 8, 9, *range(20, 30), None, None, None],
        "keep_one_of_each_group": [1, 3, 5, 6, 7, 8, 9, *range(20, 30), None],
        "drop_contaminated_documents": [1, 2, 3, 3, 5, 6, 7, 9, *range(20, 30), None, None, None]}


@pytest.mark.parametrize("stage", KEPT)
def test_a_stage_drops_what_it_should_and_leaves_other_columns_alone(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = getattr(corpus_pipeline, stage)(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert ids(rows) == KEPT[stage]
    assert {row[name] for row in rows for name in CLASHES} == {"own"}
    if stage == "drop_shared_lines":
        assert {row.doc_id: row.text for row in rows if row.doc_id and row.doc_id >= 20} == {20 + a: prose(20 + a) for a in range(10)}
        assert all(row.n_chars == len(row.text) for row in rows)
    else:
        assert {(row.doc_id, row.text) for row in rows} <= set(ROWS)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_all_stages_together(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {1: BASE, 3: prose(3), None: prose(4)} | {20 + a: prose(20 + a) for a in range(10)}
    assert len(found) == len(texts) and {row.doc_id: row.text for row in found} == texts
    assert all(row.n_tokens == len(row.ids) > 0 for row in found)
