"""The text operators applied to a folder of tables, one result row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import (archive, decontaminate, licenses, lines, near_duplicates, packing, passages, quality,
                            secrets, sharding, tokens, word_tokens)
from tableworks.session import load_table, work_path

SHARDS = 8
RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
#: The id that ends every document in a training sequence.
END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = decontaminate.find_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                                        load_table(spark, data_dir, "benchmark"))
    n_hit = decontaminate.n_hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        decontaminate.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight equal shards by document id, each row's slot there, and its shard once a ninth is added."""
    placed = sharding.shard_records(load_table(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents hold them, and what is left."""
    left = lines.drop_repeated_lines(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then list the records as the archives give them back."""
    files = archive.write_archives(load_table(spark, data_dir, "pages"), work_path(spark, "llm", "archives"))
    return archive.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    found = tokens.decode(tokens.encode(load_table(spark, data_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality statistics, and whether the rules keep it."""
    docs = load_table(spark, data_dir, "documents")
    scorer = quality.fit_quality(docs, load_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), scorer).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "reject_score")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document: how many of each kind, and where."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    spans = F.col("secrets")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), count("format"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document, as name:start:end in words, and the best coverage of one."""
    found = licenses.find_licenses(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    notices = F.col("licenses")
    listed = F.transform(notices, lambda n: F.concat_ws(":", n["name"], n["start"], n["end"]))
    return found.select("doc_id", F.size(notices).cast("long").alias("n_notices"),
                        F.array_join(listed, ",").alias("notices"), F.array_max(notices["coverage"]).alias("coverage"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because a passage of 20 words stands earlier too, and what is left."""
    left = passages.drop_repeated_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(load_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 4,096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        docs = word_tokens.encode_by_words(load_table(spark, data_dir, "documents").select("doc_id", "text"), file.read(), END_OF_DOCUMENT)
    return packing.add_checksum(packing.pack(docs)).drop("ids")
