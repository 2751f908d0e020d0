"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a collection of texts.

Every stage takes the documents that the stage before it kept, and its
decisions take effect: what it rejects is gone. All stages but the last return
the columns of their input, whatever their names; only the text and its length
change. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import decontaminate, lines, near_duplicates, quality, tokens
from tableworks.llm.batches import stored
from tableworks.llm.reports import RANKS
from tableworks.session import load_table


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all of the row but its text as ``record``, out of reach of the operators' own column names."""
    quoted = [f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*quoted).alias("record"))


def unpack(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the present text; ``changed`` gives new values for columns that exist."""
    new = {"text": F.col("text")} | changed
    return packed.select(*[new.get(name, F.col("record").getField(name)).alias(name) for name in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; their learned part is fitted on the labelled ones.

    Null and empty texts go. Repeated rows and rows without id are judged like any other.
    """
    scorer = quality.fit_quality(docs, load_table(spark, data_dir, "labels"))
    return unpack(quality.judge_quality(pack(docs), scorer).filter("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of every text; ``n_chars`` follows the new text.

    Every row stays; a null text becomes empty. Each row counts as a document, repeated or not.
    """
    return unpack(lines.drop_repeated_lines(pack(docs)), docs, n_chars=F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Of rows that repeat both id and text any one stays. Rows without id take
    part under a number made from their text, higher than any usual id.
    """
    made_up = F.lit(2**62) + F.pmod(F.xxhash64("text"), F.lit(2**61))
    packed = pack(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made_up))
    marks = stored(near_duplicates.near_duplicates(packed).groupBy("doc_id")
                   .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("NOT kept OR rows > 1"), "group-marks")
    left = packed.join(marks, "doc_id", "left").filter("kept IS NULL OR kept")
    repeated = left.filter("rows IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return unpack(left.filter("rows IS NULL").union(repeated), docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats benchmark passages; texts without words stay."""
    found = decontaminate.find_passages(pack(docs), load_table(spark, data_dir, "benchmark"))
    return unpack(found.filter(~decontaminate.contaminated(decontaminate.n_hit_words(), F.col("n_words"))), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, and the text that they decode to; a null text has none and becomes empty."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return (tokens.decode(tokens.encode(docs.select("doc_id", "text"), ranks), ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                    F.col("decoded").cast("string").alias("text")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder through all stages, each written and read again before the next."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus", name.replace(" ", "-"))
    return docs
