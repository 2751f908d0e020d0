"""Quality rules: document statistics, fixed limits on them, and a learned verdict."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, broadcast_value, byte_texts
from tableworks.llm.trees import TreeScorer, fit_trees

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: A document goes if the trees give at least this probability of low quality.
REJECT_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = T.StructType([*(T.StructField(name, T.LongType()) for name in COUNTS),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
#: The features of the learned verdict; with those marked True a document never seems better as they grow.
FEATURES = {"symbols_per_char": True, "exclamations_per_char": True, "bars_per_word": True, "upper_case_share": True,
            "repeated_words_share": True, "repeated_lines_share": True, "chars_per_word": False,
            "stops_per_word": False, "digits_per_char": False}


def repeat_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that the text holds more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for offset in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + own[offset:offset + n]
    _, place, count = np.unique(mixed, return_inverse=True, return_counts=True)
    covers = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[place] > 1)
    covers[starts] += 1
    covers[starts + window] -= 1
    return int((covers.cumsum() > 0).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and the features of one document."""
    words = text.split()
    each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    tally = lambda some: int(each[list(some)].sum())
    chars = len(text) - int(each[0x80:0xC0].sum()) - tally(SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    doubled = len(lines) - len(set(lines))
    repeated, symbols = repeat_words(words), tally(SYMBOLS)
    upper, lower = int(each[65:91].sum()), int(each[97:123].sum())
    shares = [(symbols, chars), (tally(b"!"), chars), (tally(b"|"), len(words)), (upper, upper + lower),
              (repeated, len(words)), (doubled, len(lines)), (chars, len(words)), (tally(b"."), len(words)),
              (int(each[48:58].sum()), chars)]
    return [len(words), chars, symbols, doubled, repeated], [part / max(1, whole) for part, whole in shares]


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of ``STATISTICS`` to each document; a null text has no words."""
    def compute(batch: pa.RecordBatch) -> list:
        counts, features = zip(*map(statistics, byte_texts(batch["text"])))
        return [*map(list, zip(*counts)), list(features)]

    return add_columns(docs, STATISTICS, compute)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeScorer | None:
    """Fit trees that tell low quality from ``labels`` (``doc_id``, ``quality`` 1 for good, 0 for bad).

    At most ``rows`` labelled documents are used, those with the smallest hash
    of their id. None without documents of both kinds.
    """
    chosen = (labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    known = add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("quality", "features").collect()
    y = np.array([1 - row["quality"] for row in known], float)
    if not 0 < y.sum() < len(y):
        return None
    rising = [place for place, grows in enumerate(FEATURES.values()) if grows]
    return fit_trees(np.array([row["features"] for row in known]), y, rising)


def judge_quality(docs: DataFrame, scorer: TreeScorer | None) -> DataFrame:
    """Add the statistics, ``base_failed``, ``reject_score`` and ``kept`` to every document.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of the words in repeated windows. Any other
    document is kept unless the trees reject it; without trees all of them are.
    All input columns stay, but for those of the new names. Null and empty texts
    fail, having no words.
    """
    held = broadcast_value(docs.sparkSession, scorer)

    def score(batch: pa.RecordBatch) -> list:
        features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return [held().probability(features) if held() else np.zeros(len(features))]

    scored = add_columns(add_statistics(docs), T.StructType([T.StructField("reject_score", T.DoubleType())]), score)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("reject_score") < REJECT_FROM)).drop("features"))
