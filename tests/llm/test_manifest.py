"""The manifest against a Merkle tree built with lists."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tableworks.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top above some digests, and for each of them all siblings on the way there."""
    beside, places = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(places):
            run = runs[place // 16]
            beside[leaf] += "".join(run[:place % 16] + run[place % 16 + 1:])
            places[leaf] = place // 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> Counter:
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, digest(*map(field, row)), row))
    order = sorted(sources, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: plain_tree([leaf for *_, leaf, _ in sorted(sources[source])]) for source in order}
    root, upper = plain_tree([trees[source][0] for source in order])
    return Counter((row[0], leaf, trees[source][0], root, digest(below + above)) for source, above in zip(order, upper)
                   for (*_, leaf, row), below in zip(sorted(sources[source]), trees[source][1]))


def proven(rows):
    records = rows.withColumn("leaf", manifest.record_digest(*manifest.FIELDS))
    return manifest.prove_records(records)


def test_equals_a_tree_built_with_lists(spark):
    picks = random.Random(5)
    sizes = {None: 17, "": 1, "a": 300, "B": 16, "é": 2, "z": 33} | {f"s{i}": 1 for i in range(20)}
    rows = [(len(source or "") * 10_000 + i * 3, source, picks.choice([None, "en"]), picks.choice([None, 5]), picks.choice([None, "", "Tëxt", "1:a"]))
            for source, size in sizes.items() for i in range(size)]
    rows += [(None, "a", None, None, "x"), (None, "a", None, None, "y"), (3, "a", "en", 1, "again"), (3, "a", "en", 1, "again"), (9, "a", "en", 9, "word " * 60_000)]
    picks.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("old").alias(name) for name in ("place", "tree", "digest", "proof", "size")])
    got = proven(table).select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"))
    got = got.collect()
    assert Counter(tuple(row)[:5] for row in got) == plain_manifest(rows)
    assert all(row.folded == row.root for row in got)


def test_one_record_is_its_own_root(spark):
    one = proven(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect()
    assert [(row.leaf, row.subroot, row.proof) for row in one] == [(one[0].root, one[0].root, [])]


def test_no_records_give_no_rows(spark):
    assert proven(spark.createDataFrame([], SCHEMA)).count() == 0
