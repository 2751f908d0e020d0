"""The prefix trie against one built turn by turn from dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableworks.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = Counter(), Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items())


def found(table) -> Counter:
    return Counter(tuple(row) for row in table.select(COLUMNS).collect())


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: many share long beginnings and part anywhere, also far beyond one block."""
    picks = random.Random(seed)
    chats = {}
    for conv_id in range(60):
        start = picks.choice(list(chats.values()) or [[]])
        own = [(picks.choice(["user", "assistant"]), picks.choice(["", "a", "bé", "c\nd"])) for _ in range(picks.choice([0, 1, 3, 30]))]
        chats[conv_id * 7] = start[:picks.randint(0, 40)] + own
    return chats


@pytest.mark.parametrize("span", [1_000, 2])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, span):
    monkeypatch.setattr(prefixes, "SPAN", span)
    chats = made_up(span)
    rows = [(conv_id, place, role, text) for conv_id, turns in chats.items() for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv_id,) for conv_id in chats], "conv_id long")
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(chats)


def test_odd_turns(spark):
    """Made-up turns without number, role, text or conversation, of equal numbers, and very long ones."""
    long = "word " * 50_000
    rows = [(1, None, "user", "first"), (1, 5, None, None), (2, 1, "user", "first"), (2, 9, "", ""), (3, 1, "user", long), (4, 1, "user", long),
            (None, 1, "user", "lost"), (5, 1, "user", "twice"), (5, 1, "user", "twice"), (6, 1, "a", "x"), (6, 1, "b", "y"), (7, 1, "b", "y"), (7, 1, "a", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("old").alias(name) for name in ("place", "path", "n_convs", "depth", "a")])
    got = prefixes.prefix_trie(turns)
    shapes = Counter((row.conv_id, row.depth, row.n_convs, row.n_children) for row in got.collect())
    assert shapes == Counter([(1, 0, 7, 4), (1, 1, 2, 1), (1, 2, 2, 0), (3, 1, 2, 0), (5, 1, 1, 1), (5, 2, 1, 0), (6, 1, 2, 1), (6, 2, 2, 0)])
    assert got.filter("conv_id = 3 AND depth = 1").first().saved_tokens == len(long)


def test_no_conversations_give_no_rows(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
