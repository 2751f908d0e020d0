"""Near duplicates against an exact comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tableworks.llm import near_duplicates as near


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows: list[tuple]) -> dict[int, int]:
    """The smallest id that each document reaches over links of at least 0.75."""
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((group[a], group[b]))
                    group = {doc: low if own == high else own for doc, own in group.items()}
    return group


def edited(words: list[str], changes: int, picks: random.Random) -> str:
    places = set(picks.sample(range(len(words)), changes))
    return " ".join(f"new{picks.random()}" if place in places else word for place, word in enumerate(words))


def template_family(pages: int, own: int = 42) -> list[str]:
    """Pages that share 200 words and are about 0.65 alike; the last 25 are twins of the first, about 0.8 alike."""
    picks = random.Random(3)
    frame = [f"frame{a}" for a in range(200)]
    texts = [" ".join([*frame, *(f"own{page}.{a}" for a in range(own))]) for page in range(pages - 25)]
    return texts + [" ".join([*text.split()[:-20], *(f"twin{picks.random()}" for _ in range(20))]) for text in texts[:25]]


@pytest.mark.parametrize("node", [near.NODE, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, node):
    """Small nodes and parts make the trees branch and cut large nodes into cells."""
    monkeypatch.setattr(near, "NODE", node)
    monkeypatch.setattr(near, "PART", node // 2)
    monkeypatch.setattr(near, "ANCHORS", 8)
    picks, texts = random.Random(1), [None, "", " \n", "one", "One", "two words"]
    for family in range(12):
        words = [f"w{family}.{picks.randrange(400)}" for _ in range(picks.choice([30, 120, 300]))]
        texts += [edited(words, picks.choice([0, 0, 1, 2, 3]), picks) for _ in range(picks.choice([2, 5, 60]))]
    rows = [*enumerate(texts), (3, "one")]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == all_pairs(rows)


def test_twins_are_found_in_a_family_of_similar_pages(spark):
    texts = template_family(3_000)
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {page: page - 2_975 if page >= 2_975 else page for page in range(3_000)}


def test_shared_shingles_are_counted_exactly():
    numbers = np.random.default_rng(5)
    sets = [np.unique(numbers.integers(0, 400, size).astype(np.uint64)) for size in numbers.integers(1, 300, 150)]
    assert (near.shared_shingles(sets) == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]).all()


def test_cut_groups_hold_every_pair():
    sizes = np.array([5, 1, 1, 30, 2, 2, 9, 1])
    pairs = {(a, b) for rows in near.bounded_groups(sizes, 20) for a in rows.tolist() for b in rows.tolist()}
    assert pairs == {(a, b) for a in range(8) for b in range(8)}
