"""Almost equal names against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import time
from collections import Counter
from tableworks.plans import directory


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, one in enumerate(a):
        last, row = row, [i + 1]
        for j, other in enumerate(b):
            row.append(min(last[j] + (one != other), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def all_pairs(venues: list[tuple]) -> Counter:
    """The expected pairs of ``(id, name, region)`` rows."""
    named = sorted((row for row in venues if row[1] is not None and row[2] is not None), key=lambda row: row[0].encode())
    found = Counter()
    for a, b in itertools.combinations(named, 2):
        if a[2] == b[2] and abs(len(a[1].strip()) - len(b[1].strip())) <= 2:
            edits = distance(a[1].strip().lower(), b[1].strip().lower())
            if edits <= 2:
                found[a[0], b[0], a[1], b[1], edits] += 1
    return found


def made_up_names(seed: int, n: int) -> list[str]:
    picks = random.Random(seed)
    names = ["", "a", "ab", "abc", "xyz", "abcd", "aaaa", "aaaaaa", "É日本", "é日本x", *["".join(picks.choices("ab é", k=picks.randint(1, 9))) for _ in range(n)]]
    for _ in range(n):
        name = list(picks.choice(names) + picks.choice(["", " Brewing Company"]))
        for _ in range(picks.randint(0, 3)):
            place = picks.randint(0, len(name))
            name[place:place + picks.randint(0, 1)] = picks.choice(["", "x", "ß"])
        names.append("".join(name))
    return names


def test_venues(spark):
    picks = random.Random(8)
    rows = [(f"{i:03d}", picks.choice([name, name.upper(), f" {name}\t"]), picks.choice(["Ohio", "Ohio", "ohio", None])) for i, name in enumerate(made_up_names(7, 100))]
    rows = [row for row in rows if "ß" not in (row[1] or "") and "SS" not in row[1]] + [("900", None, "Ohio")]
    found = directory.listed_twice(spark.createDataFrame(rows, "id string, name string, state_province string"))
    assert Counter(tuple(row) for row in found.collect()) == all_pairs(rows)


def test_stored_venues(spark, mid_dir):
    venues = [(row.id, row.name, row.state_province) for row in directory.venue_directory_upsert(spark, mid_dir).collect()]
    assert Counter(tuple(row) for row in directory.venue_near_duplicates(spark, mid_dir).collect()) == all_pairs(venues)
