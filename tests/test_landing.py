"""Profiles from stored summaries against exact ones, whatever files come together and in which order."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
import uuid
import zipfile
from collections import Counter, defaultdict

import pytest

from tableworks.plans.landing import landing_profile, profile_files
from tableworks.session import load_table

SCHEMA = "path string, modified_at timestamp, content binary"
DAY = dt.datetime(2025, 1, 1)


def exact(files: list[tuple[str, bytes]]) -> dict[str, tuple]:
    texts = []
    for path, content in files:
        if path.lower().endswith(".csv"):
            texts.append(content)
        elif path.lower().endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                texts += [archive.read(name) for name in archive.namelist() if name.lower().endswith(".csv")]
    count, cells = Counter(), defaultdict(list)
    for text in texts:
        header, *records = list(csv.reader(io.StringIO(text.decode("utf-8-sig"), newline=""))) or [[]]
        count.update(set(header))
        for record in records:
            for name, cell in zip(header, record):
                cells[name].append(cell)
    return {name: (count[name], cells[name]) for name in count}


def check(profile, files: list[tuple[str, bytes]]) -> None:
    expected = exact(files)
    rows = {row.column_name: row for row in profile.collect()}
    assert rows.keys() == expected.keys()
    for name, (count, cells) in expected.items():
        row, present = rows[name], [cell for cell in cells if cell not in ("", "NA")]
        numbers = sorted(float(cell) for cell in present if re.fullmatch(r"-?[0-9]+([.][0-9]+)?", cell))
        assert (row.files, row.present, row.missing, row.numbers) == (count, len(present), len(cells) - len(present), len(numbers)), name
        assert abs(row.distinct_approx - len(set(present))) <= max(1, 0.05 * len(set(present))), name
        if not numbers:
            assert {row.min, row.max, row.q1, row.median, row.q3} == {None}
            continue
        assert (row.min, row.max) == (numbers[0], numbers[-1])
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            rank, off = -int(-share * len(numbers) // 1), max(1, 0.01 * len(numbers))
            low, high = numbers.index(value) + 1, len(numbers) - numbers[::-1].index(value)
            assert low - off <= rank <= high + off, (name, share)


def made_up_file(seed: int) -> bytes:
    picks, text = random.Random(seed), io.StringIO()
    writer = csv.writer(text)
    names = ["id", "Name", "name", f"m{seed % 3}", "id" if seed % 4 == 0 else "x,y"]
    writer.writerow(names)
    for _ in range(picks.choice([0, 3, 3_000])):
        writer.writerow([picks.randrange(10**6), picks.choice(["", "NA", "é", "two\nlines", "1e5"]), "same", round(picks.gauss(0, 50), 2), picks.choice([-1, 0.5, "n/a"])])
    return ("﻿" if seed % 2 else "").encode() + text.getvalue().encode()


@pytest.fixture(scope="module")
def files() -> list[tuple[str, bytes]]:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, seed in (("a.csv", 20), ("b/c.CSV", 21), ("readme.txt", 22)):
            archive.writestr(name, made_up_file(seed))
    return [(f"in/{seed}.csv", made_up_file(seed)) for seed in range(12)] + [
        ("in/both.ZIP", packed.getvalue()), ("in/notes.md", b"a,b\n1,2\n"), ("in/empty.csv", b""), ("in/short.csv", b"id,late\r\n1\r\n\r\n2,3,4\r\n")]


def test_files_are_read_once_and_combine_in_any_order(spark, files):
    table = f"summaries_{uuid.uuid4().hex}"
    landed = lambda some: spark.createDataFrame([(path, DAY, content) for path, content in some], SCHEMA)
    check(profile_files(landed(files[:5]), table), files[:5])
    # What was read before is no longer needed: unreadable content under a known name and time changes nothing.
    known = [(path, b"changed\n1\n") for path, _ in files[:5]]
    check(profile_files(landed(files[:4:-1] + known), table), files)
    check(profile_files(landed(files[3:9]), table), files[3:9])
    later = spark.createDataFrame([("in/0.csv", DAY + dt.timedelta(1), b"new\n5\n")], SCHEMA)
    check(profile_files(later, table), [("in/0.csv", b"new\n5\n")])


def test_no_files_have_no_columns(spark):
    assert profile_files(spark.createDataFrame([], SCHEMA), f"summaries_{uuid.uuid4().hex}").count() == 0


def test_landed_files(spark, odd_dir):
    rows = [(row.path, bytes(row.content)) for row in load_table(spark, odd_dir, "landed_files").collect()]
    check(landing_profile(spark, odd_dir), rows)
    check(landing_profile(spark, odd_dir), rows)
