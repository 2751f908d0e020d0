"""Each text operator on small made-up rows, against a plain version of what it computes."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tableworks.llm import (archive, decontaminate, licenses, lines, near_duplicates, passages, quality, secrets,
                            sharding, tokens)
from tableworks.llm.automata import Automaton
from tableworks.llm.trees import fit_trees

SCHEMA = "doc_id long, text string"
LONG = "word " * 30_000
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "ri", "st", "lo")]


def made_up(seed: int, n: int) -> str:
    picks = random.Random(seed)
    return " ".join(picks.choice(WORDS) + picks.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = made_up(1, 300)
    near = base.replace(base.split()[100], "changed", 1)
    return [(1, base), (2, base), (3, near), (4, made_up(4, 300) + "\n" + base), (5, None), (6, ""), (7, LONG),
            (8, "\n \t\n"), (9, "Two words"), (9, "Two words"), (10, "É straße\r\n日本語  x"), (None, base), (None, None),
            *((20 + i, f"{made_up(20 + i, 40)}\n Shared LINE \n{made_up(60 + i, 30)}") for i in range(12))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def clashing(docs):
    """The same rows with columns named like computed ones."""
    names = ["n_words", "items", "kept", "repeated", "secrets", "licenses", "shard", "slot", "node", "set_id", "tokens", "ids"]
    return docs.select("*", *[F.lit("old").alias(name) for name in names])


def by_text(table, *columns):
    return Counter(tuple(str(v) for v in row) for row in table.select(*columns).collect())


RUNS = {
    "shards": lambda d: sharding.shard_records(d, [1.0, 2.0]),
    "passages found": lambda d: decontaminate.find_passages(d, d.selectExpr("doc_id AS item_id", "text").limit(3)),
    "lines": lines.drop_repeated_lines,
    "passages": passages.drop_repeated_passages,
    "licenses": licenses.find_licenses,
    "secrets": lambda d: secrets.find_secrets(d, secrets.learn_formats(d)),
    "quality": lambda d: quality.judge_quality(d, None),
    "near duplicates": near_duplicates.near_duplicates,
    "tokens": lambda d: tokens.encode(d, {bytes([b]): b for b in range(256)}),
}


@pytest.mark.parametrize("name", RUNS)
def test_every_row_stays_whatever_it_holds(docs, name):
    found = RUNS[name](docs)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())
    new = [c for c in found.columns if c not in ("doc_id", "text")]
    again = RUNS[name](clashing(docs)).select(*found.columns)
    assert again.schema[new[0]].dataType == found.schema[new[0]].dataType
    if name != "shards":  # slots may be dealt anew
        assert by_text(found, *found.columns) == by_text(again, *found.columns)


@pytest.mark.parametrize("name", RUNS)
def test_an_empty_table_gives_an_empty_table(spark, name):
    assert RUNS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_have_gapless_slots_and_a_new_one_only_takes(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "'x' AS text")
    placed = sharding.shard_records(docs, [1.0, 1.0, 2.0]).toPandas()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) == {3} and 0.1 < len(moved) / len(placed) < 0.3
    assert 0.45 < (placed.shard == 2).mean() < 0.55


def test_numbering_splits_a_large_group(spark):
    found = sharding.number_in_groups(spark.range(1_000).selectExpr("1 AS g"), "g", "n", rows_per_block=50).toPandas()
    assert sorted(found.n) == list(range(1_000))


def test_benchmark_passages_match_a_plain_search(spark, docs, rows):
    items = [(1, rows[0][1][:900]), (2, "two WORDS!"), (3, None), (4, " ".join(["word"] * 15)), (None, "日本語")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {(tuple(w[a:a + min(13, len(w))]), item) for item, text in items for w in [split(text)] if w
               for a in range(max(1, len(w) - 12))}
    expected = Counter()
    for doc, text in rows:
        words, hit, names = split(text), set(), set()
        for window, item in windows if len(words) < 1_000 else [(w, i) for w, i in windows if set(w) <= set(words)]:
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    names |= {str(item)} if item else set()
        expected[str((doc, len(words), len(hit), sorted(names)))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (decontaminate.PASS_BYTES, 400):
        found = decontaminate.find_passages(docs, benchmark, pass_bytes=pass_bytes)
        got = found.select("doc_id", "n_words", decontaminate.n_hit_words().alias("n"), "items").collect()
        assert Counter(str((r.doc_id, r.n_words, r.n, sorted(r["items"]))) for r in got) == expected


def test_line_index_knows_its_lines_and_no_others():
    numbers = np.random.default_rng(1)
    pairs = numbers.integers(0, 2**63, (20_000, 2), np.uint64)
    index = lines.LineShard.build(pairs[:10_000], np.arange(1, 10_001))
    assert (index.count(pairs[:10_000]) == np.arange(1, 10_001)).all()
    assert not index.count(pairs[10_000:]).any()
    assert len(index.counts) == 10_000


def test_shared_lines_go_from_every_document(docs, rows):
    left = {r.doc_id: r for r in lines.drop_repeated_lines(docs).filter("doc_id >= 20").collect()}
    for doc, text in rows[-12:]:
        first, _, last = text.split("\n")
        assert (left[doc].text, left[doc].n_lines, left[doc].n_dropped) == (f"{first}\n{last}", 3, 1)


def test_shared_lines_are_found_in_several_passes_too(docs):
    once = lines.mark_repeated_lines(docs, 2)
    often = lines.mark_repeated_lines(docs, 2, shard_lines=5, pass_lines=10)
    assert by_text(once, "doc_id", "repeated") == by_text(often, "doc_id", "repeated")


def test_repeated_passages_match_a_plain_search(docs, rows):
    seen, expected = set(), {}
    for doc, text in sorted((r for r in {*rows} if r[0] is not None), key=lambda r: r[0]):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        expected[doc] = " ".join(w for a, w in enumerate(words) if a not in gone)
    found = passages.drop_repeated_passages(docs)
    assert {r.doc_id: r.text for r in found.filter("doc_id IS NOT NULL").collect()} == expected
    assert {r.text for r in found.filter("doc_id IS NULL").collect()} == {""}


def test_near_duplicates_link_copies_and_small_edits(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[d].component_id for d in (1, 2, 3, 4, 5, 6, 9)] == [1, 1, 1, 4, 5, 6, 9]
    assert [found[d].kept for d in (1, 2, 3, 5, 6)] == [True, False, False, True, True]
    assert (found[5].n_shingles, found[9].n_shingles, found[7].n_shingles) == (0, 1, 1)


def test_a_large_group_of_near_copies_is_one(spark):
    base = made_up(5, 200).split()
    edits = random.Random(3)
    texts = [" ".join("new" if a == place else w for a, w in enumerate(base)) for place in edits.sample(range(200), 200)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts * 3)), SCHEMA))
    assert {r.component_id for r in found.collect()} == {0}


def test_close_pairs_are_found_among_pages_of_one_template(spark):
    frame, texts = made_up(6, 210), []
    for page in range(600):
        own = made_up(1_000 + page, 90).split()
        texts.append(" ".join([frame, *own]))
        if page % 30 == 0:  # a twin with other words at its end, about 0.8 alike; other pages are about half alike
            texts.append(" ".join([frame, *own[:60], made_up(9_000 + page, 30)]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    twins = {page + page // 30 + 1 for page in range(0, 600, 30)}
    assert {r.doc_id: r.component_id for r in found.collect()} == {a: a - (a in twins) for a in range(len(texts))}


def test_an_original_is_linked_with_copies_that_differ_from_each_other(spark):
    base, texts = made_up(7, 300).split(), []
    for copy in range(3_000):  # 7 edits each: about 0.79 like the original, but 0.66 like each other
        places = set(random.Random(copy).sample(range(3, 297, 6), 7))
        texts.append(" ".join(f"new{copy}" if place in places else word for place, word in enumerate(base)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), SCHEMA))
    assert {r.component_id for r in found.collect()} == {0}


def test_components_follow_long_chains(spark):
    from tableworks.llm.components import connected_components
    links = spark.createDataFrame([(a, a + 1) for a in range(100) if a != 49], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {node: 0 if node < 50 else 50 for node in range(101)}


def test_archives_give_every_page_back(spark, tmp_path):
    same = "<p>" + made_up(9, 500)
    pages = [(4, "http://a", same), (2, "http://b\r\nX: y", same), (3, None, None), (7, "http://c", ""), (8, "u", LONG),
             (None, "u", same), (2, "http://b", same), *((100 + i, "u", made_up(i, 100)) for i in range(50))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("refers_to", F.lit("old"))
    files = archive.write_archives(table, f"file://{tmp_path}/archives")
    found = archive.read_archives(files).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in found if r.page_id is None or r.page_id < 9)
    assert kinds == Counter({(2, "response", None): 2, (4, "revisit", 2): 1, (None, "revisit", 2): 1,
                             (3, "response", None): 1, (7, "revisit", 3): 1, (8, "response", None): 1})
    texts = {page: (html or "").encode() for page, _, html in pages}
    for record in found:
        assert record.payload_bytes == len(texts.get(record.page_id, same.encode()))
        if record.record_type == "response":
            assert bytes(record.payload) == texts[record.page_id]
            assert record.payload_digest == archive.payload_digest(texts[record.page_id])
    assert archive.read_archives(archive.write_archives(table.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_license_notices_are_found_where_they_stand():
    split = lambda text: text.lower().encode().split()
    template = {"free": split("you may use copy and change this work if you keep this notice")}
    noise = split(made_up(2, 200))
    altered = split("you may freely use copy and change this work if you keep this notice")
    found = licenses.find_notices([*noise, *altered, *noise, *template["free"]], template, 0.85)
    assert [(name, start, end) for name, _, start, end in found] == [("free", 200, 214), ("free", 414, 427)]
    assert not licenses.find_notices(template["free"][::-1], template, 0.85)


def test_licenses_are_told_apart_by_name_and_version(spark):
    bsd = licenses.TEMPLATES["bsd-3-clause"]
    texts = {"Licensed under CC BY 4.0.": ["cc-by-4.0-notice"], "Licensed under CC BY-SA 4.0.": ["cc-by-sa-4.0-notice"],
             "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.": ["cc-by-4.0-notice", "cc-by-nc-4.0-notice"],
             "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0-notice"],
             "Licensed under the Mozilla Public License, Version 2.0.": ["mpl-2.0-notice"],
             licenses.TEMPLATES["isc"]: ["isc"], bsd: ["bsd-3-clause"], licenses.BSD_2_CLAUSE: ["bsd-2-clause"],
             licenses.TEMPLATES["lgpl-2.1-header"]: ["lgpl-2.1-header"]}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.text: [notice.name for notice in r.licenses] for r in found} == texts


def test_secret_patterns_and_learned_formats(spark):
    # All credentials here are invented for the test.
    digits = random.Random(1)
    code = lambda n: "".join(digits.choice("0123456789abcdef") for _ in range(n))
    texts = [f"é {made_up(i, 30)} token = \"{code(40)}\" {made_up(i + 500, 30).replace(' ', '', 3)}" for i in range(200)]
    texts += [f"see {code(15)}", "API_KEY: short", "key AKIA" + "Q7" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()}
    start = texts[0].index("token")
    assert found[0] == [("assign", start, start + 49), ("hex", start + 9, start + 49)]
    assert found[200] == [("format", 4, 19)]
    assert found[201] == [] and found[202] == [("access", 4, 24)]


def test_examples_are_the_smallest_hashes_of_each_kind(spark):
    rows = spark.range(3_000).selectExpr("if(id % 3 = 0, 'hex', '') AS kind", "concat('v', id) AS value")
    hashed = rows.select("kind", "value", F.xxhash64("value").alias("hash")).collect()
    expected = {(kind, r.value) for kind in ("hex", "") for r in sorted((r for r in hashed if r.kind == kind), key=lambda r: r.hash)[:20]}
    found = secrets.smallest_hashes(rows, 20)
    assert {tuple(r) for r in found.collect()} == expected
    assert re.search(r"windowspecdefinition\(kind#\d+, salt#", found._jdf.queryExecution().optimizedPlan().toString())


def test_an_automaton_learns_a_format():
    examples = ["k" + "9" * n for n in range(1, 8) for _ in range(30)]
    learned = Automaton.infer(examples)
    assert len({state for steps in learned.next for state in steps.values()}) < 8 * 7
    assert learned.log_likelihood("k99") > learned.log_likelihood("99k") + 5


def test_trees_learn_and_never_fall_in_rising_features():
    numbers = np.random.default_rng(5)
    x = numbers.random((4_000, 3))
    y = ((x[:, 0] > 0.6) ^ (numbers.random(4_000) < 0.05)).astype(float)
    model = fit_trees(x[:3_000], y[:3_000], rising=[0, 1])
    assert ((model.probability(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.9
    steps = np.linspace(0, 1, 50)
    for feature in (0, 1):
        grid = np.repeat(x[:40], 50, axis=0)
        grid[:, feature] = np.tile(steps, 40)
        assert (np.diff(model.probability(grid).reshape(40, 50), axis=1) >= -1e-12).all()


def test_token_ids_equal_those_of_whole_texts(docs, rows):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = tokens.decode(tokens.encode(docs, ranks), ranks).collect()
    expected = Counter((doc, tuple(whole.encode_ordinary(text or "")), (text or "").encode()) for doc, text in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == expected


def test_ids_are_put_in_place_a_few_texts_at_a_time(docs, monkeypatch):
    ranks = {bytes([value]): value for value in range(256)}
    expected = Counter((r.doc_id, tuple((r.text or "").encode())) for r in docs.collect())
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 100)
    assert Counter((r.doc_id, tuple(r.ids)) for r in tokens.encode(docs, ranks).collect()) == expected


def test_splitting_a_block_holds_few_bytes_a_word():
    texts = (" word" * 1_000 + f" {number}" for number in range(1_000))
    tracemalloc.start()
    try:
        _, lengths, _ = tokens.split_block(texts, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lengths == [1_001] * 1_000
    assert peak < 15 * sum(lengths)


def test_ids_outside_the_table_decode_to_null(spark):
    ids = spark.createDataFrame([(1, [0, 1]), (2, [0, 9]), (3, None), (4, []), (5, [-1])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded if r.decoded is None else bytes(r.decoded)
             for r in tokens.decode(ids, {b"a": 0, b"b": 1}).collect()}
    assert found == {1: b"ab", 2: None, 3: None, 4: b"", 5: None}
