"""Find credentials in documents, by fixed patterns and by formats learned from known ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.automata import Automaton
from tableworks.llm.batches import add_columns, broadcast_value, chunks

#: Kinds of findings, in the order in which equal places are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
#: In lower case, a text without any of these assigns nothing.
ASSIGN_NAMES = ("passw", "secret", "token", "api")
#: Strings that may be a credential. Every access key and hex finding lies inside one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Distinct strings of each kind that the automata learn from, at most.
EXAMPLES = 2_000
#: Shares of a kind's strings from which the examples are first chosen.
SALTS = 64
#: How much likelier (as a log ratio) a learned format must make a string than ordinary text does.
LEAST_ADVANTAGE = 12.0

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def known_findings(text: str, candidates: list[re.Match]) -> list[tuple[str, int, int, str]]:
    """What the fixed patterns find: kind, start, end (exclusive) and the credential."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    for candidate in candidates:
        if candidate.end() - candidate.start() >= LEAST_HEX:
            found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text, *candidate.span())
                      if len(m[0]) >= LEAST_HEX]
    return found


def clear_of(candidates: list[re.Match], found: list[tuple[str, int, int, str]]) -> list[re.Match]:
    """The candidates that overlap no finding."""
    taken, place, clear = sorted(span[1:3] for span in found), 0, []
    for candidate in candidates:
        while place < len(taken) and taken[place][1] <= candidate.start():
            place += 1
        if place == len(taken) or taken[place][0] >= candidate.end():
            clear.append(candidate)
    return clear


def shape(string: str) -> str:
    """The string with letters and digits by group, which is what a format fixes."""
    return string.translate(SHAPES)


SHAPES = str.maketrans({c: symbol for symbol, group in {
    "9": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ",
    "+": "+/"}.items() for c in group})


def smallest_hashes(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` values of smallest hash per kind.

    Each of ``SALTS`` shares of a kind is cut to its own smallest first, so no
    task sorts all values of a kind.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("value"), F.lit(SALTS)))
    for group in (["kind", "salt"], ["kind"]):
        order = F.row_number().over(W.partitionBy(*group).orderBy(F.xxhash64("value"), "value"))
        salted = salted.withColumn("place", order).filter(F.col("place") <= count)
    return salted.select("kind", "value")


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """An automaton per kind of known credential, and one (``""``) for ordinary strings.

    The fixed patterns label the credentials of the documents. Each automaton
    learns from at most ``examples`` distinct strings, those of smallest hash.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = set()
                for text in part["text"].to_pylist():
                    candidates = list(CANDIDATE.finditer(text or ""))
                    found = known_findings(text or "", candidates)
                    rows.update((kind, value) for kind, _, _, value in found)
                    rows.update(("", m[0]) for m in clear_of(candidates, found))
                kinds, values = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                                 ["kind", "value"])

    found = docs.select("text").mapInArrow(label, "kind string, value string").distinct()
    rows = smallest_hashes(found, examples).collect()
    by_kind: dict[str, list[str]] = {}
    for row in rows:
        by_kind.setdefault(row["kind"], []).append(shape(row["value"]))
    return {kind: Automaton.infer(sorted(strings)) for kind, strings in by_kind.items()}


def find_secrets(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Add ``secrets`` to every document: the kind and the place (in characters) of each finding.

    The fixed patterns find ``assign``, ``access`` and ``hex``. Every other string
    of twelve or more characters is scored by each learned format, and is listed
    as ``format`` if one makes it far likelier than the automaton of ordinary
    strings does. All input columns stay, but for an older ``secrets``. Texts
    that are null or empty have no findings; without formats only the fixed
    patterns count.
    """
    held = broadcast_value(docs.sparkSession, formats)

    def search(batch: pa.RecordBatch) -> list:
        ordinary = held().get("")
        learned = [automaton for kind, automaton in held().items() if kind]

        @lru_cache(maxsize=50_000)
        def is_credential(string: str) -> bool:
            usual = ordinary.log_likelihood(string) if ordinary else 0.0
            return any(format.log_likelihood(string) - usual >= LEAST_ADVANTAGE for format in learned)

        column = []
        for text in batch["text"].to_pylist():
            candidates = list(CANDIDATE.finditer(text or ""))
            found = known_findings(text or "", candidates)
            spans = [span[:3] for span in found]
            spans += [("format", *m.span()) for m in clear_of(candidates, found) if is_credential(shape(m[0]))]
            spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            column.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
        return [column]

    return add_columns(docs, T.StructType([T.StructField("secrets", T.ArrayType(SPAN))]), search)
