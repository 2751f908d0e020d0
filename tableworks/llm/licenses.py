"""License notices in documents, by patience alignment with known wordings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tableworks.llm.batches import add_columns, broadcast_value, byte_texts
from tableworks.llm.words import plain_words

GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}General
    Public License] as published by the Free Software Foundation, either [version {version}] of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
    WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
    {name}General Public License for more details."""
BSD_2_CLAUSE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
GNU = {"gpl-2.0": ("", "2"), "gpl-3.0": ("", "3"), "lgpl-2.1": ("Lesser ", "2.1"), "lgpl-3.0": ("Lesser ", "3"),
       "agpl-3.0": ("Affero ", "3")}
#: Usual wordings of common licenses: one-line notices, file headers and permission texts. What stands in square
#: brackets tells a license from others, so a passage must hold it word for word.
TEMPLATES = {
    "mit-notice": "Released under the [MIT License].",
    "apache-2.0-notice": "Licensed under the [Apache License, Version 2.0].",
    "mit-license-notice": "Licensed under the [MIT License].",
    "isc-notice": "Licensed under the [ISC License].",
    "bsd-2-clause-notice": "Licensed under the [BSD 2-Clause License].",
    "bsd-3-clause-notice": "Licensed under the [BSD 3-Clause License].",
    "mpl-2.0-notice": "Licensed under the [Mozilla Public License, Version 2.0].",
    "epl-2.0-notice": "Licensed under the [Eclipse Public License, Version 2.0].",
    "bsl-1.0-notice": "Distributed under the [Boost Software License, Version 1.0].",
    "cc0-1.0-notice": "Licensed under [CC0 1.0].",
    **{f"{key}-notice": f"This work is licensed under the [GNU {name}General Public License, version {version}]."
       for key, (name, version) in GNU.items()},
    **{f"cc-{kind}-{version}-notice": f"Licensed under [CC {kind.upper()} {version}]."
       for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("2.0", "2.5", "3.0", "4.0")},
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0-header": """
        Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    **{f"{key}-header": GNU_HEADER.format(name=name, version=version) for key, (name, version) in GNU.items()},
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-2-clause": BSD_2_CLAUSE,
    "bsd-3-clause": BSD_2_CLAUSE + """
        3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote
        products] derived from this software without specific prior written permission.""",
}
#: Wordings that are the beginning of another license's, and count only where that one is not found.
BEGINNINGS = {"bsd-2-clause": "bsd-3-clause"}
TELLING = re.compile(r"\[(.+?)\]", re.DOTALL)
#: Share of a wording's words that a passage must hold, in order.
MIN_COVERAGE = 0.85

NOTICES = T.StructType([T.StructField("licenses", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first place, whose second places rise too."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for number, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [place], [number]
    found, number = [], piles[-1] if piles else -1
    while number >= 0:
        found.append(pairs[number])
        number = before[number]
    return found[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Patience alignment: the places (in text, in template) of words that both hold in the same order.

    Words that occur once in each are anchors; of these the longest ordered run
    counts. Each gap between anchors is then aligned in the same way. Words that
    follow or precede an anchor in both are matched without being unique.
    """
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {word: place for place, word in enumerate(template[c:d], c) if there[word] == 1}
        anchors = longest_rising([(place, places[word]) for place, word in enumerate(text[a:b], a)
                                  if here[word] == 1 and word in places])
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


def telling_places(template: str) -> list[tuple[int, int]]:
    """Where the parts in square brackets start and end, in words."""
    count = lambda end: len(plain_words(template[:end].encode()))
    return [(count(part.start(1)), count(part.end(1))) for part in TELLING.finditer(template)]


def stretches(words: list[bytes], template: list[bytes], telling: list[tuple[int, int]],
              needed: float) -> Iterator[list[tuple[int, int]]]:
    """Alignments of a template with every stretch of the text that may hold it.

    Telling words fix the place: what precedes and follows them is aligned
    around each occurrence. Without them, words are aligned in stretches of twice
    the template's length that overlap by half, so a notice is found also where
    the text repeats it. Stretches that lack too many words are passed over.
    """
    size = len(template)
    if not telling:
        for start in range(0, max(1, len(words) - size + 1), size):
            stretch = words[start:start + 2 * size]
            own = set(stretch)
            if sum(word in own for word in template) >= needed:
                yield [(start + a, c) for a, c in align(stretch, template)]
        return
    (first, last), *others = telling
    part = template[first:last]
    for start in (place for place, word in enumerate(words) if word == part[0]):
        if words[start:start + len(part)] != part:
            continue
        low, high = max(0, start - 2 * first), start + len(part)
        places = [(low + a, c) for a, c in align(words[low:start], template[:first])]
        places += zip(range(start, high), range(first, last))
        places += [(high + a, last + c) for a, c in align(words[high:high + 2 * (size - last)], template[last:])]
        at = {c: a for a, c in places}
        if all(at.get(c) == at.get(begin, -size) + c - begin for begin, end in others for c in range(begin, end)):
            yield places


def find_notices(words: list[bytes], templates: dict[str, list[bytes]], min_coverage: float,
                 telling: dict[str, list[tuple[int, int]]] | None = None) -> list[tuple]:
    """(name, coverage, start, end) of every passage that covers a template well enough and holds its telling words."""
    found, vocabulary = [], set(words)
    for name, template in templates.items():
        size, needed, parts = len(template), min_coverage * len(template), (telling or {}).get(name, [])
        if sum(word in vocabulary for word in template) < needed:
            continue
        ended = 0
        for places in stretches(words, template, parts, needed):
            if len(places) >= needed and places[0][0] >= ended:
                ended = places[-1][0] + 1
                found.append((name, len(places) / size, places[0][0], ended))
    longer = {(name, start) for name, _, start, _ in found}
    found = [notice for notice in found if (BEGINNINGS.get(notice[0]), notice[2]) not in longer]
    return sorted(found, key=lambda notice: (notice[2], notice[0]))


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Add ``licenses`` to every document: each license wording it holds, with coverage and place in words.

    All input columns stay, but for an older ``licenses``. The array is empty
    for texts that are null, empty or hold no notice. Templates without words
    are never found. Parts of a template in square brackets must stand in the
    text word for word.
    """
    split = {name: plain_words(text.encode()) for name, text in templates.items()}
    telling = {name: telling_places(text) for name, text in templates.items()}
    held = broadcast_value(docs.sparkSession, ({name: words for name, words in split.items() if words}, telling))

    def search(batch: pa.RecordBatch) -> list:
        names = ("name", "coverage", "start", "end")
        wordings, parts = held()
        return [[[dict(zip(names, notice)) for notice in find_notices(plain_words(text), wordings, min_coverage, parts)]
                 for text in byte_texts(batch["text"])]]

    return add_columns(docs, NOTICES, search)
