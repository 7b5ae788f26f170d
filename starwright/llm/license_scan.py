"""Find license notices in texts by patience alignment.

Words that occur exactly once in both a notice and a stretch of text are anchors.  The longest run
of anchors in the same order in both is taken as fixed; the gaps between them are aligned the same
way.  The share of the notice's words that find a partner is its coverage.  The words that identify a
license must stand in the text one after another, whatever the coverage.  A notice may name further
licenses ("MIT or Apache-2.0"), and one that is denied ("not released under") isn't a notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice, product
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame

#: Licenses with versions: the names notices call them by, and their versions.
_VERSIONED = {
    "Apache": (("Apache License", "Apache Software License"), ("1.0", "1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"), ("2.0", "2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "BSL": (("Boost Software License",), ("1.0",)),
}
_OTHERS = {
    "MIT": ("MIT License", "MIT-License", "Expat License"),
    "MIT-0": ("MIT No Attribution License", "MIT No Attribution", "MIT-0"),
    "BSD": ("BSD License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License", "BSD-4-Clause"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"),
}
_CREATIVE_COMMONS = {"BY": ("Attribution",), "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"),
                     "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}


def _names() -> Iterator[tuple[str, str]]:
    """(license, name) for every way to name a license; without its version, it is called by its family."""
    for family, (names, versions) in _VERSIONED.items():
        yield from ((family, name) for name in names)
        for version in versions:
            for v in {version, version.removesuffix(".0")}:
                yield from ((f"{family}-{version}", name + between + v)
                            for name in (*names, family) for between in (" version ", " v", " v. ", " "))
                yield from ((f"{family}-{version}", code) for code in (f"{family}v{v}", f"{family}-{v}"))
            yield from ((f"{family}-{version}", f"{family}-{version}-{end}") for end in ("only", "or-later"))
    for parts in (("BY",), ("BY", "SA"), ("BY", "ND"), ("BY", "NC"), ("BY", "NC", "SA"), ("BY", "NC", "ND")):
        code = "-".join(parts)
        spelled = {f"Creative Commons {between.join(words)}" for between in "- "
                   for words in product(*(_CREATIVE_COMMONS[part] for part in parts))}
        spelled |= {f"CC {code}", f"CC-{code}", f"CC {' '.join(parts)}"}
        yield from ((f"CC-{code}", f"{name} License") for name in spelled)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield from ((f"CC-{code}-{version}", f"{name} {version}") for name in spelled)
            yield f"CC-{code}-{version}", f"CC-{code}-{version}"
    yield from ((license, name) for license, names in _OTHERS.items() for name in names)


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials")
#: Longer wordings.  Braces hold the words that tell a license, its variant and its version from others.
_WORDINGS = {
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), {to deal in the Software} without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "BSD": (_BSD,),
    "BSD-2-Clause": (f"{_BSD}: {_BSD_CLAUSES} {{provided with the distribution. This software is provided by}}",),
    "BSD-3-Clause": (
        f"{_BSD}: {_BSD_CLAUSES} provided with the distribution. {{Neither the name of}} the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, {provided that the above copyright notice and this permission notice appear in all copies}.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",),
    "Unlicense": ("This is {free and unencumbered software} released into the public domain.",),
    "All-rights-reserved": ("{All rights reserved}.",),
}
_GNU = (
    "This work is licensed under the {GNU %s, version %s}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s} as published by "
    "the Free Software Foundation, either {version %s} of the License, or (at your option) any later version.",
    "{GNU %s Version %s}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim "
    "copies of this license document, but changing it is not allowed.",
)
#: Tag by which source files name their license.
_TAG = "SPDX-License-Identifier"
#: Words that may stand between two licenses of one notice, and words that deny a notice after them.
_JOINING, _DENYING = {"and", "or", "the", "under", "either", "both", "also", "with"}, {"not", "never", "neither", "no", "cannot"}


def _notices() -> dict[str, tuple[str, ...]]:
    found = {license: list(wordings) for license, wordings in _WORDINGS.items()}
    for license, name in _names():
        own = found.setdefault(license, [])
        own += (start + f" {{{name}}}" for start in ("Licensed under", "Released under", "Distributed under", "under the terms of the"))
        own += (f"{{{_TAG}: {code}}}" for code in (license, name) if " " not in code)
        if name.startswith("Creative Commons"):
            own.append(f"This work is licensed under a {{{name}}} International License.")
    for family in ("GPL", "LGPL", "AGPL"):
        for version in _VERSIONED[family][1]:
            for name in (n.removeprefix("GNU ") for n in _VERSIONED[family][0] if n.endswith("License")):
                found[f"{family}-{version}"] += (w % (name, v) for w in _GNU for v in {version, version.removesuffix(".0")})
    return {license: tuple(dict.fromkeys(wordings)) for license, wordings in found.items()}


#: Wordings of common license notices, by license.
NOTICES = _notices()

_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")


def text_words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation around them."""
    return _WORD.findall((text or "").lower())


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence, by patience sorting."""
    tops, at, before = [], [], []
    for position, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1], at[pile : pile + 1] = [value], [position]
    found, position = [], at[-1] if at else -1
    while position >= 0:
        found.append(position)
        position = before[position]
    return found[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Matching positions (text, notice) in rising order."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        once = _single(text, a, b)
        other = _single(notice, c, d)
        anchors = sorted((once[word], other[word]) for word in once.keys() & other.keys())
        fixed = [anchors[k] for k in longest_rising([n for _, n in anchors])]
        if fixed:
            found += fixed
            edges = [(a - 1, c - 1), *fixed, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(found)


def _single(words: list[str], start: int, stop: int) -> dict[str, int]:
    """Words that occur once in a stretch, with their positions."""
    at: dict[str, int] = {}
    for k in range(start, stop):
        at[words[k]] = -1 if words[k] in at else k
    return {word: k for word, k in at.items() if k >= 0}


class Notice:
    """One wording, with the words by which texts that may hold it are recognised.

    Words in braces identify the license; a text without them doesn't hold the notice.
    """

    def __init__(self, license: str, wording: str, coverage: float):
        self.license, self.words, self.names = license, [], []
        for k, part in enumerate(re.split("[{}]", wording)):
            own = text_words(part)
            if k % 2:
                self.names.append((len(self.words), len(self.words) + len(own)))
            self.words += own
        self.least = ceil(coverage * len(self.words))
        # if this many words are matched, at least one of any `spare` words is
        spare = len(self.words) - self.least + 1
        self.marks = ([self.names[0][0]] if self.names else
                      sorted(range(len(self.words)), key=lambda k: (-len(self.words[k]), k))[:spare])

    def match(self, text: list[str], start: int) -> list[tuple[int, int]]:
        """`align` around the identifying words, the first of them as in a notice that begins at ``start``."""
        found, a, c = [], 0, 0
        for first, stop in self.names:
            name = self.words[first:stop]
            places = range(a, len(text)) if found else [start + first]
            at = next((k for k in places if text[k : k + len(name)] == name), None)
            if at is None:
                return []
            found += [(a + i, c + j) for i, j in align(text[a:at], self.words[c:first])]
            found += zip(range(at, at + len(name)), range(first, stop), strict=True)
            a, c = at + len(name), stop
        return found + [(a + i, c + j) for i, j in align(text[a:], self.words[c:])]

    def named_at(self, words: list[str], at: int) -> int:
        """Number of words of the license's name, if it stands at a place of a text; else 0."""
        if len(self.names) != 1:
            return 0
        name = self.words[slice(*self.names[0])]
        name = name[name[0] == _TAG.lower() :]
        return len(name) if words[at : at + len(name)] == name else 0

    def find(self, words: list[str], places: dict[str, list[int]]) -> list[tuple[int, int, int]]:
        """(matched, first, last) of each occurrence in a text, without overlaps, best first."""
        size, slack = len(self.words), len(self.words) // 4 + 1
        starts = sorted({place - k for k in self.marks for place in places.get(self.words[k], ())})
        found = []
        for start in starts:
            low = max(0, start - slack)
            matched = self.match(words[low : start + size + slack], start - low)
            if len(matched) >= self.least:
                found.append((len(matched), low + matched[0][0], low + matched[-1][0]))
        kept: list[tuple[int, int, int]] = []
        for one in sorted(set(found), key=lambda f: (-f[0], f[2] - f[1], f[1])):
            if all(one[2] < other[1] or one[1] > other[2] for other in kept):
                kept.append(one)
        return kept


def by_mark(wordings: dict[str, tuple[str, ...]], coverage: float) -> dict[str, list[Notice]]:
    """Notices by each word that marks them."""
    found: dict[str, list[Notice]] = {}
    for license, all_of in wordings.items():
        for notice in (Notice(license, wording, coverage) for wording in all_of):
            for word in {notice.words[k] for k in notice.marks}:
                found.setdefault(word, []).append(notice)
    return found


def _denied(lowered: str, words: list[str], first: int) -> bool:
    """Whether one of the three words before a notice denies it, in the same sentence."""
    before = [k for k in range(max(0, first - 3), first) if words[k] in _DENYING]
    if not before:
        return False
    ends = [found.span() for found in islice(_WORD.finditer(lowered), before[-1], first + 1)]
    return not re.search(r"[.!?;:]|\n\s*\n", lowered[ends[0][1] : ends[-1][0]])


def _joined(words: list[str], last: int, notices: list[Notice]) -> Iterator[tuple[int, Notice, int, int]]:
    """Licenses named right after a notice that ends at ``last``: "and the GPL", "or Apache-2.0"."""
    while True:
        at = last + 1
        while at < len(words) and words[at] in _JOINING:
            at += 1
        if not {"and", "or"} & set(words[last + 1 : at]):
            return
        size, notice = max(((n.named_at(words, at), n) for n in notices), key=lambda f: f[0], default=(0, None))
        if not size:
            return
        last = at + size - 1
        yield size, notice, at, last


def scan_text(text: str | None, notices: dict[str, list[Notice]]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, last word) of every notice found, in text order.

    ``notices`` come from `by_mark`.  Where notices overlap, the one with more matched words stands.  A license
    that is only named after another's notice has the coverage 1.
    """
    lowered = (text or "").lower()
    if not any(word in lowered for word in notices):
        return []
    words, places = text_words(text), {}
    for k, word in enumerate(words):
        if word in notices:
            places.setdefault(word, []).append(k)
    likely = dict.fromkeys(notice for word in places for notice in notices[word])
    found = [(matched, notice, first, last) for notice in likely for matched, first, last in notice.find(words, places)]
    kept: list[tuple] = []
    for one in sorted(found, key=lambda f: (-f[0], -f[0] / len(f[1].words), f[2], f[1].license)):
        if all(one[3] < other[2] or one[2] > other[3] for other in kept):
            kept.append(one)
    kept = [one for one in kept if not _denied(lowered, words, one[2])]
    rows = [(n.license, m / len(n.words), a, b) for m, n, a, b in kept]
    for _, notice, _, last in kept:
        if notice.names:
            rows += ((n.license, 1.0, a, b) for _, n, a, b in _joined(words, last, list(likely))
                     if all(b < other[2] or a > other[3] for other in rows))
    return sorted(rows, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, wordings: dict[str, tuple[str, ...]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """One row per license notice found: doc_id, license, coverage, first_word, last_word.

    Whole texts are scanned; words are counted from 0 after lower-casing and without punctuation.  A
    null or empty text holds no notice, so it has no row.  A repeated notice gives a row each time.
    Words that ``wordings`` has in braces must match whatever the ``coverage``.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notices = by_mark(wordings, coverage)
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for found in scan_text(text, notices)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long")
