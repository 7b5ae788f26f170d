"""Licenses, page text, neighbours and web captures against known or brute-force results."""

import datetime as dt
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.captures import canonical_url, resolve_revisits
from starwright.llm.license_scan import NOTICES, align, by_mark, longest_rising, scan_licenses, scan_text
from starwright.llm.neighbours import nearest_vectors
from starwright.llm.page_text import BlockFeatures, article_texts, extract_text, page_blocks, train_labeller


def test_alignment():
    assert [[3, 1, 2, 9, 4, 5][k] for k in longest_rising([3, 1, 2, 9, 4, 5])] == [1, 2, 4, 5]
    assert align("x a b q c d y".split(), "a b c d".split()) == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_licenses(spark):
    rows = [(1, None), (2, ""), (3, "Text before. Released under the MIT License. Text after. Released under the MIT license!"),
            (4, "licensed under the\napache license version 2.0"), (5, "The license of the version is under review."),
            (6, "word " * 20000 + "All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == [
        (3, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (6, "All-rights-reserved")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_licenses_of_similar_wording():
    # Made-up notices that differ in the few words that name the license.
    notices = {
        "Released under the BSD License.": "BSD", "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        "Released under the MIT No Attribution License.": "MIT-0", "Released under the ISC License.": "ISC",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC0 1.0.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
        "MIT License or not: distributed under the MIT license, a license": "MIT",
        "Released under the Example License.": None,
    }
    known = by_mark(NOTICES, 0.8)
    for text, name in notices.items():
        assert [found[0] for found in scan_text(f"Some text. {text} More text.", known)] == [name] * bool(name), text


@pytest.mark.parametrize("text, names", [
    ("Released under the MIT License and the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("This code is not released under the MIT License.", []),
    ("It is not. Released under the MIT License.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT\nint main", ["MIT"]),
    ("# SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\n"
     " Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.", ["GPL-3.0"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
     "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
     "the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the "
     "copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
     "without specific prior written permission.", ["BSD-3-Clause"]),
])
def test_joined_denied_tagged_and_full_licenses(text, names):
    assert [found[0] for found in scan_text(text, by_mark(NOTICES, 0.8))] == names


#: A made-up page with everything that isn't article text.
PAGE = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu %d</li></ul></nav><div class='ad'>Buy %d</div>"
        "<article><h1>Head &amp; shoulders</h1><p>First  line<br>second <b>bo</b>ld<p>Number %d</article><script>var x='<p>';</script>"
        "<footer>Copyright %d</footer></body></html>")


def test_page_text(spark):
    assert page_blocks("<p>a<p>b &lt;c&gt; <!-- no --> <")[1][1] == "b <c> <"
    rows = [(i, "u", PAGE % (i, i, i, i)) for i in range(60)] + [(60, None, None), (61, "u", ""), (62, "u", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_text(pages, train_labeller(pages)).collect()}
    assert all(found[i].text == f"Head & shoulders\n\nFirst line second bold\n\nNumber {i}" for i in range(60))
    assert found[60].text == found[61].text == "" and found[60].n_chars == 0 and len(found) == 63
    assert train_labeller(pages.limit(0)) is None


#: Made-up parts of a page: a menu, an article with a list and a table, and the foot.
MENU = "<ul>%s</ul>" % "".join(f"<li><a href='/{name}'>{name}</a></li>" for name in ("Home", "News", "Sport", "Travel"))
SAID = "The board said on Monday that the new line will open after the trials end, and that fares stay the same."
ARTICLE = (f"<h1>New line opens in May</h1><p>{SAID}</p><ul><li>Two trains an hour</li><li>Ten stops</li></ul><p>{SAID} {SAID}</p>"
           f"<table><tr><th>Year</th><th>Cost</th></tr><tr><td>2019</td><td>12 million</td></tr></table><p>{SAID}</p>")
FOOT = "<a href='/privacy'>Privacy</a> | <a href='/terms'>Terms</a>"


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")))


def test_long_page_among_short_ones_needs_little_memory(labeller):
    long = page_blocks("<article><table>" + "<tr><td>one two</td></tr>" * 20_000 + "</table></article>")
    short = page_blocks(f"<article>{ARTICLE}</article>")
    tracemalloc.start()
    found = article_texts([short] * 300 + [long], labeller, BlockFeatures(labeller.known))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[300].count("one two") == 20_000 and len(set(found[:300])) == 1 and peak < 200e6


def test_pages_with_nulls_repeats_and_clashing_columns(spark, labeller, odd_tables):
    pages = spark.read.parquet(os.path.join(odd_tables, "pages.parquet"))
    clashing = pages.withColumn("text", F.lit(1)).withColumn("n_chars", F.lit("x"))
    found = extract_text(clashing, labeller)
    assert found.count() == pages.count() and found.where("text is null or n_chars <> length(text)").count() == 0


def test_neighbours_against_all_distances(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    vectors = (centres[random.integers(12, size=1500)] + 0.4 * random.normal(size=(1500, 16))).astype(np.float32)
    vectors[300:360] = vectors[100]  # many copies of one vector
    odd = [(5000, None), (5001, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5200, [None] + [1.0] * 15), (5300, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in nearest_vectors(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        hits += len({i for _, i in found[query]} & set(best.tolist()))
        assert found[query] == sorted(found[query]) and all(s == distance[i] for s, i in found[query])
    assert hits >= 0.9 * 150 and len(found) == 15
    assert [i for _, i in found[100]] == list(range(300, 310))
    assert nearest_vectors(table.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["http://WWW.Example.org:80/a/?b=2&a=1&utm_source=x#top", "https://example.org/a?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).distinct().collect()
    assert [r[0] for r in rows] == ["example.org/a?a=1&b=2"]


def test_revisits(spark):
    start = dt.datetime(2024, 1, 1)
    # Made-up captures: (id, url, hours after the start, status, headers, body).
    rows = [(1, "http://a.org/x", 0, 200, [("ETag", '"1"'), ("Content-Length", "3"), ("Date", "old")], "one"),
            (2, "https://www.a.org/x#f", 5, 304, [("etag", 'W/"1"'), ("Content-Length", "0"), ("Date", "new")], None),
            (3, "http://a.org/x", 30, 200, [("ETag", '"2"')], "two"), (4, "http://a.org/x/", 90, 304, None, None),
            (5, "http://a.org/x", 91, 304, [("ETag", '"1"')], None), (6, "http://b.org/", 9, 304, [], None),
            (7, None, 9, 304, [], None), (8, "http://a.org/x", None, 304, [], None), (9, "http://a.org/x", 80, 404, [], "gone")]
    captures = spark.createDataFrame(
        [(i, u, None if h is None else start + dt.timedelta(hours=h), s, hs, b) for i, u, h, s, hs, b in rows],
        "capture_id long, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>, body string")
    found = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    assert {i: (r.response_id, r.outcome, r.body) for i, r in found.items()} == {
        2: (1, "resolved", "one"), 4: (3, "resolved", "two"), 5: (3, "changed", None), 6: (None, "no response", None),
        7: (None, "no response", None), 8: (None, "no response", None)}
    assert sorted(map(tuple, found[2].headers)) == [("Content-Length", "3"), ("Date", "new"), ("etag", 'W/"1"')]


def test_repeated_rows_give_no_repeated_findings(spark):
    table = spark.createDataFrame([(k, [float(k), 1.0], 0) for k in range(12)], "vec_id long, embedding array<double>, rank int")
    nearest = [r.vec_id for r in nearest_vectors(table.union(table)).orderBy("rank").collect()]
    assert nearest == list(range(1, 11))

    # Made-up captures of one page: a response and a revisit, each stored twice.
    rows = [(1, "http://a.org/", 100, 200, [("ETag", "x")], "text"), (2, "http://a.org/", 200, 304, [("ETag", "x")], None)] * 2
    captures = spark.createDataFrame(rows, "capture_id long, url string, s long, status int, headers array<struct<name:string,value:string>>, body string")
    found = resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("s"))).collect()
    assert [(r.capture_id, r.response_id, r.body) for r in found] == [(2, 1, "text")] * 2
    assert resolve_revisits(captures.limit(0).withColumn("captured_at", F.timestamp_seconds("s"))).count() == 0
