"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from starwright.llm.jaccard_join import SizePlan, join_keys, similar_documents

SCHEMA = "doc_id long, text string, node string, links int"


def word_sets(text, width):
    words = (text or "").encode().lower().split()
    if len(words) <= width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def all_pairs(rows, width, percent):
    sets = [(i, word_sets(t, width)) for i, t in rows]
    parent = list(range(len(sets)))
    links = [0] * len(sets)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            one, two = sets[a][1], sets[b][1]
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                links[a] += 1
                links[b] += 1
                parent[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(s), least[find(k)], links[k]) for k, (i, s) in enumerate(sets))


def made_up_texts():
    """Invented texts: edited copies of every size, exact copies, shared passages and odd values."""
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    texts = [None, "", " \t\n", "one", "One", "one two", "!!! ???"]
    for size in [3, 8, 11, 12, 13, 14, 17, 18, 19, 20, 21, 22, 23, 25, 30, 45, 80, 200, 500]:
        for shared in (False, True):
            base = pick.choices(vocabulary, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
                words = list(base)
                for _ in range(edits):
                    at = pick.randrange(len(words))
                    if pick.random() < 0.5:
                        words[at] = pick.choice(vocabulary)
                    else:
                        words.insert(at, pick.choice(vocabulary))
                texts.append(" ".join(words) + (" " + passage if shared else ""))
    pick.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_finds_the_links_of_a_comparison_of_all_pairs(spark, width, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = sorted(tuple(r) for r in similar_documents(docs.repartition(5), width, percent).collect())
    assert found == all_pairs(rows, width, percent)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("starwright.llm.jaccard_join.BLOCK_SETS", 7)
    monkeypatch.setattr("starwright.llm.jaccard_join.FLUSH_ROWS", 50)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = sorted(tuple(r) for r in similar_documents(docs, 3, 90).collect())
    assert found == all_pairs(rows, 3, 90)


def test_an_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_that_share_a_doc_id_keep_their_links(spark):
    # Made-up texts: two near copies under each doc_id, so both texts meet every node of the family.
    words = [f"w{i}" for i in range(200)]
    rows = [(i // 2, " ".join([*words, f"end{i}"])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in similar_documents(docs, 3, 90).collect())
    assert found == all_pairs(rows, 3, 90)


def test_sets_without_common_shingles_seldom_share_keys():
    # Made-up sets: random numbers, so that no two of them have a shingle in common.
    pick, plan = np.random.default_rng(5), SizePlan(80)
    sets = [np.unique(pick.integers(2**64, size=pick.integers(15, 80), dtype=np.uint64)) for _ in range(4000)]
    keys = [np.unique(join_keys(own, plan, np.zeros(0, np.uint64))) for own in sets]
    found, holders = np.unique(np.concatenate(keys), return_counts=True)
    shared = found[holders > 1]
    assert sum(np.isin(own, shared).any() for own in keys) < 0.01 * len(sets)
