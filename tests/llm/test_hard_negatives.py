"""Hard negatives against a plain search through all rows."""

import numpy as np
import pytest

from starwright.llm import hard_negatives
from starwright.llm.hard_negatives import inner_products, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_search(rows, every):
    units = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    found = []
    for anchor in (i for i in units if i % every == 0):
        ranked = sorted((-int(units[anchor] @ units[i]), i) for i in units if i != anchor)
        for top, positive in [x for x in ranked if labels[x[1]] == labels[anchor]][:5]:
            fit = [(s, i) for s, i in ranked if labels[i] != labels[anchor] and 30 * -top <= 100 * -s <= 90 * -top][:10]
            found += [(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(1024, 8192), (7, 50)])
def test_mined_negatives_match_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", blocks[1])
    random = np.random.default_rng(4)
    vectors = np.round(random.normal(size=(300, 5)), 1)  # coarse, so that many scores tie
    vectors[40:80] = vectors[40]
    vectors[100:110] = 0
    rows = [(k, [float(x) for x in v], int(k % 4)) for k, v in enumerate(vectors)]
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every=10).collect()
    assert sorted(map(tuple, found)) == plain_search(rows, 10)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.1], 2), (3, [0.6, 0.0], 2), (3, [0.6, 0.0], 2), (0, [1.0, 0.5], 1)]
    odd = [(4, None, 2), (5, [0.6, None], 2), (6, [0.6, float("inf")], 2), (7, [0.6, 0.0], None), (8, [0.6], 2), (None, [0.6, 0.0], 2)]
    table = spark.createDataFrame([(*r, 0, 0) for r in good + odd], SCHEMA + ", score int, block int")
    assert sorted(map(tuple, mine_negatives(table).collect())) == plain_search(good[:4], 100)
    assert mine_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_products_are_exact():
    large = np.array([[2**30 + 1, 3]])
    assert inner_products(large, large)[0, 0] == (2**30 + 1) ** 2 + 9
