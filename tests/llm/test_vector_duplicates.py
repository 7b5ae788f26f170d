"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from starwright.llm.vector_duplicates import collisions_needed, link_vectors, plan_cuts, project

SCHEMA = "vec_id long, embedding array<float>, label int"


def family(random, centre, cosines):
    """Vectors at the given cosines to ``centre``."""
    out = []
    for cosine in cosines:
        side = random.normal(size=len(centre))
        side -= side @ centre * centre
        out.append(cosine * centre + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side))
    return out


def all_pairs(rows, cosine):
    """{vec_id: (n_links, component_id)} by comparing every pair."""
    ids = [r[0] for r in rows]
    unit = np.array([np.float32(r[1]).astype(float) for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= cosine) & (labels == labels[:, None])
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    for _ in ids:
        least = np.minimum(least, np.where(linked, least, max(ids)).min(axis=1))
    return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_links_match_all_pairs(spark, cell_rows):
    random, vectors = np.random.default_rng(3), []
    for _ in range(40):
        centre = random.normal(size=24)
        centre /= np.linalg.norm(centre)
        vectors += [centre, *family(random, centre, random.uniform(0.90, 1, 6))]
    vectors += [vectors[0]] * 90 + [2 * vectors[1]] + family(random, vectors[7], [0.99] * 120)
    rows = [(k, [float(x) for x in v], int(k % 3 == 0)) for k, v in enumerate(vectors)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect()}
    truth = all_pairs(rows, 0.93)
    assert all(found[k].n_links <= n for k, (n, _) in truth.items())
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(n for n, _ in truth.values())
    assert np.mean([found[k].component_id == c for k, (_, c) in truth.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_close_pairs_share_a_cell_and_collide():
    random, spread = np.random.default_rng(5), np.sqrt(2 - 2 * 0.93)
    a = random.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = np.array([family(random, v, [0.93])[0] for v in a])
    cuts, depth = plan_cuts(1_000_000, 8192, spread)
    assert depth > 5
    (cells, places), (others, seats) = project(a, cuts, depth), project(b, cuts, depth)
    assert (cells == others).any(axis=1).mean() > 0.98
    assert ((abs(places - seats) <= 1.5 * spread).sum(axis=1) >= collisions_needed()).mean() > 0.995


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [2.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
            (6, None, 1), (7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [float("nan"), 1.0], 1), (10, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA + ", node int, cell int")
    found = {r.vec_id: r[1:] for r in link_vectors(table).collect()}
    assert found == {k: (2, 1, k == 1) if k < 4 else (0, k, True) for k in range(1, 11)}
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
