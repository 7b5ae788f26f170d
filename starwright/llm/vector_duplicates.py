"""Near-duplicate vectors by counting collisions of one-dimensional projections.

The projections of two close vectors onto random directions lie close together.  Each vector opens a
window around its value in every sorted projection; two vectors collide where one lies in the other's
window.  Pairs that collide often enough are compared exactly.

Large labels are first cut into cells by other projections.  A cut can part two close vectors, so it is
repeated with new projections until a pair at the lowest cosine is missed with a stated probability.
"""

from __future__ import annotations

from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.graph import connected_components
from starwright.llm.storage import Scratch
from starwright.llm.vectors import labelled_vectors

#: Sorted projections in which collisions are counted, and half a window in spreads of a pair at the lowest cosine.
PROJECTIONS, REACH = 24, 1.5
#: Width of a cell.  The projections of unrelated unit vectors have a spread of one.
CELL_WIDTH = 2.5
#: Share of pairs at the lowest cosine that all cuts may part, and share that may collide too seldom.
PARTED, TOO_SELDOM = 0.004, 0.001
#: Vectors whose windows are read at once.
QUERIES = 256
_KEY = ["label", "size", "cut", "cell", "low", "high"]


def collisions_needed(projections: int = PROJECTIONS, reach: float = REACH, missed: float = TOO_SELDOM) -> int:
    """The highest count that a pair at the lowest cosine falls short of with at most probability ``missed``."""
    hit, short = erf(reach / sqrt(2)), 0.0
    for count in range(projections + 1):
        short += comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if short > missed:
            return count
    return projections


def plan_cuts(rows: int, cell_rows: int, spread: float, missed: float = PARTED) -> tuple[int, int]:
    """(cuts, projections in each) that bring ``rows`` unrelated vectors down to cells of ``cell_rows``.

    ``spread`` is the distance of two unit vectors at the lowest cosine.
    """
    def together(distance: float) -> float:
        x = CELL_WIDTH / distance
        return erf(x / sqrt(2)) - 2 / (sqrt(2 * pi) * x) * (1 - exp(-x * x / 2))

    depth = max(0, ceil(log(max(1, rows) / cell_rows) / -log(together(sqrt(2)))))
    return (ceil(log(missed) / log(1 - together(spread) ** depth)) if depth else 1), depth


def project(vectors: np.ndarray, cuts: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell in every cut, and its values in the sorted projections."""
    random = np.random.default_rng([13, vectors.shape[1]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    values = unit @ random.normal(size=(vectors.shape[1], PROJECTIONS))
    slots = unit @ random.normal(size=(vectors.shape[1], cuts * depth)) + random.uniform(0, CELL_WIDTH, cuts * depth)
    slots = np.floor(slots / CELL_WIDTH).astype(np.int64).reshape(len(vectors), cuts, depth)
    cells = np.zeros((len(vectors), cuts), np.int64)
    for k in range(depth):
        cells = cells * 1_000_003 + slots[:, :, k]
    return cells, values.astype(np.float32)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; ``root`` names the first row of each row's group."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def link_cell(rows: pd.DataFrame, cosine: float, reach: float, needed: int) -> pd.DataFrame:
    """Links among the vectors of one cell, or between two slices of a large one.

    Returns (node, links, other) of the linked rows: how many vectors each links with, and the first row
    of its group.  A pair that an earlier cut has in one cell too is left to that cut.
    """
    rows = rows.sort_values("node", ignore_index=True)
    vectors = np.stack(rows["vector"].to_list()).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    nodes, copies, part = (rows[name].to_numpy() for name in ("node", "copies", "part"))
    cells = np.stack(rows["cells"].to_list())[:, : rows["cut"].iat[0]]
    across = rows["low"].iat[0] != rows["high"].iat[0]

    values = np.stack(rows["places"].to_list())
    ranks, first, width = (np.empty(values.shape, np.int32) for _ in range(3))
    for k, column in enumerate(values.T):
        order = np.argsort(column)
        ranks[order, k] = np.arange(len(rows))
        first[:, k] = np.searchsorted(column[order], column - reach)
        width[:, k] = np.searchsorted(column[order], column + reach, side="right") - first[:, k]

    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start in range(0, len(rows), QUERIES):
        asked = slice(start, start + QUERIES)
        count = np.zeros((len(rows[asked]), len(rows) - start), np.uint8)
        for k in range(values.shape[1]):
            past = (ranks[start:, k] - first[asked, k, None]).view(np.uint32)  # rows before a window become huge
            count += past < width[asked, k, None].view(np.uint32)
        a, b = np.nonzero(count >= needed)
        a, b = a[a < b] + start, b[a < b] + start
        if across:
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        if not len(a):
            continue
        left, right = np.unique(a), np.unique(b)
        products = vectors[left] @ vectors[right].T
        near = products[np.searchsorted(left, a), np.searchsorted(right, b)] / (norms[a] * norms[b]) >= cosine
        a, b = a[near], b[near]
        for cut in range(cells.shape[1]):
            new = cells[a, cut] != cells[b, cut]
            a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = merge(root, a, b)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "other": nodes[root[linked]]})


def link_vectors(table: DataFrame, cosine: float = 0.93, cell_rows: int = 8192) -> DataFrame:
    """Groups of vectors that have the same label and a cosine of at least ``cosine``.

    ``table`` needs vec_id, label and embedding (array of float or double).  Returns one row per vec_id:
    n_links (other vectors linked directly), component_id (smallest vec_id reachable by links) and kept
    (it is the smallest itself).  Vectors link with nothing if they or their label are null, if they are
    zero or of different lengths, or hold null or non-finite numbers.  A repeated vec_id counts once.

    Every link found is exact.  A pair right at ``cosine`` is missed with a probability of 0.5 %, a closer
    one less.  Equal vectors are compared once.  A cell with more than ``cell_rows`` vectors is cut into
    slices, and each task compares two of them.
    """
    scratch = Scratch(table.sparkSession)
    rows = scratch.save(labelled_vectors(table).where(F.exists("vector", lambda x: x != 0)))
    nodes = scratch.save(rows.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                         .withColumn("size", F.size("vector")))
    most = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    spread = sqrt(2 - 2 * cosine)
    cuts, depth = plan_cuts(most, cell_rows, spread)
    reach, needed = REACH * spread, collisions_needed()

    @F.pandas_udf("cells array<long>, places array<float>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"cells": None, "places": None}, index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            cells, places = project(np.stack(same.to_list()).astype(float), cuts, depth)
            found.loc[same.index, "cells"] = pd.Series(list(cells), same.index)
            found.loc[same.index, "places"] = pd.Series(list(places), same.index)
        return found

    placed = scratch.save(nodes.withColumn("at", projected("vector")).select("*", "at.*").drop("at"))
    in_cells = placed.select("*", F.posexplode("cells").alias("cut", "cell"))
    cell = ["label", "size", "cut", "cell"]
    large = in_cells.groupBy(*cell).count().where(F.col("count") > cell_rows).select(
        *cell, F.ceil(F.col("count") / cell_rows).alias("slices"))
    sliced = (in_cells.join(large, cell, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("node"), "slices"))
              .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")}))
    found = scratch.save(sliced.select(*_KEY, "node", "copies", "vector", "cells", "places", "part").groupBy(*_KEY).applyInPandas(
        lambda part: link_cell(part, cosine, reach, needed), "node long, links long, other long"))

    groups = connected_components(found.select("node", "other"), scratch)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return _spread_to_copies(table, rows, scratch.save(known))


def _spread_to_copies(table: DataFrame, rows: DataFrame, known: DataFrame) -> DataFrame:
    """Give every row what is known of its vector; vectors with over a thousandth of all rows are broadcast."""
    often = F.col("copies") > max(1, rows.count() // 1000)
    columns = ["vec_id", "n_links", "component_id"]
    hot = F.broadcast(known.where(often))
    found = (rows.join(hot, ["label", "vector"]).select(*columns)
             .union(rows.join(hot, ["label", "vector"], "left_anti").join(known.where(~often), ["label", "vector"]).select(*columns)))
    every = table.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    return every.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
