"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of equal size that keep neighbours together.  A
small classifier learns the cut, puts every vector of the table into its most probable part, and
routes each query to its several most probable parts, where exact distances rank the candidates.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import Scratch

#: Vectors read to build the neighbour graph and train the classifier.
SAMPLE_VECTORS = 6000
PARTS, GRAPH_LINKS, HIDDEN = 16, 10, 64
#: A query visits its likeliest parts until they hold this much probability (two parts at least).
ROUTED = 0.99
#: Vectors of one part that a task compares at once.
BLOCK_VECTORS = 16_384


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of each vector's ``k`` nearest others."""
    norms, found = (vectors**2).sum(axis=1), []
    k = min(k, len(vectors) - 1)
    for start in range(0, len(vectors), 1000):
        part = vectors[start : start + 1000]
        distance = norms - 2 * part @ vectors.T
        distance[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k] if k else np.zeros((len(part), 0), int))
    return np.concatenate(found)


def cut_graph(links: np.ndarray, vectors: np.ndarray, parts: int, seed: int = 2, rounds: int = 20) -> np.ndarray:
    """Balanced parts of a neighbour graph: nodes move to where their neighbours are, room allowing."""
    random, n = np.random.default_rng(seed), len(links)
    centres = vectors[random.permutation(n)[:parts]]
    part = (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
    room = ceil(1.05 * n / parts)
    back = np.repeat(np.arange(n), links.shape[1])
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (back, part[links].ravel()), 1)
        np.add.at(votes, (links.ravel(), part[back]), 1)
        votes += 0.5 * (part[:, None] == np.arange(parts)) + random.random(votes.shape) * 0.01
        wish, taken = np.argsort(-votes, axis=1), np.zeros(parts, int)
        for node in np.argsort(votes.min(axis=1) - votes.max(axis=1)):
            choice = next(p for p in wish[node] if taken[p] < room)
            taken[choice] += 1
            part[node] = choice
    return part


class PartClassifier:
    """One hidden layer from a vector to the probability of each part."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, seed: int = 9, steps: int = 1500):
        random, size = np.random.default_rng(seed), vectors.shape[1]
        self.scale = 1 / max(float(np.sqrt((vectors**2).mean())), 1e-12)
        w = [random.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN),
             random.normal(0, HIDDEN**-0.5, (HIDDEN, target.shape[1])), np.zeros(target.shape[1])]
        self.weights, means, squares = w, [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
        for step in range(1, steps + 1):
            at = random.integers(len(vectors), size=min(256, len(vectors)))
            x = vectors[at] * self.scale
            hidden = np.maximum(x @ w[0] + w[1], 0)
            error = (self._softmax(hidden @ w[2] + w[3]) - target[at]) / len(at)
            back = (error @ w[2].T) * (hidden > 0)
            for k, gradient in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                means[k] += 0.1 * (gradient - means[k])
                squares[k] += 0.01 * (gradient**2 - squares[k])
                w[k] -= 0.005 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        w = self.weights
        return self._softmax(np.maximum(vectors * self.scale @ w[0] + w[1], 0) @ w[2] + w[3])


def fit_parts(vectors: np.ndarray, parts: int = PARTS) -> PartClassifier | None:
    """Cut the sample's neighbour graph and learn it; None if the sample is too small to cut."""
    if len(vectors) < 4 * parts:
        return None
    links = nearest_in_sample(vectors, GRAPH_LINKS)
    part = cut_graph(links, vectors, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors)), part), links.shape[1])
    np.add.at(target, (np.repeat(np.arange(len(vectors)), links.shape[1]), part[links].ravel()), 1)
    return PartClassifier(vectors, target / target.sum(axis=1, keepdims=True))


def _rank(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Exact distances from queries to a block of vectors; the ``k`` best of each query."""
    found = []
    if len(queries) and len(block):
        base, ids = np.stack(block["vector"].to_list()), block["vec_id"].to_numpy()
        norms = (base**2).sum(axis=1)
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            asked = np.stack(part["vector"].to_list())
            rough = norms - 2 * asked @ base.T
            rough[part["vec_id"].to_numpy()[:, None] == ids] = np.inf
            for query, vector, row in zip(part["vec_id"], asked, rough, strict=True):
                edge = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                slack = 1e-9 * (abs(edge) + norms.max()) if np.isfinite(edge) else 0
                at = np.flatnonzero((row <= edge + slack) & np.isfinite(row))
                score = np.sqrt(((base[at] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(table: DataFrame, every: int = 100, k: int = 10, routed: float = ROUTED) -> DataFrame:
    """The ``k`` nearest other vectors of each vector whose vec_id is divisible by ``every``.

    ``table`` needs vec_id and embedding (array of float or double).  Vectors that are null, zero,
    of another length than most, or hold null or non-finite numbers take no part.  Returns query_id,
    rank (from 1), vec_id and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Of rows that share a vec_id the one with the smallest vector counts.  Of equal vectors only the k + 1 smallest vec_ids can be among the nearest, so
    only they are compared, and a vector that a third of the table repeats costs no more than another.
    """
    spark = table.sparkSession
    scratch = Scratch(spark)
    vector = F.col("embedding").cast("array<double>")
    usable = (table.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null")
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .where(F.exists("vector", lambda x: x != 0)))
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0))
    equal = Window.partitionBy("vector").orderBy("vec_id")
    distinct = scratch.save(usable.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1))

    rows = distinct.where("copy = 1")
    share = SAMPLE_VECTORS / max(1, rows.count())
    drawn = F.pmod(F.xxhash64(F.lit(31), "vec_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    sample = rows.where(drawn).select("vec_id", "vector").toPandas().sort_values("vec_id")
    model = fit_parts(np.stack(sample["vector"].to_list())) if len(sample) else None
    parts = model.weights[3].size if model else 1

    def place(vectors: pd.Series) -> np.ndarray:
        return model.probabilities(np.stack(vectors.to_list())) if model else np.ones((len(vectors), 1))

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(place(vectors).argmax(axis=1))

    @F.pandas_udf("array<int>")
    def routes(vectors: pd.Series) -> pd.Series:
        found = place(vectors)
        order = np.argsort(-found, axis=1)
        before = np.cumsum(np.take_along_axis(found, order, axis=1), axis=1)
        visits = np.maximum((before < routed).sum(axis=1) + 1, 2).clip(max=parts)
        return pd.Series([row[:n].tolist() for row, n in zip(order, visits, strict=True)])

    placed = scratch.save(distinct.select("vec_id", "vector", home("vector").alias("part")))
    sizes = placed.groupBy("part").count().collect()  # one row per part
    blocks = F.create_map(*[F.lit(x) for part, n in sizes for x in (part, ceil(n / BLOCK_VECTORS))] or [F.lit(0), F.lit(1)])
    base = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("part")].cast("long")))
    asked = (usable.where(F.col("vec_id") % every == 0).select("vec_id", "vector", F.explode(routes("vector")).alias("part"))
             .where(blocks[F.col("part")].isNotNull())
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("part")].cast("long") - 1))))
    found = (asked.groupBy("part", "block").cogroup(base.groupBy("part", "block"))
             .applyInPandas(lambda q, b: _rank(q, b, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
