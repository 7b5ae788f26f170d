"""Connected components of a large undirected graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node in that node's neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    return (joined.select("high", F.col("least").alias("low"))
            .union(joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every node that has an edge to another node.

    ``edges`` holds two bigint columns; direction, loops, repeats and nulls don't matter.  A
    component is named by its smallest node.  Alternating large-star and small-star steps shrink
    the graph to one star per component; each round is written to the shared folder, so no lineage
    builds up, and the minima combine before the shuffle, so a hub costs one row per task.
    """
    a, b = edges.columns[:2]
    pairs = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))))
    now = scratch.save(pairs.distinct())
    seal = None
    while True:
        sums = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if sums == seal or not sums[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seal = sums
        before, now = now, scratch.save(_small_star(_large_star(now)))
        scratch.drop(before)
