"""Hard negatives for contrastive training, by a secondary sort.

For an anchor and one of its positives, good negatives are other-label vectors that score a little lower
than the positive.  Blocks of anchors meet blocks of vectors and keep the scores that can matter.
These are shuffled by anchor and sorted by descending score (``repartition`` and
``sortWithinPartitions``, the DataFrame form of repartitionAndSortWithinPartitions), so one pass over the
stream opens a window at each positive and hands out the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import Scratch
from starwright.llm.vectors import labelled_vectors

#: Anchors and vectors that one task compares at once.
ANCHOR_BLOCK, VECTOR_BLOCK = 1024, 8192
#: Components are stored in steps of 1/256.
STEPS = 256
POSITIVE, NEGATIVE = 0, 1


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used only where it can't round."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scores among ``at``, ties to smaller ids."""
    if len(at) > most:
        at = at[scores[at] >= np.partition(scores[at], -most)[-most]]
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


class Miner:
    """How many positives and negatives to take, and which share of a positive's score a negative may have."""

    def __init__(self, positives: int, negatives: int, lowest: int, highest: int):
        self.positives, self.negatives, self.lowest, self.highest = positives, negatives, lowest, highest

    def _per_anchor(self, anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
        """(anchor row, scores, ids, rows of its label) for every anchor, against a block of vectors."""
        if not len(anchors) or not len(rows):
            return
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        products = inner_products(np.stack(anchors["units"].to_list()), np.stack(rows["units"].to_list()))
        for anchor, scores in zip(anchors.itertuples(), products, strict=True):
            yield anchor, scores, ids, labels == anchor.label

    @staticmethod
    def _frame(found: list[tuple]) -> pd.DataFrame:
        parts = [pd.DataFrame({"anchor_id": anchor, "vec_id": ids[at], "score": scores[at]}) for anchor, scores, ids, at in found]
        return pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})

    def nearest_of_label(self, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best positives that a block holds for each anchor."""
        found = []
        for anchor, scores, ids, same in self._per_anchor(anchors, rows):
            at = np.flatnonzero(same & (ids != anchor.vec_id))
            found.append((anchor.vec_id, scores, ids, _best(scores, ids, at, self.positives)))
        return self._frame(found)

    def below_positives(self, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best negatives that a block holds for any positive of each anchor."""
        found = []
        for anchor, scores, ids, same in self._per_anchor(anchors, rows):
            windows = [np.flatnonzero(~same & (100 * scores >= self.lowest * top) & (100 * scores <= self.highest * top))
                       for top in set(anchor.tops)]
            best = [_best(scores, ids, at, self.negatives) for at in windows]
            found.append((anchor.vec_id, scores, ids, np.unique(np.concatenate(best))))
        return self._frame(found)

    def stream(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Open a window at each positive and emit the negatives that fall into it, from sorted scores."""
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, kind, vec_id, score in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if kind == POSITIVE:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, top, taken = window
                    if taken < self.negatives and self.lowest * top <= 100 * score <= self.highest * top:
                        window[2] += 1
                        found.append((anchor, positive_id, taken + 1, vec_id, top, score))
            if found:
                kinds = [pa.int32() if name == "rank" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds, strict=True)], names)


def mine_negatives(table: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90) -> DataFrame:
    """Hard negatives for each positive of every vector whose vec_id is divisible by ``every``.

    ``table`` needs vec_id, label and embedding.  A score is the inner product of two vectors in whole
    steps of 1/256.  An anchor's positives are the ``positives`` best-scoring others of its label; the
    negatives of each are the ``negatives`` best-scoring vectors of other labels with ``lowest`` to
    ``highest`` percent of the positive's score.  Ties go to the smaller vec_id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without a label or with null or non-finite components take no part, nor do vectors of another
    length than most.  A repeated vec_id counts once.
    """
    scratch = Scratch(table.sparkSession)
    miner = Miner(positives, negatives, lowest, highest)
    rows = labelled_vectors(table).select("vec_id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS)).alias("units"))
    rows = scratch.save(rows)
    usual = rows.groupBy(F.size("units").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("units") == (usual["size"] if usual else 0))
    anchors = rows.where(F.col("vec_id") % every == 0)

    anchor_blocks = max(1, ceil(anchors.count() / ANCHOR_BLOCK))
    vector_blocks = max(1, ceil(rows.count() / VECTOR_BLOCK))
    blocks = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def compare(asked: DataFrame, work: Callable) -> DataFrame:
        left = asked.withColumns({"asked": block_of(anchor_blocks), "block": blocks(vector_blocks)})
        right = rows.withColumns({"block": block_of(vector_blocks), "asked": blocks(anchor_blocks)})
        return left.groupBy("asked", "block").cogroup(right.groupBy("asked", "block")).applyInPandas(
            lambda near, far: work(near, far), "anchor_id long, vec_id long, score long")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = scratch.save(compare(anchors, miner.nearest_of_label).withColumn("place", F.row_number().over(best))
                          .where(F.col("place") <= positives).drop("place"))
    tops = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    aimed = scratch.save(anchors.join(tops, "vec_id"))
    scored = (chosen.withColumn("kind", F.lit(POSITIVE))
              .unionByName(compare(aimed, miner.below_positives).withColumn("kind", F.lit(NEGATIVE))))
    return (scored.select("anchor_id", "kind", "vec_id", "score").repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "kind", "vec_id")
            .mapInArrow(miner.stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
