"""Quality rules: plain text statistics, judged by an isolation forest.

Each document gets a few rule statistics.  Random splits of their space isolate a document whose
statistics are unlike those of good ones after few steps.  How full each region is comes from all
documents labelled good; a threshold on the mean path length, calibrated on all labelled documents,
turns that into a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import Scratch
from starwright.llm.words import WordHashes, encode, split_words, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACES, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Trees, their depth, and the number of rows that a tree's path lengths are scaled to.
TREES, TREE_ROWS, DEPTH = 100, 256, 10
#: Path lengths are told apart by this much when the threshold is set.
STEP = 0.001


def rule_counts(text: str | None, hashes: WordHashes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the ratios that the forest sees."""
    text = text or ""
    words = split_words(text, lower=False)
    n = len(words)
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    repeats = len(lines) - len(set(lines))
    own, covered = hashes.of(words), 0
    if n > 5:
        _, at, times = np.unique(windows(own, 5), return_inverse=True, return_counts=True)
        steps = np.zeros(n + 1, np.int64)
        start = np.flatnonzero(times[at] > 1)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + 5, -1)
        covered = int((np.cumsum(steps) > 0).sum())
    some = max(n, 1)
    codes = np.frombuffer(encode(text), np.uint8)
    shouted = int(((codes > 64) & (codes < 91)).sum())
    ratios = [min(symbols / some, 2.0) / 2, min(chars / some, 16.0) / 16, repeats / max(len(lines), 1), covered / some,
              shouted / max(chars, 1), min((own[1:] == own[:-1]).sum() / some * 4, 1.0),
              min(text.count("!") / some, 1.0)]
    return [n, chars, symbols, repeats, covered], ratios


class IsolationForest:
    """Random trees over the unit box; empty regions end early, crowded ones late."""

    def __init__(self, width: int, seed: int = 11):
        random = np.random.default_rng(seed)
        inner, nodes = 2**DEPTH - 1, 2 ** (DEPTH + 1) - 1
        self.feature = random.integers(width, size=(TREES, nodes))
        self.cut = np.full((TREES, nodes), np.inf)
        self.length = np.zeros((TREES, nodes))
        low, high = np.zeros((TREES, nodes, width)), np.ones((TREES, nodes, width))
        every = np.arange(TREES)
        for node in range(inner):
            k = self.feature[:, node]
            cut = self.cut[:, node] = random.uniform(low[every, node, k], high[every, node, k])
            for child in (2 * node + 1, 2 * node + 2):
                low[:, child], high[:, child] = low[:, node], high[:, node]
            high[every, 2 * node + 1, k] = low[every, 2 * node + 2, k] = cut

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """How many rows end in each node of each tree."""
        found = np.zeros(self.cut.shape, np.int64)
        for tree in range(TREES):
            found[tree] = np.bincount(self._walk(tree, rows), minlength=found.shape[1])
        return found

    def fit(self, leaves: np.ndarray) -> None:
        """Set path lengths from the rows in each leaf; nodes with one row in ``TREE_ROWS`` or fewer end their path."""
        held = leaves.astype(float)
        for node in range(2**DEPTH - 2, -1, -1):
            held[:, node] += held[:, 2 * node + 1] + held[:, 2 * node + 2]
        held *= TREE_ROWS / np.maximum(held[:, :1], TREE_ROWS)
        many = np.maximum(held, 1)
        depth = np.floor(np.log2(np.arange(1, held.shape[1] + 1)))
        self.length = depth + np.where(held > 1, np.maximum(2 * (np.log(many) + 0.5772) - 2 * (many - 1) / many, 0), 0)
        self.cut[held <= 1] = np.inf

    def _walk(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """The node in which each row's path ends."""
        node, going = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(DEPTH):
            going = going[np.isfinite(self.cut[tree, node[going]])]
            at = node[going]
            node[going] = 2 * at + 1 + (rows[going, self.feature[tree, at]] >= self.cut[tree, at])
        return node

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short means anomalous."""
        return sum(self.length[tree, self._walk(tree, rows)] for tree in range(TREES)) / TREES


def calibrate(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray, keep: float = 0.995) -> float:
    """The shortest path length accepted: the best split of the labels that keeps good rows.

    ``lengths`` are in order; ``good`` and ``bad`` count the rows of each.  Among thresholds under
    which at least ``keep`` of the good rows pass, takes the one with the fewest bad rows above it,
    in the middle of the gap to the next row.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    cut = lengths[np.searchsorted(np.cumsum(good), int((1 - keep) * good.sum()), side="right")]
    below = lengths[(bad > 0) & (lengths < cut)]
    return float((cut + below[-1]) / 2) if len(below) else -np.inf


def fit_forest(measured: DataFrame) -> tuple[IsolationForest | None, float]:
    """The forest of all good rows of (quality, ratios), and its threshold from all rows."""
    first = measured.where("quality = 1").select("ratios").first()
    if first is None:
        return None, -np.inf
    forest = IsolationForest(len(first[0]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(forest.cut.size, np.int64)
        for batch in batches:
            total += forest.leaves(np.stack(batch["ratios"].to_list())).ravel() if len(batch) else 0
        some = np.flatnonzero(total)
        yield pd.DataFrame({"leaf": some, "n": total[some]})

    rows = (measured.where("quality = 1").select("ratios").mapInPandas(count, "leaf long, n long")
            .groupBy("leaf").agg(F.sum("n").alias("n")).toPandas())
    leaves = np.zeros(forest.cut.size, np.int64)
    leaves[rows["leaf"].to_numpy(np.int64)] = rows["n"]
    forest.fit(leaves.reshape(forest.cut.shape))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lengths = forest.path_lengths(np.stack(batch["ratios"].to_list()))
                yield pd.DataFrame({"step": np.floor(lengths / STEP).astype(np.int64), "good": batch["quality"] == 1})

    good = F.col("good").cast("long")
    found = (measured.mapInPandas(steps, "step long, good boolean").groupBy("step")
             .agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad")).toPandas().sort_values("step"))
    return forest, calibrate(found["step"].to_numpy() * STEP, found["good"].to_numpy(), found["bad"].to_numpy())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict of every document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad); other columns are
    ignored.  Returns one row per document: doc_id, the counts of ``COUNTS``, base_failed (under 10
    words, or over a fifth of them in repeated five-word runs), kept, and path_length.  A null text
    has no words and isn't kept.  The forest and its threshold are fitted on all labelled documents;
    without labels of both kinds only the base rule decides.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [rule_counts(text, hashes) for text in batch["text"]]
            out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["ratios"] = [ratios for _, ratios in found]
            yield out

    counts = ", ".join(f"{name} long" for name in COUNTS)
    measured = Scratch(docs.sparkSession).save(
        docs.select("doc_id", "text").mapInPandas(measure, f"doc_id long, {counts}, ratios array<double>"))
    known = labels.where("quality is not null").select("doc_id", "quality")
    forest, threshold = fit_forest(measured.select("doc_id", "ratios").join(known, "doc_id").select("quality", "ratios"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["doc_id", *COUNTS]].copy()
            out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
            out["path_length"] = forest.path_lengths(np.stack(batch["ratios"].to_list())) if forest and len(batch) else np.nan
            out["kept"] = ~out["base_failed"] & ~(out["path_length"] < threshold)
            yield out

    return measured.mapInPandas(
        judge, f"doc_id long, {counts}, base_failed boolean, path_length double, kept boolean").select(
        "doc_id", *COUNTS, "base_failed", "kept", "path_length")
