"""Soft-membership mixing: how often to take each document so that domains reach target weights.

A classifier learned from a table of labelled documents gives every document a probability for each
domain.  Nonnegative document rates are then fitted by projected-gradient least squares, so that
the expected number of tokens of each domain, summed over all documents, meets its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.samples import labelled_sample
from starwright.llm.storage import Scratch
from starwright.llm.words import WordHashes, split_words

BUCKETS = 1 << 16
#: Labelled documents of each domain read to train the classifier.
LABELLED_DOCUMENTS = 3000
#: Weight of keeping rates near one, against meeting the targets.
STAY = 0.002
STEPS = 25


def word_buckets(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, int]:
    """Hashed distinct words of a text, and its number of words."""
    own = hashes.of(split_words(text))
    return np.unique(own % np.uint64(BUCKETS)).astype(np.int32), len(own)


class DomainClassifier:
    """Multinomial logistic regression on the presence of words; weak weights are shrunk to zero."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.weights = np.zeros((BUCKETS, len(domains)), np.float32)
        self.offset = np.zeros(len(domains), np.float32)

    def train(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 60, shrink: float = 4e-4) -> None:
        flat = np.concatenate(texts)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        used, flat = np.unique(flat, return_inverse=True)
        weights = np.zeros((len(used), len(self.domains)), np.float64)
        share = np.bincount(labels, minlength=len(self.domains)) / len(labels)
        offset, squares = np.log(np.maximum(share, 1e-9)), np.full_like(weights, 1e-8)
        for _ in range(rounds):
            scores = np.stack([np.bincount(owner, column[flat], len(texts)) for column in weights.T], axis=1) + offset
            error = _softmax(scores)
            error[np.arange(len(labels)), labels] -= 1
            error /= len(labels)
            gradient = np.stack([np.bincount(flat, column[owner], len(used)) for column in error.T], axis=1)
            squares += gradient**2
            rate = 0.15 / np.sqrt(squares)
            weights -= rate * gradient
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
            offset -= 2 * error.sum(axis=0)
        self.weights[used], self.offset = weights, offset.astype(np.float32)

    def posteriors(self, texts: list[np.ndarray]) -> np.ndarray:
        return _softmax(np.stack([self.weights[t].sum(axis=0) for t in texts]).astype(float) + self.offset)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_classifier(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DomainClassifier:
    """Learn the domains of ``labels`` (doc_id, domain) from the texts of those documents."""
    picked = labelled_sample(labels.where(F.col("domain").isin(domains)), "doc_id", "domain", LABELLED_DOCUMENTS)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "words": [word_buckets(t, hashes)[0] for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "domain")), "doc_id")
            .mapInPandas(buckets, "domain string, words array<int>").toPandas())
    model = DomainClassifier(domains)
    if len(rows):
        rows = rows.sort_values("words", key=lambda column: column.map(tuple))
        model.train([np.asarray(w, np.int64) for w in rows["words"]], np.array([domains.index(d) for d in rows["domain"]]))
    return model


def rates(posteriors: np.ndarray, pulls: list[np.ndarray]) -> np.ndarray:
    """Rates after one projected step for each ``pull``, the gradient by domain at that step."""
    rate = np.ones(len(posteriors))
    for pull in pulls:
        rate = np.maximum(0, rate - (posteriors @ pull + STAY * (rate - 1)) / (1 + STAY))
    return rate


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates that bring each domain's expected share of all tokens to its target.

    ``docs`` needs doc_id and text, ``labels`` doc_id and domain; ``targets`` maps every domain to its
    weight.  Returns one row per document: doc_id, n_tokens (words), posteriors (one for each domain in
    the order of ``targets``), rate and copies (the rate rounded up or down by a hash of doc_id, so
    that copies meet the rates on average).  A null text has no words, the domains' shares among
    labelled documents as posteriors, and a rate like others.  The rates aim at as many tokens as
    the documents hold.  Each step is one pass that sums over all documents; a document's rate
    follows from its posteriors and the steps so far, so nothing is kept between passes.
    """
    if not targets or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError("targets must be nonnegative and not all zero")
    scratch, domains = Scratch(docs.sparkSession), list(targets)
    model = train_classifier(docs, labels, domains)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [word_buckets(text, hashes) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [n for _, n in found],
                                "posteriors": list(model.posteriors([b for b, _ in found]))})

    soft = scratch.save(docs.select("doc_id", "text").mapInPandas(
        classify, "doc_id long, n_tokens long, posteriors array<double>"))

    def totals(pulls: list[np.ndarray]) -> np.ndarray:
        """Expected tokens of each domain at the rates after ``pulls``."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(domains))
            for batch in batches:
                if len(batch):
                    own = np.stack(batch["posteriors"].to_list())
                    total += (rates(own, pulls) * batch["n_tokens"].to_numpy()) @ own
            yield pd.DataFrame({"domain": range(len(domains)), "tokens": total})

        rows = (soft.select("n_tokens", "posteriors").mapInPandas(add, "domain int, tokens double")
                .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect())
        return np.array([t for _, t in sorted(map(tuple, rows))] or [0.0] * len(domains))

    pulls: list[np.ndarray] = []
    before = now = totals(pulls)
    everything = before.sum()
    if everything:
        wanted = np.array(list(targets.values())) / sum(targets.values()) * everything
        share = np.maximum(before / everything, 1e-6)
        for _ in range(STEPS):
            pulls.append((now - wanted) / everything / share)
            now = totals(pulls)
            if np.abs(now - wanted).max() < 1e-4 * everything:
                break

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["rate"] = rates(np.stack(batch["posteriors"].to_list()), pulls)
                yield batch

    drawn = F.pmod(F.xxhash64(F.lit(41), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return (soft.mapInPandas(rate, "doc_id long, n_tokens long, posteriors array<double>, rate double")
            .withColumn("copies", F.floor(F.col("rate") + drawn).cast("int")))
