"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every position a probability for
each language; a document's probabilities are the mean over all its positions.  It is trained in
numpy by backpropagation through time.  Texts are read whole, in windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.samples import labelled_sample
from starwright.llm.words import encode

WINDOW, HIDDEN = 64, 6
#: Labelled documents of each language read for training, and windows taken from each.
LABELLED_DOCUMENTS, WINDOWS_EACH = 600, 6
UNKNOWN = "und"
_BLOCK = 4096


class Direction:
    """One gated recurrent layer; ``inputs`` holds what each byte adds to the three gates.

    States are stored as (step, unit, window), so every operation runs over long rows.
    """

    def __init__(self, random: np.random.Generator):
        self.inputs = random.normal(0, 0.3, (257, 3 * HIDDEN)).astype(np.float32)
        self.state = random.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States before and after each step; ``codes`` has one row per step.

        ``keep`` gathers what training needs: the gates, and the fresh state before its reset gate.
        """
        steps, width = codes.shape
        out = np.zeros((steps + 1, HIDDEN, width), np.float32)
        given, own = np.empty((2, 3 * HIDDEN, width), np.float32)
        half, cut = np.float32(0.5), 2 * HIDDEN
        for t in range(steps):
            np.copyto(given, np.take(self.inputs, codes[t], axis=0).T)
            np.matmul(self.state, out[t], out=own)
            gates, fresh = given[:cut], given[cut:]
            gates += own[:cut]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            if keep is not None:
                keep.append((given, own[cut:].copy()))
            fresh += own[cut:] * gates[:HIDDEN]
            np.tanh(fresh, out=fresh)
            after = np.subtract(out[t], fresh, out=out[t + 1])
            after *= gates[HIDDEN:]
            after += fresh
            if keep is not None:
                given = np.empty_like(given)
        return out

    def gradients(self, codes: np.ndarray, out: np.ndarray, keep: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of ``wanted``, the loss gradient of each step's state."""
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        back = np.zeros_like(out[0])
        for t in range(len(codes) - 1, -1, -1):
            (reset, update, fresh), own = np.split(keep[t][0], 3), keep[t][1]
            back = back + wanted[t]
            d_fresh = back * (1 - update) * (1 - fresh * fresh)
            d_update = back * (out[t] - fresh) * update * (1 - update)
            d_reset = d_fresh * own * reset * (1 - reset)
            d_own = np.concatenate([d_reset, d_update, d_fresh * reset])
            np.add.at(inputs, codes[t], np.concatenate([d_reset, d_update, d_fresh]).T)
            state += d_own @ out[t].T
            back = back * update + self.state.T @ d_own
        return [inputs, state]


class ByteTagger:
    """The two directions and the layer that labels every position."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.behind = Direction(random), Direction(random)
        self.output = random.normal(0, 0.3, (len(languages), 2 * HIDDEN)).astype(np.float32)
        self.offset = np.zeros((len(languages), 1), np.float32)

    def _label(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        scores = self.output[:, :HIDDEN] @ ahead[1:]
        scores += self.output[:, HIDDEN:] @ behind[:0:-1]
        scores += self.offset
        np.exp(scores.clip(-30, 30, out=scores), out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities as (step, language, window); ``codes`` is (step, window), 256 marks padding."""
        return self._label(self.ahead.run(codes), self.behind.run(codes[::-1]))

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 192, seed: int = 6) -> None:
        """Fit all weights by Adam on cross entropy at every position that isn't padding."""
        random = np.random.default_rng(seed)
        weights = [self.output, self.offset, self.ahead.inputs, self.ahead.state, self.behind.inputs, self.behind.state]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            picked = random.integers(len(windows), size=batch)
            codes, kept = windows[picked].T, ([], [])
            ahead, behind = self.ahead.run(codes, kept[0]), self.behind.run(codes[::-1], kept[1])
            error = self._label(ahead, behind)
            error[:, labels[picked], np.arange(batch)] -= 1
            error *= (codes < 256)[:, None] / np.float32((codes < 256).sum())
            wanted = self.output.T @ error
            both = np.concatenate([ahead[1:], behind[:0:-1]], axis=1)
            found = [np.tensordot(error, both, ((0, 2), (0, 2))), error.sum(axis=(0, 2))[:, None],
                     *self.ahead.gradients(codes, ahead, kept[0], wanted[:, :HIDDEN]),
                     *self.behind.gradients(codes[::-1], behind, kept[1], wanted[::-1, HIDDEN:])]
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, mean, square, gradient in zip(weights, means, squares, found, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each text; the same for each language if empty."""
        total = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // WINDOW) for t in texts])
        windows = np.concatenate([cut_windows(t) for t in texts]) if len(owner) else np.zeros((0, WINDOW), np.int16)
        for start in range(0, len(windows), _BLOCK):
            codes = windows[start : start + _BLOCK].T
            found = np.einsum("tlw,tw->wl", self.positions(codes), (codes < 256).astype(np.float32))
            np.add.at(total, owner[start : start + _BLOCK], found)
        sums = total.sum(axis=1, keepdims=True)
        return np.where(sums > 0, total / np.maximum(sums, 1e-9), 1 / len(self.languages))


def cut_windows(text: bytes) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last one padded with 256."""
    codes = np.full(-(-len(text) // WINDOW) * WINDOW, 256, np.int16)
    codes[: len(text)] = np.frombuffer(text, np.uint8)
    return codes.reshape(-1, WINDOW)


def train_tagger(docs: DataFrame, label: str = "lang") -> ByteTagger | None:
    """Fit the network on up to ``LABELLED_DOCUMENTS`` documents of each language; None without any."""

    def some_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch[label], batch["text"], strict=True):
                windows = cut_windows(encode(text))
                picked = np.linspace(0, len(windows) - 1, min(len(windows), WINDOWS_EACH)).astype(int)
                if len(picked):
                    yield pd.DataFrame({"label": name, "codes": list(windows[picked])})

    usable = docs.select("doc_id", label, "text").where("text is not null")
    rows = (labelled_sample(usable, "doc_id", label, LABELLED_DOCUMENTS)
            .mapInPandas(some_windows, "label string, codes array<short>").toPandas())
    if not len(rows):
        return None
    windows = np.stack(rows["codes"].to_list()).astype(np.int16)
    order = np.lexsort(windows.T)
    languages = sorted(rows["label"].unique())
    labels = np.searchsorted(languages, rows["label"].to_numpy())
    tagger = ByteTagger(languages)
    balanced = [order[labels[order] == k] for k in range(len(languages))]
    picked = np.concatenate([np.resize(own, max(map(len, balanced))) for own in balanced])
    tagger.train(windows[picked], labels[picked])
    return tagger


def predict_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    A text that is null or has no letter gets ``UNKNOWN`` with score 0; so does every text if the
    network is None because there was nothing to learn from.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in part["text"]]
                out = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": UNKNOWN, "score": 0.0})
                if tagger:
                    found = tagger.documents([encode(t) for t in texts])
                    known = np.array([bool(t) for t in texts])
                    out["lang_pred"] = np.where(known, np.array(tagger.languages, object)[found.argmax(axis=1)], UNKNOWN)
                    out["score"] = np.where(known, found.max(axis=1).clip(0, 1), 0.0)
                yield out

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Language of every document by a network that never saw the documents held out.

    A document is held out if crc32 of its doc_id's decimal text leaves ``held_out`` when divided
    by ``folds``.  Needs doc_id, text and lang; returns doc_id, held_out, lang_pred, score.
    """
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))
    tagger = train_tagger(docs.where(~kept_back))
    return predict_languages(docs, tagger).select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")
