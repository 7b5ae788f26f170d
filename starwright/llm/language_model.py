"""Language-model scores of documents: a small causal self-attention network over subword ids.

Texts are cut into words, and words into subword ids of a public vocabulary.  The network reads
overlapping windows of ids and predicts the class of the next one.  It learns from every window of
the training corpus: in each round tasks train copies of it side by side, and the copies are averaged.  The id's share of its class
after the id before it completes its probability; these shares come from counts of all pairs of
neighbouring ids in the whole training corpus.  Every id is scored once, with the context that the
overlap gives it.  Beside the network's score stands a smoothed word-unigram score from corpus-wide
counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.byte_pairs import SPLIT, rank_table
from starwright.llm.storage import Scratch
from starwright.llm.words import hash_words, signed, split_words

WINDOW, OVERLAP, WIDTH, CLASSES = 16, 4, 8, 16
#: Training rounds: the share of the documents read at the end of each, and its step size.  Early rounds are
#: short, so that the copies of the network don't drift apart before it has taken shape.
ROUNDS = ((0.02, 0.02), (0.1, 0.02), (0.4, 0.01), (1.0, 0.005))
#: Windows of a round at least (texts of a smaller corpus are read several times), and those shuffled together.
LEAST_WINDOWS, SHUFFLED = 200_000, 1 << 15
#: Groups of preceding ids by which ids are put into classes.
GROUPS = 64
#: Words, and pairs of subwords, whose counts every task gets; the counts of all others are joined.
SHARED_WORDS, SHARED_PAIRS = 200_000, 400_000
#: Pairs that an id's share of its class, whatever stands before it, counts for.
PRIOR = 4.0
WORD, SUBWORD, PAIR = range(3)
#: Hashed words that a task gathers before it counts them and passes the counts on.
FLUSH_WORDS = 2_000_000
_END = b" "  # no word holds a space


class Subwords(dict):
    """Lower-cased word to its subword ids, as the bytes of an int32 array; remembers the first ``most`` words."""

    def __init__(self, rank_file: bytes, most: int = 1_000_000):
        super().__init__()
        ranks = rank_table(rank_file)
        self.coder = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.edge, self.most = max(ranks.values()) + 1, most

    def __missing__(self, word: bytes) -> bytes:
        value = np.array(self.coder.encode_ordinary(" " + word.decode("utf-8", "replace")), np.int32).tobytes()
        if len(self) < self.most:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """Ids of a text between two marks of its edges."""
        edge = np.int32(self.edge).tobytes()
        return np.frombuffer(b"".join([edge, *map(self.__getitem__, words), edge]), np.int32)


@lru_cache(maxsize=1)
def _subwords(rank_file: bytes) -> Subwords:
    return Subwords(rank_file)


def cut_windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(given, next, scored): windows of ids, the id after each, and which of those to score here.

    Windows overlap, and each id but the first is scored in exactly one of them.
    """
    step, n = WINDOW - OVERLAP, len(ids) - 1
    count = max(1, -(-(n - OVERLAP) // step))
    at = np.arange(count)[:, None] * step + np.arange(WINDOW)
    scored = (at < n) & ((np.arange(WINDOW) >= OVERLAP) | (np.arange(count)[:, None] == 0))
    return ids[at.clip(max=n - 1)], ids[(at + 1).clip(max=n)], scored


def group_ids(before: np.ndarray, seed: int = 3) -> np.ndarray:
    """A class for each id, by k-means over how often ids of each group precede it; unseen ids are dealt evenly."""
    random = np.random.default_rng(seed)
    total = before.sum(axis=1)
    classes = np.arange(len(before)) % CLASSES
    seen = np.flatnonzero(total)
    if not len(seen):
        return classes
    points = np.sqrt(before[seen] / total[seen, None])
    often = seen[np.argsort(-total[seen], kind="stable")[: 8 * CLASSES]]
    centres = np.sqrt(before[often] / total[often, None])[random.permutation(len(often))[:CLASSES]]
    for _ in range(12):
        nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for k in range(len(centres)):
            if (mine := nearest == k).any():
                centres[k] = np.average(points[mine], axis=0, weights=total[seen][mine])
    classes[seen] = nearest
    return classes


class AttentionModel:
    """One causal attention head, a residual path and a softmax over classes."""

    def __init__(self, ids: int, classes: np.ndarray, seed: int = 4):
        random = np.random.default_rng(seed)
        shapes = {"embed": (ids, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "pass_on": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "offset": (CLASSES,)}
        self.weights = {k: random.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
        self.classes = classes
        self.within = np.zeros(ids, np.float32)
        self.unseen = np.zeros((ids, CLASSES), np.float32)
        self.mask = np.tril(np.ones((WINDOW, WINDOW), np.float32))

    def count(self, totals: np.ndarray) -> None:
        """Set each id's log10 share of its class from corpus counts, one added to each."""
        shares = totals + 1.0
        self.within = np.log10(shares / np.bincount(self.classes, shares, CLASSES)[self.classes]).astype(np.float32)

    def follow(self, followed: np.ndarray) -> None:
        """Set what is left for pairs never seen, from how often each class follows each id in the corpus."""
        self.unseen = np.log10(PRIOR / (followed + PRIOR)).astype(np.float32)

    def gains(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What pairs that occur ``n`` times in the corpus add to the log10 probability of their second id."""
        return np.log10(1 + n / (PRIOR * 10.0 ** self.within[pairs % len(self.within)]))

    def _forward(self, given: np.ndarray) -> tuple:
        w = self.weights
        x = w["embed"][given] + w["place"]
        query, key, value = x @ (w["query"] * np.float32(WIDTH**-0.5)), x @ w["key"], x @ w["value"]
        heed = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.exp(np.clip(heed, -20, 20, out=heed), out=heed)
        heed *= self.mask
        found = heed @ np.concatenate([value, np.ones_like(value[:, :, :1])], axis=2)
        total = found[:, :, WIDTH:]
        hidden = np.tanh(found[:, :, :WIDTH] / total + x @ w["pass_on"])
        scores = hidden @ w["out"] + w["offset"]
        return x, query, key, value, heed, total, hidden, np.clip(scores, -40, 40, out=scores)

    def tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """What each id and each place add to query, key, value (and a one to sum up) and the residual path."""
        w, one = self.weights, np.ones((len(self.within), 1), np.float32)
        query, key, value, rest = ((w["embed"] @ part, w["place"] @ part) for part in (
            w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"], w["pass_on"]))
        return [query, key, (np.hstack([value[0], one]), np.hstack([value[1], 0 * one[:WINDOW]])), rest]

    def log10(self, given: np.ndarray, following: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """log10 probability of each following id, without the gains of pairs."""
        query, key, value, rest = (np.take(ids, given, axis=0) for ids, _ in tables)
        for part, (_, places) in zip((query, key, value, rest), tables, strict=True):
            part += places
        heed = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.exp(np.clip(heed, -20, 20, out=heed), out=heed)
        heed *= self.mask
        found = heed @ value
        hidden = found[:, :, :WIDTH] / found[:, :, WIDTH:]
        hidden += rest
        scores = np.tanh(hidden, out=hidden).reshape(-1, WIDTH) @ self.weights["out"]
        scores += self.weights["offset"]
        np.clip(scores, -40, 40, out=scores)
        following = following.ravel()
        classes = self.classes[following]
        own = scores[np.arange(len(scores)), classes]
        own -= np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
        own *= np.float32(1 / np.log(10))
        own += self.within[following]
        own += self.unseen[given.ravel(), classes]
        return own.reshape(given.shape)

    def train(self, given: np.ndarray, following: np.ndarray, scored: np.ndarray, rate: float, batch: int = 256,
              seed: int = 8) -> None:
        """One pass of Adam over all windows, on the cross entropy of the next id's class."""
        w, order = self.weights, np.random.default_rng(seed).permutation(len(given))
        if not hasattr(self, "moments"):
            self.steps, self.moments = 0, {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for start in range(0, len(order), batch):
            at = order[start : start + batch]
            x, query, key, value, heed, total, hidden, scores = self._forward(given[at])
            heed /= total
            error = np.exp(scores)
            error /= error @ np.ones((CLASSES, 1), np.float32)
            np.put_along_axis(error, (right := self.classes[following[at]][:, :, None]),
                              np.take_along_axis(error, right, axis=2) - 1, axis=2)
            error *= scored[at][:, :, None] / np.float32(max(1, scored[at].sum()))
            flat = lambda a: a.reshape(-1, a.shape[-1])
            found = {"out": flat(hidden).T @ flat(error), "offset": flat(error).sum(axis=0)}
            back = (error @ w["out"].T) * (1 - hidden * hidden)
            found["pass_on"] = flat(x).T @ flat(back)
            d_heed = back @ value.transpose(0, 2, 1)
            d_heed = heed * (d_heed - (d_heed * heed) @ np.ones((WINDOW, 1), np.float32))
            parts = {"query": d_heed @ key * np.float32(WIDTH**-0.5), "key": d_heed.transpose(0, 2, 1) @ query,
                     "value": heed.transpose(0, 2, 1) @ back}
            d_x = back @ w["pass_on"].T
            for name, part in parts.items():
                found[name] = flat(x).T @ flat(part)
                d_x += part @ w[name].T
            found["place"] = d_x.sum(axis=0)
            ids, place = np.unique(given[at], return_inverse=True)
            place, d_x = place.ravel(), flat(d_x)
            found["embed"] = np.stack([np.bincount(place, d_x[:, k], len(ids)) for k in range(WIDTH)], axis=1)
            self.steps += 1
            for name, gradient in found.items():
                rows = ids if name == "embed" else slice(None)  # only embeddings in the batch change
                mean, square = (m[rows] for m in self.moments[name])
                mean = mean + 0.1 * (gradient - mean)
                square = square + 0.01 * (gradient * gradient - square)
                self.moments[name][0][rows], self.moments[name][1][rows] = mean, square
                w[name][rows] -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)

    def rows(self) -> np.ndarray:
        """All weights in rows of ``WIDTH`` numbers, those of the ids first."""
        return np.concatenate([part.reshape(-1, WIDTH) for part in self.weights.values()])

    def set_rows(self, places: np.ndarray, values: np.ndarray) -> None:
        """Put ``values`` in some of these rows."""
        rows, start = self.rows(), 0
        rows[places] = values
        for name, part in self.weights.items():
            end = start + part.size // WIDTH
            self.weights[name], start = rows[start:end].reshape(part.shape).copy(), end

    def score(self, texts: list[np.ndarray], block: int = 256) -> np.ndarray:
        """log10 probability of each text, given as ids between two edge marks, without the gains of pairs."""
        parts = [cut_windows(ids) for ids in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
        given, following, scored = (np.concatenate([p[k] for p in parts]) for k in range(3))
        total, tables = np.zeros(len(texts)), self.tables()
        for start in range(0, len(owner), block):
            cut = slice(start, start + block)
            total += np.bincount(owner[cut], (self.log10(given[cut], following[cut], tables) * scored[cut]).sum(axis=1), len(texts))
        return total


def pair_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """One number for each pair of neighbouring ids; ``size`` is the number of different ids."""
    return ids[:-1].astype(np.int64) * size + ids[1:]


def _count_corpus(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(kind, key, n): counts of hashed words, of subword ids and of pairs of neighbouring ids over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = _subwords(rank_file)
        ids, held, pairs, words = np.zeros(subwords.edge + 1, np.int64), [], [], 0

        def counted() -> Iterator[pd.DataFrame]:
            for kind, keys in ((WORD, held), (PAIR, pairs)):
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pd.DataFrame({"kind": kind, "key": signed(key) if kind == WORD else key, "n": n})

        for batch in batches:
            for text in batch["text"]:
                own = split_words(text)
                found = subwords.of(own)
                ids += np.bincount(found[1:], minlength=len(ids))
                pairs.append(pair_keys(found, len(ids)))
                own.append(_END)
                held.append(hash_words(own))
                words += len(own)
                if words >= FLUSH_WORDS:
                    yield from counted()
                    held, pairs, words = [], [], 0
        if held:
            yield from counted()
        some = np.flatnonzero(ids)
        yield pd.DataFrame({"kind": SUBWORD, "key": some, "n": ids[some]})

    return (docs.select("text").mapInPandas(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _count_cells(pairs: DataFrame, ids: int, width: int, cell: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """A table of ``ids`` rows that sums the counts of pairs (id before, id after) by the cell each belongs to."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ids * width)
        for batch in batches:
            total += np.bincount(cell(*np.divmod(batch["key"].to_numpy(), ids)), batch["n"], len(total))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"key": some, "n": total[some]})

    rows = pairs.select("key", "n").mapInPandas(add, "key long, n double").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(ids * width)
    table[rows["key"].to_numpy(np.int64)] = rows["n"]
    return table.reshape(ids, width)


def count_followers(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each id."""
    return _count_cells(pairs, len(classes), CLASSES, lambda before, after: before * CLASSES + classes[after])


def share_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Keys in order and counts of up to ``most`` frequent rows of (key, n), and a table of the others."""
    by_count = counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).toPandas()
    enough = by_count["n"][by_count["count"].cumsum() <= most]
    least = int(enough.min()) if len(enough) else 1 << 60
    shared = counts.where(F.col("n") >= least).select("key", "n").toPandas().sort_values("key")
    return shared["key"].to_numpy(np.int64), shared["n"].to_numpy(float), counts.where(F.col("n") < least).select("key", "n")


class KeyTable:
    """Finds keys of an ordered list by a hash table of one slot each; crowded-out keys are searched in order."""

    SLOT_BITS = 22

    def __init__(self, keys: np.ndarray):
        self.keys, self.slots, places = keys, np.zeros(1 << self.SLOT_BITS, np.int32), np.arange(len(keys), dtype=np.int32)
        slots = self._slots(keys)
        self.slots[slots] = places
        self.crowded = np.flatnonzero(self.slots[slots] != places)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys that the list has, and the other keys."""
        if not len(self.keys):
            return np.zeros(0, np.int64), keys
        at = self.slots[self._slots(keys)]
        found = self.keys[at] == keys
        if len(self.crowded):
            missed = np.flatnonzero(~found)
            place = self.crowded[np.searchsorted(self.keys[self.crowded], keys[missed]).clip(max=len(self.crowded) - 1)]
            known = self.keys[place] == keys[missed]
            at[missed[known]], found[missed[known]] = place[known], True
        return at[found], keys[~found]


def train_round(docs: DataFrame, rank_file: bytes, model: AttentionModel, rate: float, passes: int) -> None:
    """Train a copy of the network in every task on all windows of its texts, and give ``model`` their average.

    Copies count by the windows they learned from, and for an id by how often they met it.
    """
    weights, classes, ids = model.weights, model.classes, len(model.classes)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, own = _subwords(rank_file), AttentionModel(ids, classes)
        own.weights = {name: part.copy() for name, part in weights.items()}
        met, learned, held, size = np.zeros(ids, np.int64), 0, [], 0

        def train() -> None:
            given, following, scored = (np.concatenate([part[k] for part in held]) for k in range(3))
            met[:] += np.bincount(given.ravel(), minlength=ids)
            for k in range(passes):
                own.train(given, following, scored, rate, seed=k)

        for batch in batches:
            for text in batch["text"]:
                held.append(cut_windows(subwords.of(split_words(text))))
                size += len(held[-1][0])
                if size >= SHUFFLED:
                    train()
                    learned, held, size = learned + size, [], 0
        if held:
            train()
            learned += size
        if learned:
            rows = own.rows()
            n = np.concatenate([met, np.full(len(rows) - ids, learned)])
            some = np.flatnonzero(n)
            yield pd.DataFrame({"row": some, "n": n[some], **{f"w{k}": rows[some, k] for k in range(WIDTH)}})

    names = [f"w{k}" for k in range(WIDTH)]
    copies = docs.select("text").mapInPandas(learn, "row long, n long, " + ", ".join(f"{name} double" for name in names))
    mean = copies.groupBy("row").agg(*[(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name) for name in names]).toPandas()
    model.set_rows(mean["row"].to_numpy(np.int64), mean[names].to_numpy(np.float32))


def train_model(docs: DataFrame, rank_file: bytes, totals: pd.DataFrame, pairs: DataFrame) -> AttentionModel:
    """Fit the network on every window of ``docs``; ``totals`` and ``pairs`` count all their ids and pairs of ids."""
    ids = len(rank_table(rank_file)) + 1
    model = AttentionModel(ids, group_ids(_count_cells(pairs, ids, GROUPS, lambda before, after: after * GROUPS + before % GROUPS)))
    counts = np.zeros(ids)
    counts[totals["key"].to_numpy(np.int64)] = totals["n"]
    passes = int(LEAST_WINDOWS * (WINDOW - OVERLAP) / max(1.0, counts.sum()))
    place, begin = F.pmod(F.xxhash64(F.lit(23), "doc_id"), F.lit(1_000_000)), 0
    for share, rate in ROUNDS:
        end = int(share * 1_000_000)
        part = docs if passes else docs.where((place >= begin) & (place < end))
        train_round(part, rank_file, model, rate, max(1, passes))
        begin = end
    model.count(counts)
    return model


def score_documents(docs: DataFrame, rank_file: bytes, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Word-unigram and attention-model scores of every document.

    Learns from documents whose crc32 of doc_id's decimal text doesn't leave ``held_out`` when
    divided by ``folds``.  A text's words and one end mark are its tokens; a null text has the end
    mark alone.  Returns one row per document: doc_id, held_out, n_tokens, n_known (tokens that
    occur in training texts), train_tokens, base_score (log10, add-one smoothing over the training
    vocabulary and one unknown word) and score (log10 probability by the attention model with the
    counts of all pairs of subwords).
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    docs = docs.select("doc_id", "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = scratch.save(_count_corpus(training, rank_file))
    words, subwords, pairs = (counts.where(F.col("kind") == kind) for kind in (WORD, SUBWORD, PAIR))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = train_model(training, rank_file, subwords.toPandas(), pairs)

    model.follow(count_followers(pairs, model.classes))
    known, logs, rare_words = share_frequent(words, SHARED_WORDS)
    logs = np.log10(logs + 1)
    known_pairs, gains, rare_pairs = share_frequent(pairs, SHARED_PAIRS)
    gains = model.gains(known_pairs, gains)
    smooth = np.log10(tokens + distinct + 1.0)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, word_table, pair_table = _subwords(rank_file), KeyTable(known), KeyTable(known_pairs)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                ids, rows = [], []
                for text in part["text"]:
                    own = split_words(text)
                    ids.append(subwords.of(own))
                    own.append(_END)
                    at, rare = word_table.find(signed(hash_words(own)))
                    pair_at, rare_pair = pair_table.find(pair_keys(ids[-1], len(model.within)))
                    rows.append((len(own), len(at), float(logs[at].sum()), rare, float(gains[pair_at].sum()), rare_pair))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "rare", "score", "rare_pairs"])
                out["score"] += model.score(ids)
                out.insert(0, "held_out", part["held_out"].to_numpy())
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    def add_gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "log": model.gains(batch["key"].to_numpy(), batch["n"].to_numpy())})

    scored = scratch.save(docs.mapInPandas(score, (
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, rare array<long>, score double, "
        "rare_pairs array<long>")).withColumn("row", F.monotonically_increasing_id()))

    def joined(column: str, values: DataFrame) -> DataFrame:
        """Number and sum of the ``values`` (key, log) of each row's keys in ``column``."""
        return (scored.select("row", F.explode(column).alias("key")).join(values, "key")
                .groupBy("row").agg(F.count(F.lit(1)).alias(f"{column}_n"), F.sum("log").alias(f"{column}_log")))

    more_words = joined("rare", rare_words.select("key", F.log10(F.col("n") + 1).alias("log")))
    more_pairs = joined("rare_pairs", rare_pairs.mapInPandas(add_gains, "key long, log double"))
    zero = F.lit(0)
    return scored.join(more_words, "row", "left").join(more_pairs, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_n", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_log", zero) - F.col("n_tokens") * F.lit(float(smooth))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_pairs_log", zero)).alias("score"))
