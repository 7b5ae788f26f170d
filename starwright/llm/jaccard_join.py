"""Size-aware heavy-light join: link documents whose word-shingle sets are similar enough.

Every link between different sets is found, without comparing all pairs:

1. Documents with the same set become one node, so copies never meet each other in a join.
2. *Small sets* enumerate subsets of a fixed size: two linked sets share all shingles of one such
   subset, so they emit one equal key.
3. *Large sets* go into inverted lists over segments of the shingle space.  Linked sets differ in
   at most ``k`` shingles, so of any ``k + 1`` segments of a set, a partner has at least one whole.
   Each set lists only its ``k + 1`` most telling segments, in an order that all sets share; the
   most telling segment that two linked sets agree in is then listed by both.
4. The boundary between small and large is the size at which enumerating costs more than the lists.
5. Sets that share keys, directly or through others, form a family; inside families (cut into
   blocks where they are large) the overlap of every pair is counted exactly from inverted lists.

A segment tells more, the more shingles it holds that are not *common* (those of passages that many
documents quote).  So strangers seldom share a listed segment, and families stay small however many
documents there are.  This changes which families are compared, never which links are found.
Hashes have 64 bits: at a billion different sets the chance that any two are confused is under 3%.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.graph import connected_components
from starwright.llm.storage import Scratch
from starwright.llm.words import WordHashes, mix, shingle_set, signed

#: Key rows a task gathers before it merges equal keys and passes them on.
FLUSH_ROWS = 500_000
#: Keys per shingle that one round may shuffle; each round takes its share of all keys.
ROUND_KEYS = 0.2
#: Sets compared with each other in one task.
BLOCK_SETS = 2048
#: Documents read to learn common shingles, and how many of them must hold one.
SAMPLE_DOCUMENTS, SAMPLE_HOLDERS = 2048, 4


class SizePlan:
    """Which keys a set of a given size emits, for links at ``percent`` Jaccard similarity or more."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must lie between 50 and 100")
        self.percent = percent
        self.boundary = 2
        while self._enumeration_cost(self.boundary) <= self._list_cost(self.boundary):
            self.boundary += 1

    def subset_sizes(self, n: int, below: int) -> list[int]:
        """Subset sizes a small set emits: what it must share with any larger set under ``below``."""
        larger = range(n, min(100 * n // self.percent, below - 1) + 1)
        return sorted({-(-self.percent * b // 100) for b in larger})

    def _enumeration_cost(self, n: int) -> int:
        return sum(comb(n, t) for t in self.subset_sizes(n, n + 1))

    def _list_cost(self, n: int) -> float:
        """Keys in the lists, each weighted by the chance that a short segment matches a stranger."""
        lists = self.differ(2 * (100 * n // self.percent)) + 2
        return 2 * lists * (1 + 64 * 2.0 ** (-n / lists))

    def differ(self, shingles: int) -> int:
        """Shingles that only one of two linked sets has, at most, if they have ``shingles`` together."""
        return shingles * (100 - self.percent) // (100 + self.percent)

    def segments(self, largest: int) -> int:
        """Segments for sets up to size ``largest``: enough that a set can leave out its least telling ones."""
        differ = self.differ(2 * largest)
        return differ + 4 + 2 * differ // 5

    def rounds(self) -> int:
        """Rounds in which the keys are shuffled, so that the disk never holds them all."""
        return ceil(2 * (self.differ(2000) + 1) / 1000 / ROUND_KEYS)

    def classes(self, n: int) -> list[tuple[int, int]]:
        """(lowest, highest) size of the classes in which a set of size n may meet its partners."""
        found, low = [], self.boundary
        while low <= 100 * n // self.percent:
            high = 100 * low // self.percent
            if high >= n:
                found.append((low, high))
            low = high + 1
        return found


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit value that stands for a whole set."""
    return int(signed(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)))[0])


def _segment_keys(shingles: np.ndarray, rare: np.ndarray, low: int, segments: int, most: int) -> np.ndarray:
    """Keys of the ``most`` most telling segments of a sorted set; ``rare`` marks shingles that are not common."""
    edges = (np.arange(1, segments) * (2**64 / segments)).astype(np.uint64)
    cut = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    place = np.arange(segments, dtype=np.uint64) + np.uint64(low * 1_000_003)
    keys = mix(total[cut[1:]] - total[cut[:-1]] + mix(place))
    counted = np.concatenate([[0], np.cumsum(rare)])
    return keys[np.lexsort((keys, np.diff(cut), np.diff(counted[cut])))[-most:]]


def join_keys(shingles: np.ndarray, plan: SizePlan, common: np.ndarray) -> np.ndarray:
    """Keys of one set; any two sets that must link have one in common."""
    n, keys = len(shingles), []
    if n < plan.boundary:
        parts = mix(shingles + np.uint64(1))
        total = parts.sum(dtype=np.uint64)
        for size in plan.subset_sizes(n, plan.boundary):
            out = np.array([parts[list(c)].sum(dtype=np.uint64) for c in combinations(range(n), n - size)], np.uint64)
            keys.append(mix(total - out + np.uint64(size)))
    classes = plan.classes(n)
    if classes:
        rare = np.ones(n, bool)
        if len(common):
            rare = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] != shingles
    for low, high in classes:
        partner = min(high, 100 * n // plan.percent)
        keys.append(_segment_keys(shingles, rare, low, plan.segments(high), plan.differ(n + partner) + 1))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _merge(keys: list[np.ndarray], sets: list[int], counts: list[int]) -> pd.DataFrame:
    """Rows (key, node, link): the smallest node of each key, and the other nodes linked to it."""
    key = np.concatenate(keys)
    node = np.repeat(np.array(sets, np.int64), counts)
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    least = node[first][np.cumsum(first) - 1]
    other = ~first & (node != least)
    links = np.unique(np.stack([node[other], least[other]]), axis=1)
    spread = signed(mix(links[0].view(np.uint64)))
    heads = int(first.sum())
    return pd.DataFrame({
        "key": np.concatenate([signed(key[first]), spread]),
        "node": np.concatenate([node[first], links[0]]),
        "link": pd.arrays.IntegerArray(np.concatenate([np.zeros(heads, np.int64), links[1]]),
                                       np.arange(heads + links.shape[1]) < heads),
    })


def count_links(sets: list[np.ndarray], weights: np.ndarray, side: np.ndarray | None,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact links among sets, by scanning the inverted list of each of a set's shingles.

    Returns each set's component (the position of a member) and its number of linked documents.
    With ``side``, only sets on different sides are compared.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.concatenate([[True], flat[1:] != flat[:-1]])
    begin = np.flatnonzero(first)
    length = np.diff(np.concatenate([begin, [len(flat)]]))
    number = np.empty(len(flat), np.int64)
    number[order] = np.cumsum(first) - 1
    component, links, end = np.arange(m), np.zeros(m, np.int64), np.cumsum(sizes)
    for i in range(m):
        lists = number[end[i] - sizes[i] : end[i]]
        lists = lists[length[lists] > 1]
        if not len(lists):
            continue
        many = length[lists]
        at = np.arange(many.sum()) + np.repeat(begin[lists] - np.cumsum(many) + many, many)
        shared = np.bincount(owner[at], minlength=m)
        linked = shared * (100 + percent) >= percent * (sizes + sizes[i])
        linked[i] = False
        if side is not None:
            linked &= side != side[i]
        if linked.any():
            links[i] = weights[linked].sum()
            joined = np.unique(np.append(component[linked], component[i]))
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
    return component, links


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that several documents of a bounded sample hold."""
    rows = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(rows, 1))

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": signed(shingle_set(text, width, hashes))})

    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    held = (picked.select("text").distinct().mapInPandas(shingles, "shingle long")
            .groupBy("shingle").count().where(F.col("count") >= SAMPLE_HOLDERS))
    return np.sort(np.array([r[0] for r in held.select("shingle").collect()], np.int64).view(np.uint64))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles reach ``percent`` Jaccard similarity.

    ``docs`` needs doc_id (bigint) and text; other columns are ignored.  Returns one row per input
    row: doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable by links,
    itself included) and n_links (documents it links to directly, copies included).  A text with
    fewer words than ``width`` has its whole word sequence as one shingle; a null text or one
    without words has an empty set and links with nothing.  Repeated rows count as copies.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    docs = docs.select("doc_id", "text")
    plan = SizePlan(percent)
    rounds = plan.rounds()
    common = _common_shingles(docs, width)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, width, hashes) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "node": pd.array([fingerprint(s) if len(s) else None for s in sets], "Int64")})

    def edges(turn: int) -> DataFrame:
        """(node, hub) of sets that share a key, from the keys whose remainder is ``turn``."""

        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            found, nodes, counts, held = [], [], [], 0
            for batch in batches:
                for text in batch["text"]:
                    own = shingle_set(text, width, hashes)
                    if not len(own):
                        continue
                    mine = join_keys(own, plan, common)
                    found.append(mine[mine % np.uint64(rounds) == turn])
                    nodes.append(fingerprint(own))
                    counts.append(len(found[-1]))
                    held += counts[-1]
                    if held >= FLUSH_ROWS:
                        yield _merge(found, nodes, counts)
                        found, nodes, counts, held = [], [], [], 0
            if held:
                yield _merge(found, nodes, counts)

        hub = F.coalesce("link", F.expr("min(node) over (partition by key)"))
        return (docs.select("text").mapInPandas(keys, "key long, node long, link long")
                .select("node", hub.alias("hub")).where("node != hub"))

    profiles = scratch.save(docs.mapInPandas(profile, "doc_id long, n_shingles long, node long"))
    sets = profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))

    shared = reduce(DataFrame.union, [scratch.save(edges(turn)) for turn in range(rounds)])
    families = connected_components(shared, scratch)

    links = scratch.save(_compare_families(docs, sets, families, width, percent))
    groups = connected_components(links.select("node", "root"), scratch)
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (sets.join(groups, "node", "left").join(counted, "node", "left")
             .select("node", F.coalesce("component", "node").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "doc_id"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (profiles.join(named.join(smallest, "root").select("node", "component_id", "n_links"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _compare_families(docs: DataFrame, sets: DataFrame, families: DataFrame, width: int,
                      percent: int) -> DataFrame:
    """(node, root, links) of every set that links with another set of its family.

    Families up to ``BLOCK_SETS`` sets share tasks; a larger one is cut into blocks, and every pair
    of blocks is one task, so no task holds more than two blocks.
    """
    size = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    packs = max(1, ceil(families.count() / BLOCK_SETS)) * 2
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    members = (families.join(size, "component").join(sets, "node")
               .select("node", "doc_id", "copies", "component", blocks.alias("blocks"), own.alias("own"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", "doc_id", "copies", "component", "own",
                       F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs)))
                       .otherwise(F.col("component")).alias("family"),
                       F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        own = [shingle_set(t, width, hashes) for t in group["text"]]
        same = np.array([len(s) > 0 and fingerprint(s) == node for s, node in zip(own, group["node"], strict=True)])
        group = group[same]
        group = group[~group["node"].duplicated()]
        own = [own[i] for i in group.index]
        if len(own) < 2:
            return pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")
        split = group["i"].iloc[0] != group["j"].iloc[0]
        root, links = count_links(own, group["copies"].to_numpy(), group["own"].to_numpy() if split else None, percent)
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "root": node[root], "links": links})[links > 0]

    return (docs.join(members, "doc_id").groupBy("family", "i", "j")
            .applyInPandas(compare, "node long, root long, links long"))
