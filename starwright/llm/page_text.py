"""Main text of web pages, by a recurrent network that labels every text block of a page.

A page becomes a sequence of leaf blocks, each with its tag path and its words.  A bidirectional
LSTM reads the whole sequence, so a block is judged with everything before and after it, and gives
each block the probability of belonging to the article.  It is trained in numpy on blocks whose
landmark elements (article, navigation, footer and the like) tell what they are.  In much of
the training these names are hidden, and article text is put into lists, tables and other markup, so
the network also knows articles by their words, links and neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import split_words

#: Labelled rows for training: runs of up to ``RUN`` neighbouring blocks, from anywhere in about ``SAMPLE_PAGES`` pages.
SAMPLE_PAGES, SAMPLE_RUNS, RUN = 800, 1000, 60
PATHS, WORDS, WIDTH, HIDDEN = 1024, 2048, 12, 12
#: Most characters, pages and (padded) blocks that are labelled together, unless one page has more.
TOGETHER_CHARS, TOGETHER_PAGES, TOGETHER_BLOCKS = 4_000_000, 512, 32_768

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose start ends an open one of the same group.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Names of elements, classes and roles that hold an article, and of those that hold something else.
_ARTICLE = {"article", "main", "content"}
_OTHER = {"nav", "navigation", "menu", "header", "footer", "aside", "sidebar", "form", "search", "ad", "ads", "advert",
          "banner", "promo", "sponsor", "cookie", "notice", "consent", "popup", "newsletter", "subscribe", "comment",
          "comments", "related", "share", "social", "breadcrumb", "copyright", "login"}
#: Markup in which articles hold parts of their text.
_SHAPES = (("ul", "li"), ("ol", "li"), ("table", "tr", "td"), ("table", "tbody", "tr", "td"), ("table", "tr", "th"),
           ("dl", "dt"), ("dl", "dd"), ("blockquote", "p"), ("figure", "figcaption"), ("section", "div", "p"), ("h2",), ("pre",))


class Block(NamedTuple):
    """A leaf block: names of its enclosing elements, its text on one line, and the share of the text in links."""

    path: tuple[str, ...]
    text: str
    linked: float = 0.0


def page_blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page, in page order."""
    blocks, parts, links, stack = [], [], [], []
    page, link = page or "", False

    def read(text: str) -> None:
        parts.append(text)
        if link:
            links.append(len(text))

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(tuple(name for _, names in stack for name in names), text, min(1.0, sum(links) / len(text))))
        parts.clear()
        links.clear()

    def leave(at: int) -> None:
        close()
        del stack[at:]

    end = 0
    for found in _MARKUP.finditer(page):
        read(html.unescape(page[end : found.start()]))
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not found[2] and "href" in found[4].lower()
        if tag in _INLINE:
            continue
        if tag == "br":
            parts.append(" ")
        elif found[2]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            leave(len(stack) if at is None else at)
            link = False
        else:
            group = _SIBLINGS.get(tag, ())
            leave(len(stack) - 1 if stack and stack[-1][0] in group else len(stack))
            if tag not in _EMPTY and not found[4].endswith("/"):
                named = " ".join(_NAMES.findall(found[4])).lower()
                stack.append((tag, [tag, *re.findall(r"[a-z]+", named)]))
    read(html.unescape(page[end:]))
    close()
    return blocks


def landmark(path: tuple[str, ...]) -> int:
    """1 if landmark elements say that a block is article text, 0 if something else, -1 if nothing."""
    for name in reversed(path):
        if name in _OTHER:
            return 0
        if name in _ARTICLE:
            return 1
    return -1


class _Rows(dict):
    """Text to its row of an embedding table, by hash; remembers a bounded number of texts."""

    def __init__(self, first: int, rows: int):
        super().__init__()
        self.first, self.rows = first, rows

    def __missing__(self, text: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[text] = self.first + xxhash.xxh3_64_intdigest(text) % self.rows
        return value


class BlockFeatures:
    """Hashed path names and words of a block, as rows of one embedding table; names not in ``known`` say nothing."""

    def __init__(self, known: set[str]):
        self.known = known
        self.path, self.word = _Rows(0, PATHS).__getitem__, _Rows(PATHS, WORDS).__getitem__

    def of(self, block: Block) -> tuple[list[int], list[int]]:
        """Rows of the path and of the words.

        The path's part has its names, the last four also by place, its landmark, the number of words and
        whether most of the text is links.
        """
        names = [name.encode() for name in block.path if name in self.known] or [b"-"]
        words = split_words(block.text)
        return ([*map(self.path, names), *(self.path(b"%d<" % k + name) for k, name in enumerate(names[:-5:-1])),
                 self.path(b"@%d" % landmark(block.path)), self.path(b"#%d" % len(words).bit_length()), self.path(b"~%d" % (block.linked > 0.5))],
                [*map(self.word, words), self.word(b"#")])


class BlockLabeller:
    """Bidirectional LSTM over a page's blocks; a block's own embedding also reaches the output directly."""

    def __init__(self, seed: int = 12):
        self.known: set[str] = set()
        random = np.random.default_rng(seed)
        new = lambda *shape: random.normal(0, 0.2, shape)
        self.weights = {"table": new(PATHS + WORDS, WIDTH), "out": new(2 * HIDDEN + 2 * WIDTH, 1), "offset": np.zeros(1)}
        for way in ("ahead", "behind"):
            self.weights[way] = new(2 * WIDTH + HIDDEN + 1, 4 * HIDDEN)
            self.weights[way][-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def _embed(self, pages: list[list[tuple[list[int], list[int]]]]) -> tuple:
        """Embeddings of path (summed) and words (mean) of every block, as (block, page, 2 * WIDTH), and how they arose."""
        steps = max(map(len, pages))
        lists = [part for page in pages for block in page for part in block]
        sizes = np.array([len(part) for part in lists])
        flat = np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(lists)), sizes)
        sizes[::2] = 2
        means = np.zeros((len(lists), WIDTH))
        for at in range(0, len(flat), 1 << 17):
            part = owner[at : at + (1 << 17)]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            means[part[first]] += np.add.reduceat(self.weights["table"][flat[at : at + (1 << 17)]], first, axis=0)
        means /= sizes[:, None]
        step = np.concatenate([np.arange(len(page)) for page in pages])
        column = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
        x = np.zeros((steps, len(pages), 2 * WIDTH))
        x[step, column] = means.reshape(-1, 2 * WIDTH)
        there = np.zeros((steps, len(pages), 1))
        there[step, column] = 1
        return x, there, (flat, owner, sizes, step, column)

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, kept: list | None) -> np.ndarray:
        """Hidden states after every block; what training needs of each step is added to ``kept``, if given."""
        hidden = cell = np.zeros((x.shape[1], HIDDEN))
        out, one = np.empty((*x.shape[:2], HIDDEN)), np.ones((x.shape[1], 1))
        for step, (given, real) in enumerate(zip(x, there, strict=True)):
            joined = np.concatenate([given, hidden, one], axis=1)
            enter, forget, leave, fresh = np.split(joined @ self.weights[way], 4, axis=1)
            enter, forget, leave = (0.5 * np.tanh(0.5 * gate) + 0.5 for gate in (enter, forget, leave))
            fresh, before = np.tanh(fresh), cell
            cell = real * (forget * cell + enter * fresh)
            shown = np.tanh(cell)
            hidden = leave * shown
            out[step] = hidden
            if kept is not None:
                kept.append((joined, enter, forget, leave, fresh, before, shown, real))
        return out

    def _back(self, way: str, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, d_x = np.zeros_like(self.weights[way]), []
        d_hidden = d_cell = np.zeros_like(wanted[0])
        for (joined, enter, forget, leave, fresh, before, shown, real), own in zip(kept[::-1], wanted[::-1], strict=True):
            d_hidden = d_hidden + own
            d_cell = (d_cell + d_hidden * leave * (1 - shown**2)) * real
            gates = np.concatenate([d_cell * fresh * enter * (1 - enter), d_cell * before * forget * (1 - forget),
                                    d_hidden * shown * leave * (1 - leave), d_cell * enter * (1 - fresh**2)], axis=1)
            weights += joined.T @ gates
            d_joined = gates @ self.weights[way].T
            d_x.append(d_joined[:, : 2 * WIDTH])
            d_hidden, d_cell = d_joined[:, 2 * WIDTH : -1], d_cell * forget
        return weights, np.stack(d_x[::-1])

    def probabilities(self, pages: list[list[tuple[list[int], list[int]]]], grown: dict | None = None,
                      labels: list[list[int]] | None = None) -> list[np.ndarray]:
        """Article probability of each block of each page; with ``labels``, puts gradients in ``grown``."""
        x, there, (flat, owner, sizes, step, column) = self._embed(pages)
        kept_ahead, kept_behind = (None, None) if labels is None else ([], [])
        ahead = self._run("ahead", x, there, kept_ahead)
        behind = self._run("behind", x[::-1], there[::-1], kept_behind)
        both = np.concatenate([ahead, behind[::-1], x], axis=2)
        found = 0.5 * np.tanh(0.5 * (both @ self.weights["out"] + self.weights["offset"])[:, :, 0]) + 0.5
        if labels is not None:
            truth = np.concatenate(labels)
            error = np.zeros_like(found)
            error[step, column] = np.where(truth < 0, 0, found[step, column] - truth) / max(1, (truth >= 0).sum())
            wanted = error[:, :, None] * self.weights["out"][:, 0]
            grown["out"] = np.tensordot(both, error, ((0, 1), (0, 1)))[:, None]
            grown["offset"] = error.sum(keepdims=True)[0]
            grown["ahead"], d_ahead = self._back("ahead", kept_ahead, wanted[:, :, :HIDDEN])
            grown["behind"], d_behind = self._back("behind", kept_behind, wanted[::-1, :, HIDDEN : 2 * HIDDEN])
            d_means = (d_ahead + d_behind[::-1] + wanted[:, :, 2 * HIDDEN :])[step, column].reshape(-1, WIDTH) / sizes[:, None]
            grown["table"] = np.zeros_like(self.weights["table"])
            np.add.at(grown["table"], flat, d_means[owner])
        return np.split(found[step, column], np.cumsum([len(page) for page in pages])[:-1])

    def train(self, runs: list[list[Block]], steps: int = 500, batch: int = 32, seed: int = 13) -> None:
        """Adam on blocks with landmarks, varied anew each time that they are drawn."""
        held = Counter(name for run in runs for name in {name for block in run for name in block.path})
        self.known = {name for name, count in held.items() if 50 * count >= len(runs)}.union(_ARTICLE, _OTHER, *_SHAPES) - {"html", "body"}
        random, features = np.random.default_rng(seed), BlockFeatures(self.known)
        others = [block for run in runs for block in run if landmark(block.path) == 0] or [Block((), "menu", 1.0)]
        means, squares = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            drawn = [vary(runs[k], others, random) for k in random.integers(len(runs), size=batch)]
            grown: dict[str, np.ndarray] = {}
            self.probabilities([[features.of(block) for block, _ in run] for run in drawn], grown,
                               [[label for _, label in run] for run in drawn])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in grown.items():
                means[name] += 0.1 * (gradient - means[name])
                squares[name] += 0.01 * (gradient**2 - squares[name])
                self.weights[name] -= rate * (means[name] / (1 - 0.9**step)) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)


def vary(run: list[Block], others: list[Block], random: np.random.Generator) -> list[tuple[Block, int]]:
    """The blocks of a run and more made from them, with their landmarks, under names that may hide these.

    Some article text is repeated in pieces as items of lists, cells of tables and the like.  Groups of
    ``others`` are put in anywhere, under listed names.  Then the names of articles, of other parts, or of
    both are replaced throughout the run in two of three cases.  Where the names of other parts stay,
    these may also hold prose, as comments and notices do.
    """
    hidden = (), (), (_ARTICLE,), (_OTHER,), (_ARTICLE, _OTHER), (_ARTICLE, _OTHER)
    hidden = hidden[random.integers(len(hidden))]
    mixed = []
    for block in run:
        label = landmark(block.path)
        mixed.append((block, label))
        if label == 1 and random.random() < 0.2:
            holder = next(k for k in range(len(block.path), 0, -1) if block.path[k - 1] in _ARTICLE)
            path = (*block.path[:holder], *_SHAPES[random.integers(len(_SHAPES))])
            words, size, linked = block.text.split(), random.integers(1, 16), float(random.random() < 0.02)
            for at in random.integers(len(words), size=random.integers(1, 13)):
                mixed.append((Block(path, " ".join(words[at : at + size]), linked), 1))
    for _ in range(random.integers(4)):
        at, name = (0, len(mixed), random.integers(len(mixed) + 1))[random.integers(3)], str(random.choice(sorted(_OTHER)))
        around = mixed[min(at, len(mixed) - 1)][0].path[: random.integers(1, 4)]
        path = (*around, *(("div",), ("section",), ())[random.integers(3)], name, *(("p",), ("li",), ("div",), ())[random.integers(4)])
        from_all = _OTHER not in hidden and random.random() < 0.6
        group = [mixed[k][0] if from_all else others[k]
                 for k in random.integers(len(mixed if from_all else others), size=random.integers(1, 4))]
        mixed[at:at] = [(Block(path, text, linked), 0) for _, text, linked in group]
    new = {name: "div" for names in hidden for name in names}
    new = {name: str(random.choice(sorted(_ARTICLE))) for name in _ARTICLE} | new
    return [(Block(tuple(new.get(name, name) for name in path), text, linked), label) for (path, text, linked), label in mixed]


def train_labeller(pages: DataFrame) -> BlockLabeller | None:
    """Fit the network on up to ``SAMPLE_RUNS`` runs of blocks; None if no block has a landmark."""
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    drawn = F.pmod(F.xxhash64(F.lit(51), "page_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["html"]:
                blocks = page_blocks(page)
                runs = [blocks[at : at + RUN] for at in range(0, len(blocks), RUN)]
                runs = [run for run in runs if any(landmark(block.path) >= 0 for block in run)]
                if runs:
                    yield pd.DataFrame({"paths": [[" ".join(block.path) for block in run] for run in runs],
                                        "texts": [[block.text for block in run] for run in runs],
                                        "links": [[block.linked for block in run] for run in runs]})

    runs = pages.where(drawn).select("html").mapInPandas(cut, "paths array<string>, texts array<string>, links array<double>")
    rows = runs.orderBy(F.xxhash64("paths", "texts"), "paths", "texts").limit(SAMPLE_RUNS).collect()
    if not rows:
        return None
    labeller = BlockLabeller()
    labeller.train([[Block(tuple(path.split()), text, linked) for path, text, linked in zip(*row, strict=True)] for row in rows])
    return labeller


def _groups(sizes: list[int], most: int, most_together: int) -> Iterator[list[int]]:
    """Places of ``sizes`` in groups of up to ``most``, whose total is up to ``most_together`` unless one alone is more."""
    group, total = [], 0
    for place, size in enumerate(sizes):
        if group and (len(group) == most or total + size > most_together):
            yield group
            group, total = [], 0
        group.append(place)
        total += size
    if group:
        yield group


def article_texts(pages: list[list[Block]], labeller: BlockLabeller | None, features: BlockFeatures) -> list[str]:
    """The blocks of each page that belong to its article, two line feeds apart."""
    kept = [[True] * len(page) for page in pages]
    # Longest first, so that pages labelled together are padded little.
    some = sorted((k for k, page in enumerate(pages) if page), key=lambda k: -len(pages[k]))
    while labeller and some:
        together = max(1, TOGETHER_BLOCKS // len(pages[some[0]]))
        now, some = some[:together], some[together:]
        found = labeller.probabilities([[features.of(block) for block in pages[k]] for k in now])
        for k, own in zip(now, found, strict=True):
            kept[k] = own > 0.5
    return ["\n\n".join(block.text for block, keep in zip(page, keeps, strict=True) if keep)
            for page, keeps in zip(pages, kept, strict=True)]


def extract_text(pages: DataFrame, labeller: BlockLabeller | None) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    ``pages`` needs page_id, url and html; a null page counts as empty and gives an empty text.  Blocks
    stand in page order, two line feeds apart.  Without a labeller every block is kept.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = BlockFeatures(labeller.known if labeller else set())
        for batch in batches:
            for group in _groups([len(page or "") for page in batch["html"]], TOGETHER_PAGES, TOGETHER_CHARS):
                rows = batch.iloc[group]
                texts = article_texts([page_blocks(page) for page in rows["html"]], labeller, features)
                yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
