"""Byte-level BPE encoding and decoding by prefix dynamic programming.

In a correct encoding every pair of neighbouring tokens is *compatible*: merging never joins bytes
across their border.  So each prefix of a piece of text has exactly one valid last token: the token
that ends there and is compatible with the last token of the prefix before it.  Storing that token
for every prefix gives the whole encoding by walking back from the end, lets text be appended
without encoding it anew, and confines the work after an edit to the bytes near it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

#: How the rank files' vocabularies cut a text before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 200_000
_NEVER = 1 << 60


def rank_table(rank_file: bytes) -> dict[bytes, int]:
    """Tokens with their merge ranks, from the lines of a rank file (base64 token, rank)."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """The tokens of a rank file, and which of them can stand side by side."""

    def __init__(self, rank_file: bytes):
        self.ids = rank_table(rank_file)
        self.tokens = {i: token for token, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.known_pairs: dict[int, bool] = {}
        #: The tokens that merging can make, which alone occur in encodings.
        self.made = {token: i for token, i in self.ids.items() if self.reachable(i)}

    def _made_at(self, token: int) -> int:
        """When merging creates a token; single bytes are there from the start."""
        return token if len(self.tokens[token]) > 1 else -1

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        if token not in self._halves:
            whole, found = self.tokens[token], None
            for cut in range(1, len(whole)):
                left, right = self.ids.get(whole[:cut], _NEVER), self.ids.get(whole[cut:], _NEVER)
                if (max(left, right) < _NEVER and max(self._made_at(left), self._made_at(right)) < token
                        and self.reachable(left) and self.reachable(right) and self._apart(left, right, token)):
                    found = left, right
                    break
            self._halves[token] = found
        return self._halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before ``until`` joins bytes of both tokens.

        Walks back in time through the parts that touched the border together.  Equal merges run
        from left to right, hence the one comparison that allows equality.
        """
        left_ends = right_ends = until
        while True:
            merged = self.ids.get(self.tokens[left] + self.tokens[right], _NEVER)
            if merged < left_ends and (merged < right_ends or merged == right_ends < until):
                return False
            left_made, right_made = self._made_at(left), self._made_at(right)
            if left_made < 0 and right_made < 0:
                return True
            if right_made >= left_made:
                right_ends, right = right, self.halves(right)[0]
            else:
                left_ends, left = left, self.halves(left)[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        if len(self.known_pairs) >= 2 * REMEMBERED:
            self.known_pairs.clear()
        fits = self.known_pairs[left << 32 | right] = self._apart(left, right, _NEVER)
        return fits


class Piece:
    """One piece of text with the valid last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Find the valid last token of every prefix up to ``stop`` bytes that has none yet."""
        vocabulary, data, last = self.vocabulary, self.data, self.last
        token_of, known, longest = vocabulary.made.get, vocabulary.known_pairs.get, vocabulary.longest
        for end in range(len(last), stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if not start:
                    break
                fits = known(last[start] << 32 | token)
                if fits or fits is None and vocabulary.compatible(last[start], token):
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
            last.append(token)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays valid."""
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``stop``; returns how many prefixes were redone.

        Once as many neighbouring prefixes as the longest token has bytes end as they did before,
        all later ones do too, and are kept.
        """
        before, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = before[: start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            same = same + 1 if end > start + len(data) and before[end - shift] == self.last[end] else 0
            if same >= self.vocabulary.longest:
                self.last += before[end - shift + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding: last tokens from the end back to the start."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder(dict):
    """Encodes texts; remembers the ids of frequent pieces as text, joined by commas."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        super().__init__()
        self.vocabulary, self.pieces = Vocabulary(rank_file), regex.compile(split).findall
        self.older: dict[str, str] = {}
        self.by_text = {str(i): token for i, token in self.vocabulary.tokens.items()}

    def __missing__(self, piece: str) -> str:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if piece in self.older:
            self[piece] = self.older[piece]
            return self[piece]
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.ids.get(data)
        ids = [whole] if whole is not None else Piece(self.vocabulary, data).ids()
        value = self[piece] = ",".join(map(str, ids))
        return value

    def encode(self, text: str | None) -> str:
        """Decimal ids joined by commas; a null text counts as empty."""
        return ",".join(map(self.__getitem__, self.pieces(text or "")))

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.by_text.__getitem__, ids.split(","))) if ids else b""


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, split: str) -> Encoder:
    return Encoder(rank_file, split)


def read_rank_file(path: str | None = None) -> bytes:
    """A vocabulary's rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes, split: str = SPLIT) -> DataFrame:
    """Every column of ``docs`` plus token_ids (array of int), the encoding of the whole ``text``.

    A null or empty text has no ids.  A column of ``docs`` named token_ids is replaced.
    """
    rest = docs.drop("token_ids")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(rank_file, split)
        for batch in batches:
            # ids take more room than texts, so they leave in small frames
            for start in range(0, len(batch), 250):
                part = batch.iloc[start : start + 250].copy()
                coded = map(encoder.encode, part["text"])
                part["token_ids"] = [np.fromstring(ids, np.int32, sep=",") if ids else [] for ids in coded]
                yield part

    schema = StructType([*rest.schema.fields]).add("token_ids", ArrayType(IntegerType()))
    return rest.mapInPandas(encode, schema)


def encoding_digests(docs: DataFrame, rank_file: bytes, split: str = SPLIT) -> DataFrame:
    """Encode and decode every text, and return what proves both without carrying the ids.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of
    the bytes decoded from those ids), n_bytes.  A null text counts as empty.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(rank_file, split)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                decoded = encoder.decode(ids)
                rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest(), len(decoded)))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long")
