"""Words, hashed words and word shingles of a text, as the corpus operators share them.

A word is a maximal run of characters other than space and the controls 0x09 to 0x0D.  Only the
letters A to Z are lower-cased, so a text gives the same words on every machine and locale.
"""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POLY = np.uint64(0xD6E8FEB86659FD93)


def encode(text: str | None) -> bytes:
    """UTF-8 of a text; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of a text in order (bytes.lower and bytes.split treat ASCII only, as wanted)."""
    raw = encode(text)
    return (raw.lower() if lower else raw).split()


class WordHashes(dict):
    """Word to 64-bit hash, remembered for frequent words; emptied when it holds ``most`` words."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hash_words(words: list[bytes]) -> np.ndarray:
    """The same hashes without a memory, which is faster where most words are rare."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and ranges of them behave like random numbers."""
    x = (x ^ (x >> np.uint64(32))) * _POLY
    x = (x ^ (x >> np.uint64(29))) * _GOLDEN
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; a shorter text is one run by itself."""
    n = len(hashes)
    width = min(width, n)
    if not n:
        return hashes
    total = hashes[: n - width + 1].copy()
    for k in range(1, width):
        total = total * _POLY + hashes[k : n - width + 1 + k]
    return mix(total)


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    return np.unique(windows(hashes.of(split_words(text)), width))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed bigint."""
    return x.view(np.int64)
