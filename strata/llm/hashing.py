"""Hashes of words and of runs of words, on arrays."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word that is looked up, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts one after another, and the number of words of each."""
        sizes = np.fromiter(map(len, texts), np.int64)
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(sizes.sum())), sizes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position that has so many left."""
    out = np.full(max(0, len(words) - n + 1), np.uint64(n))
    for i in range(n):
        out = (out ^ words[i : i + len(out)]) * _MIX + (out >> np.uint64(32))
    return mixed(out)
