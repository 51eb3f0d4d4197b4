"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, remembered for the most recent ``limit`` distinct words."""

    def __init__(self, limit: int = 300_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    words has its whole sequence as its one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(one))
    out = np.full(len(one) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ one[i:len(one) - size + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)
