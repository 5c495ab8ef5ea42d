"""Words of a text as bytes, and stable 64-bit hashes of them, for the operators that read text in tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words that a table of a Python worker holds at most; bounds the memory of a task.
CACHED_WORDS = 400_000


class WordTable(dict):
    """word -> value, computed on first use. Holds ``limit`` words at most.

    Once half as many are new, those not used since the last such moment are forgotten, so common
    words stay.
    """

    def __init__(self, compute, limit: int = CACHED_WORDS):
        super().__init__()
        self._compute, self._half, self._older = compute, limit // 2, {}

    def __missing__(self, word: bytes):
        value = self._older.get(word)
        if value is None:
            value = self._compute(word)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[word] = value
        return value


_HASHES = WordTable(xxhash.xxh3_64_intdigest)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and every other letter as it is."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    A text with fewer words counts as one shingle of all its words; one without words has none.
    """
    words = word_hashes(lower_words(text))
    if not len(words):
        return words
    run = min(width, len(words))
    mixed = np.full(len(words) - run + 1, run, dtype=np.uint64)
    for i in range(run):
        mixed = (mixed ^ words[i:len(words) - run + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
