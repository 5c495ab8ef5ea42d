"""Features of a whole text for the classifiers of this package: hashed words and statistics of its form."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from basketry.llm.words import WordTable

#: Buckets of the hashed words.
BUCKETS = 1 << 16

_BARE = re.compile(rb"[^A-Za-z0-9\x80-\xff]+")
# A word's bucket, and in the lowest bit whether it has no letter or digit.
_WORDS = WordTable(lambda word: xxhash.xxh32_intdigest(word.strip(b".,;:!?\"'()")) % BUCKETS * 2 + bool(_BARE.fullmatch(word)))
_BYTES = np.zeros(256, dtype=np.int8)  # 1: lower case and beyond ASCII, 2: upper case, 3: digit, 4: symbol, 0: the rest
_BYTES[[*range(97, 123), *range(128, 256)]] = 1
_BYTES[65:91] = 2
_BYTES[48:58] = 3
_BYTES[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()"]] = 4

STATISTICS = ("words", "word length", "upper case", "digits", "symbols", "distinct words", "repeated neighbours",
              "distinct pairs", "commonest word", "words without letters", "distinct lines", "words a line")


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's distinct words, and its ``STATISTICS``; a null text counts as empty."""
    text = text or b""
    words = text.lower().split()
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(STATISTICS))
    known = np.fromiter(map(_WORDS.__getitem__, words), np.int64, n)
    ids, bare = known >> 1, (known & 1).sum() / n
    buckets, counts = np.unique(ids, return_counts=True)
    kinds = np.bincount(_BYTES[np.frombuffer(text, np.uint8)], minlength=5) / len(text)
    pairs = len(np.unique(ids[1:] * BUCKETS + ids[:-1])) / (n - 1) if n > 1 else 1.0
    lines = text.split(b"\n")
    return buckets, np.array([
        np.log1p(n), np.log(len(text) / n), kinds[2], kinds[3], kinds[4], len(buckets) / n, (ids[1:] == ids[:-1]).sum() / n,
        pairs, counts.max() / n, bare, len(set(lines)) / len(lines), np.log1p(n / len(lines))])
