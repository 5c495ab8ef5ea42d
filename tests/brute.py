"""Brute-force answers over small in-memory baskets, to check the Spark jobs against."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations


def baskets_of(rows):
    """{tid: set(items)} of (tid, item) rows, null rows left out."""
    out = defaultdict(set)
    for tid, item in rows:
        if tid is not None and item is not None:
            out[tid].add(item)
    return dict(out)


def all_supports(rows, max_size=None):
    """{sorted item tuple: support} of every itemset occurring in some basket."""
    counts = defaultdict(int)
    for items in baskets_of(rows).values():
        items = sorted(items)
        top = len(items) if max_size is None else min(max_size, len(items))
        for k in range(1, top + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return dict(counts)


def frequent(rows, min_support, min_size=1, max_size=None):
    return {s: c for s, c in all_supports(rows, max_size).items()
            if c >= min_support and len(s) >= min_size}


def tids_of(rows, itemset):
    wanted = set(itemset)
    return sorted(t for t, items in baskets_of(rows).items() if wanted <= items)
