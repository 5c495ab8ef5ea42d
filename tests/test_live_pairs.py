"""Pair supports kept from the state of each invoice, against counts over the current lines."""

from __future__ import annotations

import tempfile
from basketry.streaming.live_pairs import changed_products, live_pair_support


def supports(df):
    return {tuple(r["items"]): r.support for r in df.collect()}


def test_every_changed_pair_counts_once():
    steps = changed_products({"a", "b", "c"}, {"c", "d", "e"})
    changes = sorted((tuple(sorted((item, other))), change) for item, change, others in steps for other in others)
    assert changes == [(("a", "b"), -1), (("a", "c"), -1), (("b", "c"), -1), (("c", "d"), 1), (("c", "e"), 1), (("d", "e"), 1)]
