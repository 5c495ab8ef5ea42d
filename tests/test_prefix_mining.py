"""Mining item by item against counts of all sets, with items dealt out to further tasks."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from basketry.operators import prefix_mining
from basketry.operators.mining import frequent_k_occurrences, frequent_k_tidsets
from basketry.operators.prefix_mining import mine
from brute import baskets_of, frequent, tids_of
from conftest import pairs_df
from test_other_miners import lines, supports_of


@pytest.mark.parametrize(("entries", "max_size"), [(1, None), (40, None), (40, 3), (10_000, 2)])
def test_items_dealt_out_to_further_tasks(spark, entries, max_size):
    rows = lines(7)
    assert supports_of(mine(pairs_df(spark, rows), 9, 1, max_size, entries=entries)) == frequent(rows, 9, 1, max_size)


@pytest.mark.parametrize("entries", [40, 10_000])
def test_transactions_of_sets(spark, entries):
    rows, got = lines(8), defaultdict(list)
    for r in mine(pairs_df(spark, rows), 9, 2, 3, with_tids=True, entries=entries).collect():
        got[tuple(r["items"])] += r["tids"]
    assert {s: sorted(tids) for s, tids in got.items()} == {s: tids_of(rows, s) for s in frequent(rows, 9, 2, 3)}


def test_sets_with_items_kept_apart(spark):
    rows, apart = lines(9), [["a", "c"], ["b", "h"]]
    got = supports_of(mine(pairs_df(spark, rows), 9, apart=spark.createDataFrame([(p,) for p in apart], "items array<string>")))
    assert got == {s: n for s, n in frequent(rows, 9).items() if not any(set(p) <= set(s) for p in apart)}


def test_transactions_of_single_items(spark):
    rows = lines(10)
    supports, held = frequent_k_occurrences(pairs_df(spark, rows), 9, 1)
    assert supports_of(supports) == frequent(rows, 9, 1, 1)
    assert sorted((r["items"][0], r.tid) for r in held.collect()) == sorted((i, t) for (i,) in frequent(rows, 9, 1, 1) for t in tids_of(rows, [i]))


@pytest.mark.parametrize("at_once", [1, 100, 1 << 20])
def test_pairs_counted_for_many_items_at_once(monkeypatch, at_once):
    monkeypatch.setattr(prefix_mining, "PAIRS", at_once)
    rows = lines(11)
    tids, baskets = zip(*baskets_of(rows).items())
    names, items = np.unique(np.concatenate([sorted(b) for b in baskets]), return_inverse=True)
    blocks = list(prefix_mining._grow(items, np.array([len(b) for b in baskets]), np.arange(len(baskets)), 9, 1, 3, True))
    got = {}
    for sets, supports, held in blocks:
        for found, where in zip(names[sets].tolist(), np.split(held, np.cumsum(supports)[:-1])):
            got[tuple(sorted(found))] = sorted(tids[i] for i in where)
    assert got == {s: tids_of(rows, s) for s in frequent(rows, 9, 1, 3)}
    assert sum(sets.shape[1] == 2 for sets, _, _ in blocks) == 1 or at_once < 1 << 20


@pytest.mark.parametrize("at_once", [3, 65_536])
def test_sets_with_all_their_transactions_in_one_row(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefix_mining, "TIDS", at_once)
    rows = lines(12)
    got = [(tuple(r["items"]), r["support"], r["tids"]) for r in frequent_k_tidsets(pairs_df(spark, rows), 9, 3).collect()]
    assert sorted(got) == sorted((s, n, tids_of(rows, s)) for s, n in frequent(rows, 9, 3, 3).items())
