"""Miners for special cases against counts of all sets, and lookups with wide transactions split."""

from __future__ import annotations

import random

import pytest

from basketry.operators.bitmaps import bitmap_supports, item_bitmaps, pair_supports
from basketry.operators.coverage import widest_reach
from basketry.operators.depth_first import depth_first_itemsets
from basketry.operators.pair_buckets import frequent_pairs
from brute import all_supports, frequent, tids_of
from conftest import pairs_df


def lines(seed, tids=60, items="abcdefgh", wide=True):
    """Made-up baskets: one item nearly everywhere, repeated lines, nulls, an empty code and one basket with all items."""
    rng = random.Random(seed)
    rows = [(f"t{t}", i) for t in range(tids) for i in items if rng.random() < (0.9 if i == "c" else 0.35)]
    rows += rows[:15] + [(None, "a"), ("t1", None), ("t2", ""), ("t3", "")]
    return rows + ([("wide", i) for i in items] if wide else [])


def supports_of(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


@pytest.mark.parametrize("buckets", [1, 7, 1 << 18])
def test_bucketed_pairs(spark, buckets):
    rows = lines(1)
    assert supports_of(frequent_pairs(pairs_df(spark, rows), 9, buckets, split_items=3)) == frequent(rows, 9, 2, 2)


def test_bitmap_supports(spark):
    rows = lines(2)
    asked = [["c", "a"], ["a", "b", "c"], [""], ["", "h"], ["x"], ["c", "x"], ["a", "a"], []]
    got = supports_of(bitmap_supports(item_bitmaps(pairs_df(spark, rows)), spark.createDataFrame([(s,) for s in asked], "items array<string>")))
    assert got == {tuple(sorted(set(s))): len(tids_of(rows, s)) for s in asked if s}


def test_bitmaps_have_one_size(spark):
    rows = [(f"{t:06}", "a") for t in range(70_000)] + [("000001", "b"), ("069999", "b")]
    index = item_bitmaps(pairs_df(spark, rows))
    assert {len(r.bitmap) for r in index.collect()} == {4096}
    assert index.count() == 5
    assert supports_of(bitmap_supports(index, spark.createDataFrame([(["a", "b"],)], "items array<string>"))) == {("a", "b"): 2}


def test_bitmaps_are_not_copied_to_each_pair(spark):
    rows = lines(2)
    index = item_bitmaps(pairs_df(spark, rows))
    assert supports_of(pair_supports(index)) == {s: n for s, n in all_supports(rows, 2).items() if len(s) == 2}
    # Nearly every item on every one of many transactions: whole bitmaps are compared.
    dense = [(f"{t:04}", i) for t in range(3000) for i in "abcd" if (t + ord(i)) % 7]
    assert supports_of(pair_supports(item_bitmaps(pairs_df(spark, dense)))) == {s: n for s, n in all_supports(dense, 2).items() if len(s) == 2}


@pytest.mark.parametrize(("block", "max_size"), [(1000, None), (12, None), (7, 3), (1, 2)])
def test_depth_first_is_exact(spark, block, max_size):
    rows = lines(6)
    got = supports_of(depth_first_itemsets(pairs_df(spark, rows), 9, max_size, block))
    assert got == frequent(rows, 9, 1, max_size)


def test_depth_first_without_frequent_items(spark):
    assert depth_first_itemsets(pairs_df(spark, lines(6)), 1000).count() == 0
    assert depth_first_itemsets(pairs_df(spark, []), 1).count() == 0


def test_widest_reach_ends_when_all_are_reached(spark):
    rows = [("1", "b"), ("2", "b"), ("3", "a"), ("4", "a"), ("4", "c"), ("5", "c"), ("5", "c"), (None, "c")]
    got = [tuple(r) for r in widest_reach(pairs_df(spark, rows), 9).collect()]
    assert got == [(1, "a", 2, 0.4), (2, "b", 2, 0.8), (3, "c", 1, 1.0)]
    assert widest_reach(pairs_df(spark, rows[:0]), 2).count() == 0
