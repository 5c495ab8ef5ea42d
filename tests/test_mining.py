"""Level-wise mining, rankings and condensed sets against brute force on small baskets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.operators import mining
from brute import all_supports, frequent, tids_of
from conftest import pairs_df

# Small baskets with repeated lines, a null item, an empty-string item, lower/upper case codes
# and a credit-note style id, so ordering and de-duplication rules are exercised.
ODD_ROWS = [
    ("10", "A"), ("10", "B"), ("10", "C"), ("10", "A"), ("11", "A"), ("11", "B"), ("11", "C"), ("11", "D"),
    ("12", "A"), ("12", "B"), ("13", "A"), ("13", "E"), ("14", "A"), ("14", "E"), ("15", "B"), ("15", "E"),
    ("17", "AA"), ("17", "AA"), ("9", "A"), ("9", "B"), ("9", "C"), ("9", "D"), ("C16", "B"), ("C16", "E"),
    ("18", None), ("18", ""), ("18", "a"), ("18", "A"), (None, "A"), ("19", ""), ("19", "a"),
]


def random_rows(seed: int, n_tids: int = 60, n_items: int = 12, max_len: int = 7):
    rng = random.Random(seed)
    rows = []
    for t in range(n_tids):
        for _ in range(rng.randint(1, max_len)):
            # Skewed item choice: low letters are much more common.
            rows.append((f"T{t:03d}", chr(ord("A") + min(int(rng.expovariate(0.35)), n_items - 1))))
    return rows


def collect_sets(df, segment=None):
    key = (lambda r: (r[segment], tuple(r["items"]))) if segment else (lambda r: tuple(r["items"]))
    return {key(r): r["support"] for r in df.collect()}


@pytest.mark.parametrize("min_support", [1, 2, 3])
def test_frequent_itemsets_odd_rows(spark, min_support):
    got = collect_sets(mining.frequent_itemsets(pairs_df(spark, ODD_ROWS), min_support))
    assert got == frequent(ODD_ROWS, min_support)


@pytest.mark.parametrize("seed,min_support", [(1, 5), (2, 8), (3, 3)])
def test_frequent_itemsets_random(spark, seed, min_support):
    rows = random_rows(seed)
    got = collect_sets(mining.frequent_itemsets(pairs_df(spark, rows), min_support))
    assert got == frequent(rows, min_support)


def test_size_window_and_k(spark):
    rows = random_rows(4)
    pairs = pairs_df(spark, rows)
    got = collect_sets(mining.frequent_itemsets(pairs, 4, min_size=2, max_size=3))
    assert got == frequent(rows, 4, min_size=2, max_size=3)
    got3 = collect_sets(mining.frequent_k_itemsets(pairs, 4, 3))
    assert got3 == {s: c for s, c in frequent(rows, 4).items() if len(s) == 3}


def test_no_frequent_sets_keeps_schema(spark):
    df = mining.frequent_itemsets(pairs_df(spark, ODD_ROWS), 1000)
    assert df.count() == 0
    assert df.schema.simpleString() == "struct<items:array<string>,support:bigint>"


def test_integer_items_sort_numerically(spark):
    rows = [("1", 10), ("1", 9), ("1", 100), ("2", 9), ("2", 100), ("2", 10)]
    pairs = spark.createDataFrame(rows, "tid string, item int")
    got = collect_sets(mining.frequent_k_itemsets(pairs, 2, 3))
    assert got == {(9, 10, 100): 2}


def test_segments_are_mined_apart(spark):
    rows = random_rows(5, n_tids=40)
    seg_rows = [("north" if int(t[1:]) % 2 else "south", t, i) for t, i in rows]
    df = spark.createDataFrame(seg_rows, "region string, tid string, item string")
    got = collect_sets(mining.frequent_itemsets(df, 4, max_size=3, segments=["region"]), "region")
    want = {}
    for region in ("north", "south"):
        part = [(t, i) for r, t, i in seg_rows if r == region]
        want.update({(region, s): c for s, c in frequent(part, 4, max_size=3).items()})
    assert got == want


def test_occurrence_rows_and_tidsets(spark):
    rows = random_rows(6)
    supports, occ = mining.frequent_k_occurrences(pairs_df(spark, rows), 5, 2)
    with_tids = mining.with_tidsets(supports, occ).collect()
    want = {s: c for s, c in frequent(rows, 5).items() if len(s) == 2}
    assert {tuple(r["items"]): r["support"] for r in with_tids} == want
    for r in with_tids:
        assert r["tids"] == tids_of(rows, r["items"])


@pytest.mark.parametrize("k", [1, 5, 30])
def test_top_k_pairs(spark, k):
    rows = random_rows(7)
    got = mining.top_k_pairs(pairs_df(spark, rows), k).orderBy("rank").collect()
    pairs = sorted(((-c, s) for s, c in all_supports(rows, 2).items() if len(s) == 2))[:k]
    assert [(r["rank"], tuple(r["items"]), r["support"]) for r in got] == \
        [(i + 1, s, -c) for i, (c, s) in enumerate(pairs)]


def brute_closed_maximal(rows, min_support):
    fs = frequent(rows, min_support)
    closed = {s: c for s, c in fs.items()
              if not any(set(s) < set(t) and ct == c for t, ct in fs.items())}
    maximal = {s: c for s, c in fs.items() if not any(set(s) < set(t) for t in fs)}
    return closed, maximal


def test_hot_transaction_is_exact(spark):
    # One transaction holds a third of all rows; it must be counted in full.
    rows = random_rows(10, n_tids=80)
    hot = [("HOT", chr(ord("A") + i % 12)) for i in range(len(rows) // 2)]
    rows = rows + hot
    got = collect_sets(mining.frequent_itemsets(pairs_df(spark, rows), 6, max_size=3))
    assert got == frequent(rows, 6, max_size=3)
    assert any(len(s) == 3 for s in got)


@pytest.mark.parametrize("split_items", [1, 3])
def test_wide_transactions_split_over_join_tasks(spark, split_items):
    # With a tiny split size every transaction is cut into parts; the counts must not change.
    rows = random_rows(15, n_tids=60) + [("HOT", chr(ord("A") + i)) for i in range(12)]
    miner = mining.LevelwiseMiner(pairs_df(spark, rows), 5, split_items=split_items)
    got = {}
    for lvl in miner.levels(4):
        got.update(collect_sets(lvl.supports))
    miner.release()
    assert got == frequent(rows, 5, max_size=4)
