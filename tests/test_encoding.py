"""Dictionaries, occurrence ids, dense numbering, tidsets and set lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators import encoding, tidsets
from brute import tids_of
from conftest import pairs_df
from test_mining import ODD_ROWS, random_rows


def test_item_dictionary_binary_order(spark):
    rows = ODD_ROWS + [("20", "é"), ("20", "Z"), ("21", "10"), ("21", "9")]
    got = [(r.item_id, r.item) for r in encoding.item_dictionary(pairs_df(spark, rows)).orderBy("item_id").collect()]
    items = sorted({i for _, i in rows if i is not None and _ is not None}, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(items, start=1))


def test_dense_numbering_with_weights(spark):
    df = spark.createDataFrame([(k, w) for k, w in zip("dbeacf", [3, 1, 2, 5, 1, 4])], "k string, w int")
    got = {r.k: r.first for r in encoding.dense_numbering(df, ["k"], "first", weight_col="w", partitions=3).collect()}
    assert got == {"a": 1, "b": 6, "c": 7, "d": 8, "e": 11, "f": 13}


def test_occurrence_ids_follow_tid_then_item(spark):
    # Basket lines reach the numbering with null ids and items already left out.
    lines = sorted(((t, i) for t, i in ODD_ROWS if t is not None and i is not None),
                   key=lambda p: (p[0].encode(), p[1].encode()))
    pairs = pairs_df(spark, lines)
    got_dict = [(r.occurrence_id, r.item) for r in encoding.occurrence_dictionary(pairs).orderBy("occurrence_id").collect()]
    assert got_dict == [(n, i) for n, (_, i) in enumerate(lines, start=1)]
    got_baskets = {r.tid: list(r.ids) for r in encoding.occurrence_baskets(pairs).collect()}
    want = {}
    for n, (t, _) in enumerate(lines, start=1):
        want.setdefault(t, []).append(n)
    assert got_baskets == want


def test_item_tidsets_and_frequent_items(spark):
    rows = random_rows(11)
    pairs = pairs_df(spark, rows)
    got = {r.item: list(r.tids) for r in tidsets.item_tidsets(pairs).collect()}
    assert got == {i: tids_of(rows, [i]) for i in {i for _, i in rows}}
    dictionary = encoding.item_dictionary(pairs)
    ids = {r.item: r.item_id for r in dictionary.collect()}
    fi = {r.item_id: (r.support, list(r.tids)) for r in tidsets.frequent_items(pairs, dictionary, 10).collect()}
    want = {ids[i]: (len(t), t) for i, t in got.items() if len(t) >= 10}
    assert fi == want


def test_pair_candidate_grid(spark):
    rows = random_rows(12, n_tids=30)
    pairs = pairs_df(spark, rows)
    dictionary = encoding.item_dictionary(pairs)
    ids = {r.item_id: r.item for r in dictionary.collect()}
    grid = tidsets.pair_candidates(pairs, dictionary, 5).collect()
    frequent = {i for i, t in ((i, tids_of(rows, [ids[i]])) for i in ids) if len(t) >= 5}
    assert {(r.left_id, r.right_id) for r in grid} == {(a, b) for a in frequent for b in frequent}
    for r in grid:
        assert list(r.items) == sorted({r.left_id, r.right_id})
        assert list(r.tids) == tids_of(rows, [ids[r.left_id], ids[r.right_id]])


def test_grid_of_pairs_grows_from_the_list_of_items(spark):
    pairs = pairs_df(spark, [(f"t{i}", f"i{i:02}") for i in range(30)])
    grid = tidsets.pair_candidates(pairs, encoding.item_dictionary(pairs), 1)
    # Rows made by exploding a small table look few to the optimizer, which would send all of them to every task.
    assert "Generate explode" not in grid._jdf.queryExecution().executedPlan().toString()
    assert grid.groupBy(F.size("tids").alias("n")).count().orderBy("n").collect() == [(0, 30 * 29), (1, 30)]
