"""Golden baskets with hand-computed answers, through the operators and the CSV mining job."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.operators import encoding, mining, tidsets
from basketry.plans import exports
from basketry.plans.invoices import _with_ids
from conftest import pairs_df
from test_exports import HEADER, make_folder

# Made-up baskets: a repeated line, a frequent 4-itemset, three frequent pairs whose triple never
# occurs, a two-line item of support 1, tids that sort as strings and a non-numeric tid.
GOLDEN = [("10", "A"), ("10", "B"), ("10", "C"), ("10", "A"), ("11", "A"), ("11", "B"), ("11", "C"), ("11", "D"),
          ("12", "A"), ("12", "B"), ("13", "A"), ("13", "E"), ("14", "A"), ("14", "E"), ("15", "B"), ("15", "E"),
          ("17", "AA"), ("17", "AA"), ("9", "A"), ("9", "B"), ("9", "C"), ("9", "D"), ("C16", "B"), ("C16", "E")]

RESULT_TEXT = ["([1, 3, 4],3,[10, 11, 9])", "([1, 3, 5],2,[11, 9])", "([1, 4, 5],2,[11, 9])", "([3, 4, 5],2,[11, 9])"]


@pytest.fixture(scope="module")
def golden(spark):
    return pairs_df(spark, GOLDEN)


def test_dictionary_baskets_and_occurrences(golden):
    assert [tuple(r) for r in encoding.item_dictionary(golden).orderBy("item_id").collect()] == \
        [(1, "A"), (2, "AA"), (3, "B"), (4, "C"), (5, "D"), (6, "E")]
    baskets = {r.tid: list(r.ids) for r in encoding.occurrence_baskets(golden).collect()}
    assert baskets == {"10": [1, 2, 3, 4], "11": [5, 6, 7, 8], "12": [9, 10], "13": [11, 12], "14": [13, 14],
                       "15": [15, 16], "17": [17, 18], "9": [19, 20, 21, 22], "C16": [23, 24]}


def test_levels(golden):
    d = encoding.item_dictionary(golden)
    items = {r.item_id: r.support for r in tidsets.frequent_items(golden, d, 2).collect()}
    assert items == {1: 6, 3: 6, 4: 3, 5: 2, 6: 4}
    grid = tidsets.pair_candidates(golden, d, 2)
    assert grid.count() == 25 and grid.where(F.size("items") == 2).count() == 20
    assert grid.where(F.size("items") == 2).select("items").distinct().count() == 10
    pairs = {"".join(r["items"]): r.support for r in mining.frequent_k_itemsets(golden, 2, 2).collect()}
    assert pairs == {"AB": 4, "AC": 3, "AD": 2, "AE": 2, "BC": 3, "BD": 2, "BE": 2, "CD": 2}
    every = {"".join(r["items"]): r.support for r in mining.frequent_itemsets(golden, 2).collect()}
    assert len(every) == 18 and max(every, key=len) == "ABCD" and every["ABCD"] == 2


def test_triple_candidates(spark, golden):
    from basketry.plans.invoices import _triple_candidates

    cands = {"".join(r["items"]): list(r.tids) for r in _triple_candidates(golden, 2).collect()}
    assert len(cands) == 9
    assert {s for s, t in cands.items() if not t} == {"ABE", "ACE", "ADE", "BCE", "BDE"}
    ids = _with_ids(_triple_candidates(golden, 2), encoding.item_dictionary(golden), ["items", "tids"])
    assert ids.count() == 9


@pytest.mark.parametrize("min_support,lines", [(2, RESULT_TEXT), (3, RESULT_TEXT[:1]), (4, [])])
def test_csv_mining_job(spark, scratch, min_support, lines):
    body = "".join(f"{t},{i},X,1,01/01/2025 10:00,1.0,1,UK\n" for t, i in GOLDEN)
    root = make_folder({"shop/golden.csv": HEADER + "\n" + body})
    out = tempfile.mkdtemp(prefix="run-golden-", dir=scratch)
    result = exports.run_triple_mining(spark, root, f"{out}/result", f"{out}/mapping", min_support)
    assert [r.value for r in spark.read.text(f"{out}/result").collect()] == lines
    assert result.count == len(lines)
    assert [r.value for r in result.dictionary.collect()] == ["1 -> A", "2 -> AA", "3 -> B", "4 -> C", "5 -> D", "6 -> E"]


def test_csv_edge_cases(spark):
    # Made-up lines: a quoted comma, an empty item, spaces, quotes, leading zeros with CRLF.
    body = ('1,A,"x, y",1\n2,,z\n3, A ,z\n4,"A",z\n5,"A,B",z\n007,a,z\r\n')
    root = make_folder({"edge.csv": HEADER + "\n" + body})
    got = [tuple(r) for r in exports.csv_transactions_scan(spark, root).collect()]
    assert sorted(got) == sorted([("1", "A"), ("2", ""), ("3", " A "), ("4", '"A"'), ("5", '"A'), ("007", "a")])
    bad = make_folder({"bad.csv": HEADER + "\n1,A,z\n8\n"})
    with pytest.raises(Exception, match="without a comma"):
        exports.csv_transactions_scan(spark, bad).collect()
