"""Sets that customers buy again, and supports by quarter, against plain counts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from basketry.plans import invoices

SCHEMA = "invoice_no string, stock_code string, invoice_date timestamp, customer_id long"


def lines():
    """Made-up invoice lines: repeated rows, nulls, an invoice shared by two customers or two quarters."""
    def at(month):
        return dt.datetime(2025, month, 3, 12, tzinfo=dt.timezone.utc)
    rows = []
    for customer in range(6):
        for visit, month in enumerate((1, 2, 8)):
            for item in ("a", "b", "c", "")[:4 - (customer + visit) % 3]:
                rows.append((f"i{customer}{visit}", item, at(month), customer))
    rows += rows[:5]
    rows += [("split", "a", at(3), 1), ("split", "b", at(3), 2), ("split", "c", at(4), 1), ("split", None, at(4), 1),
             (None, "a", at(12), 1), ("late", "z", at(12), None)]
    return rows


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = f"{scratch}/repeats"
    spark.createDataFrame(lines(), SCHEMA).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def test_sets_bought_again(spark, tables):
    baskets = {}
    for tid, item, _, customer in lines():
        if None not in (tid, item, customer):
            baskets.setdefault((customer, tid), set()).add(item)
    items = sorted(set().union(*baskets.values()))
    want = {}
    for size in range(2, len(items) + 1):
        for s in combinations(items, size):
            holders = [c for (c, _), b in baskets.items() if b >= set(s)]
            n = sum(holders.count(c) >= 2 for c in set(holders))
            if n >= 2:
                want[s] = n
    got = invoices.customer_repeat_sets(spark, tables, 2).collect()
    assert {tuple(r["items"]): r.customers for r in got} == want
    assert max(map(len, want)) >= 3


def test_support_by_quarter(spark, tables):
    whole, parts = {}, {}
    for tid, item, at, _ in lines():
        if None not in (tid, item):
            whole.setdefault(tid, set()).add(item)
            parts.setdefault((dt.date(2025, (at.month - 1) // 3 * 3 + 1, 1), tid), set()).add(item)
    want = set()
    for s in combinations(sorted(set().union(*whole.values())), 3):
        if sum(b >= set(s) for b in whole.values()) >= 7:
            before = None
            for month in (1, 4, 7, 10):
                quarter = dt.date(2025, month, 1)
                n = sum(q == quarter and b >= set(s) for (q, _), b in parts.items())
                want.add((s, quarter, n, None if before is None else n - before))
                before = n
    got = invoices.itemset_support_trend(spark, tables, 7).collect()
    assert {(tuple(r["items"]), r.quarter_start, r.support, r.change) for r in got} == want != set()
