"""Rules, closed and maximal sets and co-purchase components over whole tables, against an exact
tidset-intersection miner written in plain Python."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketry.plans import invoices

MIN_SUPPORT = 60


def tidsets(tables_dir):
    path = os.path.join(tables_dir, "invoice_lines.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT invoice_no, stock_code FROM read_parquet('{path}') "
                      "WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL").fetchall()
    out = {}
    for tid, item in rows:
        out.setdefault(item, set()).add(tid)
    return out, len({t for t, _ in rows})


def mine(item_tids, min_support):
    """{items tuple (binary order): support} of every frequent set, by extending sets with later items."""
    items = sorted((i for i, t in item_tids.items() if len(t) >= min_support), key=lambda s: s.encode())
    found = {}
    level = [((i,), item_tids[i]) for i in items]
    while level:
        nxt = []
        for items_, tids in level:
            found[items_] = len(tids)
            last = items_[-1].encode()
            for j in items:
                if j.encode() > last:
                    common = tids & item_tids[j]
                    if len(common) >= min_support:
                        nxt.append((items_ + (j,), common))
        level = nxt
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mined(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    item_tids, n = tidsets(tables_dir)
    return tables_dir, item_tids, n, mine(item_tids, MIN_SUPPORT)


def test_closed_and_maximal(spark, mined):
    tables_dir, _, _, sets = mined
    closed = {s: c for s, c in sets.items()
              if not any(len(t) == len(s) + 1 and set(s) < set(t) and ct == c for t, ct in sets.items())}
    maximal = {s: c for s, c in sets.items() if not any(len(t) == len(s) + 1 and set(s) < set(t) for t in sets)}
    got_closed = {tuple(r["items"]): r.support for r in invoices.closed_itemsets(spark, tables_dir, MIN_SUPPORT).collect()}
    got_max = {tuple(r["items"]): r.support for r in invoices.maximal_itemsets(spark, tables_dir, MIN_SUPPORT).collect()}
    assert got_closed == closed and got_max == maximal
    assert any(len(s) >= 2 for s in sets)


def test_association_rules(spark, mined):
    tables_dir, _, n, sets = mined
    want = {}
    for z, c in sets.items():
        for y in z if len(z) >= 2 else ():
            x = tuple(i for i in z if i != y)
            conf = c / sets[x]
            if conf >= 0.3:
                want[(x, y)] = (c, round(conf, 9), round(conf * n / sets[(y,)], 9))
    got = invoices.association_rules(spark, tables_dir, MIN_SUPPORT, 0.3).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 9)) for r in got} == want


def test_cooccurrence_components(spark, mined):
    tables_dir, item_tids, n, sets = mined
    nodes = sorted((s[0] for s in sets if len(s) == 1), key=lambda s: s.encode())
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for s, c in sets.items():
        if len(s) == 2 and c * n / (len(item_tids[s[0]]) * len(item_tids[s[1]])) > 1.0:
            a, b = find(s[0]), find(s[1])
            if a != b:
                lo, hi = sorted((a, b), key=lambda v: v.encode())
                parent[hi] = lo
    want = {x: find(x) for x in nodes}
    got = {r.item: r.component for r in invoices.item_cooccurrence_components(spark, tables_dir, MIN_SUPPORT).collect()}
    assert got == want
