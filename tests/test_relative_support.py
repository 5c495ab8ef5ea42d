"""Frequent sets at a relative threshold, and the triple job, at thresholds that have results."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

from basketry.plans import invoices


def test_sets_at_a_share_of_all_invoices(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    pairs = {(r.item, r.tid) for r in invoices.item_invoices(spark, tables).collect()}
    total = len({tid for _, tid in pairs})
    least = next(n for n in range(1, total) if n >= 0.02 * total)
    got = {tuple(r["items"]): (r.support, r.share) for r in invoices.relative_support_itemsets(spark, tables, 0.02).collect()}
    holders, baskets = defaultdict(set), defaultdict(set)
    for item, tid in pairs:
        holders[item].add(tid)
        baskets[tid].add(item)
    assert all(n == len(set.intersection(*(holders[i] for i in items))) and share == n / total for items, (n, share) in got.items())
    twos = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert {s for s in got if len(s) == 2} == {pair for pair, n in twos.items() if n >= least} != set()
    assert {s[0] for s in got if len(s) == 1} == {i for i, tids in holders.items() if len(tids) >= least}


def test_triple_job_reports_its_count(spark, data_root, scratch):
    out = os.path.join(scratch, "line-triples")
    rows = invoices.line_triple_mining(spark, os.path.join(data_root, "sf0.001"), 5, out).count()
    assert rows > 0 and spark.read.parquet(f"{out}/report").first()["triples"] == rows
