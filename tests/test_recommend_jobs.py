"""Rule recommendations and the hold-out evaluation over whole tables, against plain Python."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketry.plans import recommend
from test_summary_jobs import mine

MIN_SUPPORT = 60
MIN_CONFIDENCE = 0.3
CUT = "2025-10-01 00:00:00+00"


def baskets(tables_dir, before: bool):
    path = os.path.join(tables_dir, "invoice_lines.parquet")
    op = "<" if before else ">="
    rows = duckdb.sql(f"SET TimeZone = 'UTC'; SELECT DISTINCT invoice_no, stock_code FROM read_parquet('{path}') "
                      f"WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL "
                      f"AND invoice_date {op} TIMESTAMPTZ '{CUT}'").fetchall()
    out = {}
    for tid, item in rows:
        out.setdefault(tid, set()).add(item)
    return out


def kept_rules(train):
    item_tids = {}
    for tid, items in train.items():
        for i in items:
            item_tids.setdefault(i, set()).add(tid)
    sets = {s: c for s, c in mine(item_tids, MIN_SUPPORT).items() if len(s) <= 3}
    rules = []
    for z, c in sets.items():
        for y in z if len(z) >= 2 else ():
            x = tuple(i for i in z if i != y)
            if c / sets[x] >= MIN_CONFIDENCE:
                rules.append((set(x), y, c / sets[x]))
    return rules


def score(rules, basket):
    out = {}
    for x, y, conf in rules:
        if x <= basket and y not in basket:
            out[y] = max(out.get(y, 0.0), conf)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def split(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, kept_rules(baskets(tables_dir, True)), baskets(tables_dir, False)


def test_recommendations(spark, split):
    tables_dir, rules, test = split
    want = {(t, y): round(s, 9) for t, b in test.items() for y, s in score(rules, b).items()}
    got = recommend.rule_recommendations(spark, tables_dir, CUT.replace(" ", "T") + ":00", MIN_SUPPORT, 3, MIN_CONFIDENCE)
    assert {(r.tid, r.item): round(r.score, 9) for r in got.collect()} == want
    assert rules


def test_best_recommendations_are_ranked(spark, split):
    tables_dir, rules, test = split
    want = set()
    for tid, basket in test.items():
        ranked = sorted(score(rules, basket).items(), key=lambda p: (-p[1], p[0].encode()))[:2]
        want |= {(tid, n, item, round(s, 9)) for n, (item, s) in enumerate(ranked, 1)}
    got = recommend.rule_recommendations_top_k(spark, tables_dir, CUT.replace(" ", "T") + ":00", MIN_SUPPORT, 3, MIN_CONFIDENCE, k=2)
    assert {(r.tid, r.rank, r.item, round(r.score, 9)) for r in got.collect()} == want


def test_holdout(spark, split):
    tables_dir, rules, test = split
    evaluated = hits = 0
    for basket in test.values():
        if len(basket) < 2:
            continue
        evaluated += 1
        hidden = max(basket, key=lambda s: s.encode())
        ranked = sorted(score(rules, basket - {hidden}).items(), key=lambda p: (-p[1], p[0].encode()))[:5]
        hits += any(item == hidden for item, _ in ranked)
    got = recommend.holdout_rule_evaluation(spark, tables_dir, CUT.replace(" ", "T") + ":00", MIN_SUPPORT, 3,
                                            MIN_CONFIDENCE).first()
    assert (got.evaluated, got.hits) == (evaluated, hits)
    assert got.hit_rate == pytest.approx(hits / evaluated if evaluated else 0.0)
