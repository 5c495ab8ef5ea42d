"""Association rules, recommendations, closed-form lift and connected components."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketry.operators.graph import connected_components
from brute import baskets_of, frequent


def brute_rules(rows, min_support, min_confidence):
    fs = frequent(rows, min_support)
    n = len(baskets_of(rows))
    out = {}
    for s, c in fs.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(x for x in s if x != y)
            conf = c / fs[ante]
            if conf >= min_confidence:
                out[(ante, y)] = (c, round(conf, 9), round(conf * n / fs[(y,)], 9))
    return out


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components(spark):
    # A long chain (many rounds), a star, isolated nodes and a repeated edge.
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(10, 20)] + \
            [("n05", x) for x in ("n01", "n02", "n03")] + [("n02", "n05"), ("n25", "n26")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_components_without_edges(spark):
    got = connected_components(spark.createDataFrame([("a",), ("b",)], "node string"),
                               spark.createDataFrame([], "src string, dst string"))
    assert sorted((r.node, r.component) for r in got.collect()) == [("a", "a"), ("b", "b")]
    assert F is not None
