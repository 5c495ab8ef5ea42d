"""Hard negatives against a plain comparison of all vectors. All vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketry.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain_negatives(rows, every=100):
    """(anchor, positive, rank, negative, positive score, negative score) of all anchors, for distinct vec_ids."""
    kept = [(v, label, [math.floor(256 * float(np.float32(x))) for x in e]) for v, label, e in rows
            if label is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    found = []
    for anchor, own, a in (r for r in kept if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), v, label) for v, label, b in kept if v != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            inside = [s for s in scored if s[2] != own and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            found += [(anchor, positive, i + 1, v, -minus, -s) for i, (s, v, _) in enumerate(inside)]
    return sorted(found)


def made_up_vectors(count, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, width))
    kind = rng.integers(0, 6, count)
    points = centres[kind] + rng.normal(0, 0.4, (count, width))
    rows = [(i, int(kind[i] if i % 5 else (kind[i] + 1) % 6), [float(x) for x in p / np.linalg.norm(p)]) for i, p in enumerate(points)]
    for i in range(20, 60):  # exact copies, so that scores are equal
        rows[i] = (i, i % 3, rows[20][2])
    return rows


@pytest.mark.parametrize(("block_rows", "group_anchors", "group_zones"), [(4096, 1024, 8192), (37, 4, 5)])
def test_negatives_equal_a_plain_comparison(spark, monkeypatch, block_rows, group_anchors, group_zones):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard, "GROUP_ANCHORS", group_anchors)
    monkeypatch.setattr(hard, "GROUP_ZONES", group_zones)
    rows = made_up_vectors(900, 12, 3)
    odd = [(2000, None, [1.0]), (2100, 1, None), (2200, 1, [float("nan")] * 12), (2300, 1, [None] * 12), (2400, 1, [float("inf")] * 12), (2500, 2, []), (2600, 2, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS vector", "'x' AS block", "2 AS place")
    found = sorted(tuple(r) for r in hard.mine(vectors, every=20).collect())
    assert found == plain_negatives(rows + odd, every=20) and len(found) > 500


def test_no_vectors_repeated_rows_and_one_label(spark):
    assert hard.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = [(i, 1, [1.0, 0.0]) for i in (0, 0, 1, 2)]
    assert hard.mine(spark.createDataFrame(alone, SCHEMA)).count() == 0
    repeated = [*alone, (3, 2, [0.5, 0.0]), (3, 2, [0.5, 0.0])]
    found = sorted(tuple(r)[:4] for r in hard.mine(spark.createDataFrame(repeated, SCHEMA)).collect())
    assert found == [(0, 1, 1, 3), (0, 1, 2, 3), (0, 2, 1, 3), (0, 2, 2, 3)]


def test_neighbours_on_the_curve_touch():
    for width, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), -1).reshape(-1, width)
        places = hard.hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_zone():
    rng = np.random.default_rng(1)
    anchors, zone = rng.integers(-300, 300, (20, 7)), rng.integers(-300, 300, (50, 7))
    least, greatest = hard.score_bounds(anchors, zone.min(axis=0)[None], zone.max(axis=0)[None])
    scores = anchors @ zone.T
    assert (least <= scores).all() and (scores <= greatest).all()
