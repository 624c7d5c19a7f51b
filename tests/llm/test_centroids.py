"""Clusters against plain whole-number arithmetic over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from mercado.llm import centroids


def plain_clusters(rows, k):
    def whole(v):
        good = v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(256 * x) for x in v] if good else None

    kept = [(i, whole(v)) for i, v in rows if whole(v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    current = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(current))

    for _ in range(5):
        found = [nearest(v)[1] for _, v in kept]
        for n in range(len(current)):
            own = [v for (_, v), c in zip(kept, found) if c == n]
            if own:
                current[n] = [sum(x) // len(own) for x in zip(*own)]
    last = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in last)
    inertia = {n: sum(d for _, d, c in last if c == n) for n in range(len(current))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in current]
    return sorted((i, c, d, inertia[c], total, digest[c]) for i, d, c in last)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_matches_plain_arithmetic(spark, k):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[rng.integers(9)] + 0.2 * rng.normal(size=64)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(5)] + [rows[1], rows[1]]  # copies and repeated rows
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [float("nan")] * 64), (305, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = centroids.centroid_clusters(table, k)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k)


def test_bounds_are_safe_and_rule_centroids_out():
    rng = np.random.default_rng(5)
    centres = rng.integers(-3000, 3000, (20, 64))
    rows = centres[rng.integers(20, size=400)] + rng.integers(-20, 20, (400, 64))
    pivots = centroids.choose_pivots(centres)
    low = centroids.least_squared(centroids.spans(rows, pivots), centroids.spans(centres, pivots), pivots)
    exact = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert (low <= exact).all()
    assert (low > exact.min(axis=1)[:, None]).mean() > 0.5


def test_no_usable_vectors_and_too_large_ones(spark):
    table = spark.createDataFrame([(1, None), (2, [1e30] * 64)], "vec_id long, embedding array<double>")
    assert centroids.centroid_clusters(table).collect() == []
    assert centroids.centroid_clusters(table.limit(0)).collect() == []


def test_rows_without_id_have_clusters_too(spark):
    table = spark.createDataFrame([(None, [0.0] * 64), (4, [1.0] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    got = centroids.centroid_clusters(table, 2)
    assert sorted((r.vec_id or 0, r.distance) for r in got.collect()) == [(0, 0), (0, 0), (4, 0)]
