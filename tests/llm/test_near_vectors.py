"""Embedding links against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from mercado.llm import near_vectors


def brute_force(rows):
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    near = {i: [j for j in good if j != i and i in good and cosine(good[i], good[j])] for i, _ in rows}
    low = {i: i for i, _ in rows}
    for _ in rows:
        for i in near:
            low[i] = min([low[i], *(low[j] for j in near[i])])
    return {i: (len(near[i]), low[i], low[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_matches_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    rows = [(1000 - i, (centres[rng.integers(30)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 0.5])).tolist()) for i in range(400)]
    rows += [(1, None), (2, [0.0] * 16), (3, [1.0, None] * 8), (4, [float("nan")] * 16), (5, [float("inf")] + [1.0] * 15), (6, [])]
    rows += [(7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [2.0, 4.1]), (10, [-1.0, -2.0]), (11, (np.array(rows[0][1]) * 3).tolist())]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, vector int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(vectors.repartition(3)).collect()}
    assert got == brute_force(rows)


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (None, [0.1, 1.0]), (None, [-1.0, 0.0]), (None, None), (3, [0.0, -1.0]), (3, [0.0, -1.0])]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False), (None, 0, None, True), (None, 0, None, True), (3, 0, 3, True), (3, 0, 3, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_links_are_decided_as_in_double_precision(size):
    rng = np.random.default_rng(size)
    centre = rng.normal(size=size) * rng.choice([0.01, 1, 30], size)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    a, b = (unit(centre + rng.normal(size=(n, size)) * np.linalg.norm(centre) / size**0.5 * 0.33) for n in (300, 200))
    exact = np.array([[x @ y for y in b] for x in a])
    assert (np.abs(exact - 0.9) < 0.01).sum() > 100  # many pairs that rounding alone can't decide
    assert set(zip(*near_vectors.linked_pairs(a, b, 0.9), strict=True)) == set(zip(*np.nonzero(exact >= 0.9), strict=True))


def test_empty_table(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
