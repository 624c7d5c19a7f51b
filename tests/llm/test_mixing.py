"""The source mix against its targets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from mercado.llm import mixing


def test_targets():
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"b": 100, "a": 100, None: 100}) == {"a": 50.0, "b": 100.0, None: 150.0}
    assert mixing.source_targets({"a": 70, "b": 10, "c": 40, "d": 0}) == {"a": pytest.approx(22.5), "b": 30.0, "c": pytest.approx(67.5), "d": 0.0}


def test_balance_keeps_number_and_size():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(0, 900, 3000).tolist(), [0.37] * 3000
    moved = mixing.balance(sizes, chances, rng)
    assert sum(0 < c < 1 for c in moved) <= 2
    assert sum(moved) == pytest.approx(sum(chances), abs=1e-4)
    assert np.dot(sizes, moved) == pytest.approx(np.dot(sizes, chances), rel=1e-6)


@pytest.mark.parametrize("block_rows", [50, 20_000])
def test_mix_comes_near_its_targets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["hot", "hot", "hot", "b", "c", "é", None]), 1) for i in range(3000)]
    rows += [(1, None, "hot", 1), (None, "a b", "b", 1), (2, "same text", "c", 1), (2, "same text", "c", 1), (5000, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs.repartition(5)).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in mixed:
        taken[r.source] += r.size * r.copies
        sizes[r.source] += r.size
    targets = mixing.source_targets(sizes)
    assert all(r.target == targets[r.source] and r.source_size == sizes[r.source] for r in mixed)
    assert all(abs(taken[s] - targets[s]) <= 600 for s in sizes)
    key = lambda r: tuple(map(str, r))
    assert sorted(mixing.mix_sources(docs.repartition(2)).collect(), key=key) == sorted(mixed, key=key)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
