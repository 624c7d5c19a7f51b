"""Scores by exact rank in ranges of values, and cohorts that start complete."""

from __future__ import annotations

import random

import pytest

from mercado.operators import customers
from mercado.plans.customers import relational_customer_retention


@pytest.mark.parametrize("per_range", [1_000_000, 20])
def test_scores_are_exact_ranks(spark, monkeypatch, per_range):
    monkeypatch.setattr(customers, "VALUES_PER_RANGE", per_range)
    rng = random.Random(2)
    values = [rng.choice([0, 1, 1, rng.randrange(-50, 500)]) for _ in range(301)]
    got = customers.fifths(spark.createDataFrame([(v,) for v in values], "v long"), "v", len(values), "score")
    want = {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
    assert {r.v: r.score for r in got.collect()} == want


def test_every_cohort_starts_complete(spark, odd_dir):
    rows = relational_customer_retention(spark, odd_dir).collect()
    starts = [r for r in rows if r.months_since == 0]
    assert {r.cohort_month for r in starts} == {r.cohort_month for r in rows}
    assert all(r.retention == 1 and r.customers == r.cohort_size for r in starts)


def test_no_orders(spark):
    bought = spark.createDataFrame([], "customer_id long, product_id long, category string, order_date date, total double")
    assert customers.rfm_scores(customers.customer_figures(bought)).collect() == []
    assert customers.retention(bought).collect() == []
