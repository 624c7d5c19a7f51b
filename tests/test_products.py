"""Shared baskets against counting every pair, and forecasts that know nothing of their year."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from mercado.operators import baskets, forecast
from mercado.plans import history_sql, spellings_sql
from mercado.plans.products import relational_sales_forecast

SALES = "category string, order_date date, total double"


@pytest.mark.parametrize(("per_task", "at_once"), [(1 << 27, 1 << 22), (150, 40)])
def test_also_bought_counts_every_pair(spark, monkeypatch, per_task, at_once):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_BLOCK", 7)
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", per_task)
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(5)
    bought = {c: {rng.randrange(40) for _ in range(rng.choice([1, 2, 9]))} for c in range(60)}
    bought |= {-1: set(range(50)), 99: {-3}}  # one customer with nearly everything, one with a product of their own
    rows = [(c, p) for c, items in bought.items() for p in items for _ in range(rng.choice([1, 3]))]
    got = baskets.also_bought(baskets.baskets(spark.createDataFrame(rows, "customer_id long, product_id long")), most=4)

    buyers = Counter(p for items in bought.values() for p in items)
    shared = Counter((a, b) for items in bought.values() for a in items for b in items if a != b)
    want = set()
    for product, n in buyers.items():
        others = sorted((-k, b) for (a, b), k in shared.items() if a == product)[:4]
        want |= {(product, i, b, -k, -k / n) for i, (k, b) in enumerate(others, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_no_baskets(spark):
    none = spark.createDataFrame([], "customer_id long, product_id long")
    assert baskets.also_bought(baskets.baskets(none)).collect() == []


def test_later_orders_never_change_a_forecast(spark):
    rng = random.Random(1)
    day = lambda year: dt.date(year, rng.randint(1, 12), rng.randint(1, 28))
    before = [(c, day(y), rng.choice([None, 5.25, 80.0, 900.5])) for c in "ab" for y in (2022, 2023, 2024) for _ in range(40)]
    later = [(c, day(2025), 1e6) for c in "abn" for _ in range(30)] + [("a", None, 3.0), (None, day(2024), 3.0)]
    runs = [forecast.sales_forecast(forecast.monthly_sales(spark.createDataFrame(rows, SALES)), dt.date(2025, 1, 1)).collect() for rows in (before, before + later)]
    keys = [{(r.category, r.month): (r.forecast, r.year_before) for r in run} for run in runs]
    assert keys[0] == keys[1] and len(keys[0]) == 24
    assert sum(r.actual for r in runs[1]) == 6e7 and sum(r.actual for r in runs[0]) == 0


def test_forecast_follows_seasons(spark):
    sales = [("a", dt.date(year, month, 3), 100.0 * month) for year in (2022, 2023, 2024) for month in range(1, 13)]
    rows = forecast.sales_forecast(forecast.monthly_sales(spark.createDataFrame(sales, SALES)), dt.date(2024, 1, 1)).collect()
    assert [r.forecast for r in sorted(rows, key=lambda r: r.month)] == [r.actual for r in sorted(rows, key=lambda r: r.month)]


def test_forecast_beats_the_year_before(spark, sf_dir):
    rows = relational_sales_forecast(spark, sf_dir).toPandas()
    assert (rows.forecast - rows.actual).abs().sum() < 0.9 * (rows.year_before - rows.actual).abs().sum()


def test_forecast_reports_exact_revenue(spark, odd_dir):
    sales = f"""
WITH spellings AS ({spellings_sql.STANDARD_SPELLINGS}),
sales AS (
  SELECT s.standard AS category, date_trunc('month', o.order_date)::DATE AS month, t.cents
  FROM ({history_sql.order_totals("shop_orders")}) t JOIN shop_orders o USING (order_id)
  JOIN spellings s ON s.field = 'category' AND s.spelling = t.category WHERE o.order_date IS NOT NULL
),
months AS (SELECT DISTINCT category, ('2025-01-01'::DATE + to_months(i::INT))::DATE AS month FROM sales, range(12) r(i) WHERE sales.month < '2025-01-01')
SELECT category, month,
       coalesce((SELECT sum(cents) FROM sales s WHERE s.category = m.category AND s.month = m.month - INTERVAL 1 YEAR), 0)::DOUBLE / 100 AS year_before,
       coalesce((SELECT sum(cents) FROM sales s WHERE s.category = m.category AND s.month = m.month), 0)::DOUBLE / 100 AS actual
FROM months m"""
    got = relational_sales_forecast(spark, odd_dir).where(F.col("forecast").isNotNull()).drop("forecast")
    assert_same_rows(got.toPandas(), duckdb_result(odd_dir, sales))
