"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import numpy as np

from mercado.plans import relational
from mercado.sources.tables import read_source


def test_quantiles_are_within_the_rank_error(spark, sf_dir):
    got = {r["category"]: r for r in relational.approx_ticket_quantiles_by_category(spark, sf_dir).collect()}
    clean = relational.clean_plan(spark, sf_dir).select("category", "total").toPandas()
    clean = clean[clean["category"].notna() & clean["total"].notna()]
    assert set(got) == set(clean["category"])
    for category, totals in clean.groupby("category")["total"]:
        values = np.sort(totals.to_numpy())
        n = len(values)
        row = got[category]
        assert row["total_count"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            # The answer is a value of the data whose rank is within n / accuracy of q * n.
            # Ties give the value a range of ranks.
            assert row[name] in values
            low = np.searchsorted(values, row[name], side="left")
            high = np.searchsorted(values, row[name], side="right")
            slack = n / 10000 + 1
            assert low - slack <= q * n <= high + slack


def test_distinct_customers_within_relative_error(spark, sf_dir):
    got = {r["city"]: r for r in relational.approx_distinct_customers_by_city(spark, sf_dir).collect()}
    orders = read_source(spark, sf_dir, "shop_orders").select("customer_id").toPandas()
    customers = read_source(spark, sf_dir, "shop_customers").select("customer_id", "city").toPandas()
    joined = orders.merge(customers, on="customer_id")
    joined = joined[joined["city"].notna()]
    exact = joined.groupby("city").agg(orders=("customer_id", "size"), customers=("customer_id", "nunique"))
    assert set(got) == set(exact.index)
    for city, row in exact.iterrows():
        assert got[city]["orders"] == row["orders"]
        assert abs(got[city]["customers"] - row["customers"]) <= max(2, 0.05 * row["customers"])
