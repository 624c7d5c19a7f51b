"""Reports about products, over the orders that the relational job keeps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.operators import baskets, forecast
from mercado.operators.customers import customer_orders
from mercado.plans.relational import read_relations
from mercado.plans.spellings import standard_spellings
from mercado.runtime import new_run_dir
from mercado.sources.tables import read_table, replace_table


def relational_also_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product the ten others that most of its customers also bought."""
    path = new_run_dir(spark, "baskets")
    replace_table(baskets.baskets(customer_orders(*read_relations(spark, source_dir))), path)
    return baskets.also_bought(read_table(spark, path))


def relational_sales_forecast(spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Monthly revenue per category for a year, forecast from the orders before it.

    Categories go by their standard spelling.
    """
    orders, customers, products = read_relations(spark, source_dir)
    spellings = standard_spellings(products.select(F.lit("category").alias("field"), F.col("category").alias("spelling")))
    sales = forecast.monthly_sales(customer_orders(orders, customers, products))
    named = sales.join(spellings, F.col("category") == F.col("spelling")).groupBy(F.col("standard").alias("category"), "month")
    path = new_run_dir(spark, "monthly-sales")
    replace_table(named.agg(F.sum("cents").alias("cents")), path)
    return forecast.sales_forecast(read_table(spark, path), first_month)
