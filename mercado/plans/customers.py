"""Reports about buying customers, over the orders that the relational job keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.operators import customers
from mercado.plans.relational import read_relations
from mercado.runtime import new_run_dir
from mercado.sources.tables import read_table, replace_table


def relational_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month."""
    return customers.retention(customers.customer_orders(*read_relations(spark, source_dir)))


def relational_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored by how recently, how often and for how much they bought."""
    figures = customers.customer_figures(customers.customer_orders(*read_relations(spark, source_dir)))
    path = new_run_dir(spark, "customer-figures")
    replace_table(figures, path)
    return customers.rfm_scores(read_table(spark, path))
