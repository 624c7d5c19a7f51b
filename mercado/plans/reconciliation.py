"""Reconciliation of published summaries against their fact tables.

Each summary's order counts must add up to the rows of its fact table that
carry the summary's key.  The tables are read back from where the jobs wrote
them, so the check covers the load as well as the computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado import schemas
from mercado.operators.checks import count_reconciliation
from mercado.plans import feed, relational
from mercado.sources.tables import read_table


def reconcile_relational(spark: SparkSession, run: relational.RelationalRun) -> DataFrame:
    """'category_counts' and 'city_counts' rows of a relational run."""
    clean = relational.read_orders_clean(spark, run)
    by_category = read_table(spark, run.path(relational.SUMMARY_BY_CATEGORY), schemas.SUMMARY_BY_CATEGORY)
    by_city = read_table(spark, run.path(relational.SUMMARY_BY_CITY), schemas.SUMMARY_BY_CITY)
    return count_reconciliation(
        "category_counts", clean.where(F.col("category").isNotNull()), by_category, "total_orders"
    ).unionByName(
        count_reconciliation("city_counts", clean.where(F.col("city").isNotNull()), by_city, "total_orders")
    )


def reconcile_feed(spark: SparkSession, run: feed.FeedRun) -> DataFrame:
    """'feed_category_counts' row of a feed run."""
    pedidos = feed.read_pedidos(spark, run)
    return count_reconciliation(
        "feed_category_counts",
        pedidos.where(F.col("order_id").isNotNull()),
        feed.read_resumen(spark, run),
        "total_pedidos",
    )


def summary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = relational.fresh_run(spark, source_dir)
    daily = feed.fresh_run(spark, source_dir)
    return reconcile_relational(spark, rel).unionByName(reconcile_feed(spark, daily))
