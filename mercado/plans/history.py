"""What the change log tells about the past: every state of each order, and why revenue changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado import functions as mf
from mercado.operators import changes, orders
from mercado.plans.relational import clean_plan, read_relations
from mercado.runtime import new_run_dir
from mercado.sources.published import publish_table
from mercado.sources.tables import read_source

ORDER_HISTORY = "order_history"


def publish_order_history(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write the history of all orders below ``target_dir``, replacing an earlier one."""
    states = changes.order_states(*[read_source(spark, source_dir, name) for name in ("shop_orders", "order_changes")])
    return publish_table(states, target_dir, ORDER_HISTORY)


def revenue_bridge(before: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Revenue per category before and after some orders changed, and what made the difference.

    ``before`` has all orders as they were, ``old`` and ``new`` only those that changed, as
    they were and as they are, each with ``order_id, category, total``.  Unchanged orders
    are summed once and never joined.
    """
    cents = mf.to_cents(F.coalesce("total", F.lit(0.0)))
    was = old.select("order_id", F.col("category").alias("from"), cents.alias("was"))
    now = new.select("order_id", F.col("category").alias("to"), cents.alias("now"))
    stays = F.col("from") == F.col("to")

    def part(category: str, **figures: Column) -> Column:
        names = ("before", "added", "removed", "changed", "orders_added", "orders_removed", "orders_changed")
        values = [figures.get(n, F.lit(0)).cast("long").alias(n) for n in names]
        return F.struct(F.col(category).alias("category"), *values)

    moved = F.array(part("from", removed=F.col("was"), orders_removed=F.lit(1)), part("to", added=F.col("now"), orders_added=F.lit(1)))
    differs = (F.col("now") != F.col("was")).cast("long")
    same = F.array(part("to", changed=F.col("now") - F.col("was"), orders_changed=differs))
    parts = was.join(now, "order_id", "full").select(F.inline(F.when(stays, same).otherwise(moved)))
    standing = before.select(F.inline(F.array(part("category", before=cents))))
    figures = [c for c in standing.columns if c != "category"]
    found = standing.union(parts).where(F.col("category").isNotNull())
    sums = found.groupBy("category").agg(*[F.sum(c).alias(c) for c in figures])
    after = F.col("before") + F.col("added") - F.col("removed") + F.col("changed")
    return sums.select(
        "category",
        mf.cents_to_money(F.col("before")).alias("revenue_before"),
        *[mf.cents_to_money(F.col(c)).alias(c) for c in ("added", "removed", "changed")],
        mf.cents_to_money(after).alias("revenue_after"),
        "orders_added",
        "orders_removed",
        "orders_changed",
    )


# --- queries ----------------------------------------------------------------


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state each order has had, with the period it was valid."""
    return publish_order_history(spark, source_dir, new_run_dir(spark, "history"))


def relational_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category before and after the change log, and the orders behind the difference."""
    before, customers, products = read_relations(spark, source_dir)
    latest = changes.latest_changes(read_source(spark, source_dir, "order_changes"))
    old = before.join(latest.select("order_id"), "order_id", "left_semi")
    clean = [orders.build_orders_clean(df, customers, products, mf.read_clock()) for df in (old, changes.live_orders(latest))]
    return revenue_bridge(clean_plan(spark, source_dir), *clean)
