"""Figures about buying customers: their orders, cohorts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado import functions as mf
from mercado.operators.orders import join_customers, join_products

# Distinct values that one task orders at a time.
VALUES_PER_RANGE = 1_000_000


def customer_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, category, order_date, total`` of every ``orders_clean`` row."""
    joined = join_products(join_customers(orders, customers.select("customer_id", "name")), products)
    sub = mf.subtotal(F.col("quantity").cast("long"), F.col("price").cast("double"))
    total = mf.total_less_discount(sub, mf.discount_value(sub, F.col("discount_pct").cast("double")))
    return joined.select("customer_id", "product_id", "category", "order_date", total.alias("total"))


def retention(bought: DataFrame) -> DataFrame:
    """How many customers of each cohort (month of the first order) ordered in each later month.

    Orders are reduced to one row per customer and month before anything is compared, so a
    customer with very many orders weighs no more than the months they bought in.
    """
    month = F.trunc("order_date", "month")
    months = bought.where(F.col("order_date").isNotNull()).select("customer_id", month.alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    years = F.year("month") - F.year("cohort_month")
    return counts.select(
        "cohort_month",
        (years * 12 + F.month("month") - F.month("cohort_month")).cast("long").alias("months_since"),
        "customers",
        size.alias("cohort_size"),
        (F.col("customers") / size).alias("retention"),
    )


def customer_figures(bought: DataFrame) -> DataFrame:
    """``customer_id, last_order, orders, cents`` of every customer, null totals adding nothing."""
    return bought.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(mf.sum_cents(F.col("total")), F.lit(0)).alias("cents"),
    )


def fifths(table: DataFrame, column: str, rows: int, score: str) -> DataFrame:
    """Each distinct value of a whole-number column and its ``score``, 1 to 5.

    With ``k`` of all ``rows`` smaller, that is ``1 + floor(5 * k / rows)``.  Rows are counted
    per distinct value, and the counts summed up along ranges of values, so the exact rank
    of every row is known although no task sees them all.
    """
    ranges = -(-rows // VALUES_PER_RANGE)
    bounds = table.approxQuantile(column, [i / ranges for i in range(1, ranges)], 0.01 / ranges) if ranges > 1 else []
    number = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<double>"), lambda b: b < F.col(column)))
    counts = table.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).withColumn("range", number)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = counts.groupBy("range").agg(F.sum("rows").alias("rows")).select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    smaller = counts.select(column, "range", F.coalesce(F.sum("rows").over(inside), F.lit(0)).alias("smaller"))
    return smaller.join(starts, "range").select(column, F.expr(f"cast(1 + 5 * (start + smaller) div {max(rows, 1)} as int)").alias(score))


def rfm_scores(figures: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer, each scored from 1 to 5.

    ``figures`` comes from :func:`customer_figures` and is read several times.  Customers
    without any dated order are the least recent.
    """
    rows = figures.count()
    table = figures.withColumn("day", F.coalesce(F.unix_date("last_order"), F.lit(-(2**31))).cast("long"))
    for column, score in (("day", "recency_score"), ("orders", "frequency_score"), ("cents", "monetary_score")):
        table = table.join(fifths(table.select(column), column, rows, score), column)
    return table.select(
        "customer_id", "last_order", "orders", mf.cents_to_money(F.col("cents")).alias("revenue"), "recency_score", "frequency_score", "monetary_score"
    )
