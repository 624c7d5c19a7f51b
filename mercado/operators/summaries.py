"""Aggregations of the fact tables.

Every sum of money is an exact sum of integer cents, so results are the same
under any partitioning.  Each summary is one partial (map-side) aggregate and
one shuffle on the group key; hot keys are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado import functions as mf


def _cents(col: str = "total") -> Column:
    return mf.sum_cents(F.col(col))


def _revenue(cents: Column) -> Column:
    return mf.cents_to_money(F.coalesce(cents, F.lit(0).cast("long")))


def summary_by_category(orders_clean: DataFrame) -> DataFrame:
    """Per non-null category: order count, revenue and mean total, both rounded half even."""
    agg = (
        orders_clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _cents().alias("_cents"),
            F.count("total").alias("_n"),
        )
    )
    return agg.select(
        "category",
        "total_orders",
        _revenue(F.col("_cents")).alias("revenue"),
        mf.mean_cents_half_even(F.col("_cents"), F.col("_n")).alias("avg_ticket"),
    )


def summary_by_city(orders_clean: DataFrame) -> DataFrame:
    """Per non-null customer city: order count and exact, unrounded revenue."""
    return (
        orders_clean.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("total_orders"), _cents().alias("_cents"))
        .select("city", "total_orders", _revenue(F.col("_cents")).alias("revenue"))
    )


def shares(rows: DataFrame) -> DataFrame:
    """What ``orders_clean`` rows add to the groups of both summaries: ``kind, value, orders, cents, priced``.

    ``rows`` has ``category, city, total`` and ``sign``: 1 for rows that come, -1 for rows
    that go.  Shares of several batches add up (:func:`add_shares`), so that a summary
    follows its table without reading it again.
    """
    groups = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("category", "city")])
    return add_shares(
        rows.select(
            F.inline(groups),
            F.col("sign").cast("long").alias("orders"),
            (mf.to_cents(F.coalesce("total", F.lit(0.0))) * F.col("sign")).alias("cents"),
            F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("priced"),
        )
    )


def add_shares(parts: DataFrame) -> DataFrame:
    """One row per group; groups that nothing is left of are gone."""
    columns = ["orders", "cents", "priced"]
    return parts.groupBy("kind", "value").agg(*[F.sum(c).alias(c) for c in columns]).where("orders <> 0 or cents <> 0 or priced <> 0")


def _groups(shares_df: DataFrame, kind: str) -> DataFrame:
    return shares_df.where((F.col("kind") == kind) & F.col("value").isNotNull())


def category_summary_of_shares(shares_df: DataFrame) -> DataFrame:
    """The category summary, as :func:`summary_by_category` computes it from the rows."""
    ticket = mf.mean_cents_half_even(F.col("cents"), F.col("priced")).alias("avg_ticket")
    return _groups(shares_df, "category").select(
        F.col("value").alias("category"), F.col("orders").alias("total_orders"), _revenue(F.col("cents")).alias("revenue"), ticket
    )


def city_summary_of_shares(shares_df: DataFrame) -> DataFrame:
    """The city summary, as :func:`summary_by_city` computes it from the rows."""
    return _groups(shares_df, "city").select(
        F.col("value").alias("city"), F.col("orders").alias("total_orders"), _revenue(F.col("cents")).alias("revenue")
    )


def city_category_revenue(orders_clean: DataFrame) -> DataFrame:
    """Per pair of non-null city and category: order count and exact revenue."""
    return (
        orders_clean.where(F.col("city").isNotNull() & F.col("category").isNotNull())
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("total_orders"), _cents().alias("_cents"))
        .select("city", "category", "total_orders", _revenue(F.col("_cents")).alias("revenue"))
    )


def revenue_by_segment_quarter(orders_clean: DataFrame) -> DataFrame:
    """Per (segment, quarter), a NULL quarter being its own group: count and exact revenue."""
    return (
        orders_clean.groupBy("segment", "quarter")
        .agg(F.count(F.lit(1)).alias("total_orders"), _cents().alias("_cents"))
        .select("segment", "quarter", "total_orders", _revenue(F.col("_cents")).alias("revenue"))
    )


def revenue_by_status(orders_clean: DataFrame) -> DataFrame:
    """Per status (a NULL status being its own group): count, exact revenue and its share of all revenue.

    The summaries count every status as revenue, cancelled and pending
    orders included; this split shows how much of it is not delivered.  The
    share divides by the grand total, taken over the (few) status groups.
    """
    by_status = orders_clean.groupBy("status").agg(
        F.count(F.lit(1)).alias("total_orders"), _cents().alias("_cents")
    )
    grand = F.sum(F.coalesce(F.col("_cents"), F.lit(0))).over(Window.partitionBy(F.lit(1)))
    return by_status.select(
        "status",
        "total_orders",
        _revenue(F.col("_cents")).alias("revenue"),
        F.when(grand != 0, F.coalesce(F.col("_cents"), F.lit(0)) / grand).alias("revenue_share"),
    )


def top_customers_by_revenue(priced: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue (ties by customer id), ranked from 1.

    ``priced`` has ``customer_id, customer, city, total``.  Revenue is summed
    per customer with partial aggregation; ``orderBy(...).limit(k)`` is
    planned as a take-ordered: each partition keeps its best ``k`` rows and
    only those are merged.
    """
    per_customer = priced.groupBy("customer_id").agg(
        F.first("customer").alias("customer"),
        F.first("city").alias("city"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(_cents(), F.lit(0).cast("long")).alias("_cents"),
    )
    top = per_customer.orderBy(F.col("_cents").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("_cents").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_id",
        "customer",
        "city",
        "total_orders",
        _revenue(F.col("_cents")).alias("revenue"),
    )


def revenue_by_year_month_category(orders_clean: DataFrame) -> DataFrame:
    """Monthly count, revenue and mean total per category, rounded half even."""
    return (
        orders_clean.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .groupBy(mf.year_of(F.col("order_date")).alias("order_year"), "month", "category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _cents().alias("_cents"),
            F.count("total").alias("_n"),
        )
        .select(
            "order_year",
            "month",
            "category",
            "total_orders",
            _revenue(F.col("_cents")).alias("revenue"),
            mf.mean_cents_half_even(F.col("_cents"), F.col("_n")).alias("avg_ticket"),
        )
    )


def feed_category_totals(pedidos: DataFrame) -> DataFrame:
    """Per categoria: orders with a non-null id and the exact sum of totals."""
    return (
        pedidos.where(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(F.count("order_id").alias("total_pedidos"), _cents().alias("_cents"))
        .select("categoria", "total_pedidos", _revenue(F.col("_cents")).alias("ingresos"))
    )


def feed_category_ticket(pedidos: DataFrame) -> DataFrame:
    """``feed_category_totals`` plus the exact, unrounded mean total."""
    return (
        pedidos.where(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(
            F.count("order_id").alias("total_pedidos"),
            _cents().alias("_cents"),
            F.count("total").alias("_n"),
        )
        .select(
            "categoria",
            "total_pedidos",
            _revenue(F.col("_cents")).alias("ingresos"),
            mf.exact_mean_from_cents(F.col("_cents"), F.col("_n")).alias("ticket_promedio"),
        )
    )


def control_total(table: DataFrame) -> DataFrame:
    """One row: exact sum of non-null totals (0 when none) and its money text."""
    total = _revenue(_cents())
    return table.agg(total.alias("total_sales")).select(
        "total_sales", mf.money_text(F.col("total_sales")).alias("total_sales_text")
    )


def kpis(pedidos: DataFrame) -> DataFrame:
    """Order count, revenue and mean total, rounded half away from zero; (0, NULL, NULL) when empty."""
    agg = pedidos.agg(
        F.count(F.lit(1)).alias("pedidos"), _cents().alias("_cents"), F.count("total").alias("_n")
    )
    return agg.select(
        "pedidos",
        F.when(F.col("_n") > 0, mf.cents_to_money(F.col("_cents"))).alias("ingresos"),
        mf.mean_cents_half_away(F.col("_cents"), F.col("_n")).alias("ticket_promedio"),
    )


def _ranked(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    # The window runs over the aggregated groups (a handful of statuses or
    # cities), never over fact rows.
    order = Window.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(order))


def count_by(pedidos: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (a NULL group is kept), ranked most frequent first."""
    counts = pedidos.groupBy(key).agg(F.count(F.lit(1)).alias("pedidos"))
    return _ranked(counts, key, "pedidos")


def rank_category_summary(summary: DataFrame) -> DataFrame:
    """The stored category summary's first three columns, highest revenue first."""
    three = summary.select("categoria", "total_pedidos", "ingresos")
    return _ranked(three, "categoria", "ingresos").orderBy("position")


def row_counts(counts: dict[str, int]) -> list[tuple[str, int]]:
    """Stage counts as ``(stage, row_count)`` rows in stage order."""
    return [(stage, int(n)) for stage, n in counts.items()]


def approx_ticket_quantiles(orders_clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-null category: count of non-null totals and approximate p50 and p90.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches before the shuffle, so a hot category costs no more than
    a small one.  Relative rank error is at most ``1 / accuracy``.
    """
    return (
        orders_clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("total").alias("total_count"),
            F.percentile_approx("total", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "category",
            "total_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def approx_distinct_customers_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per non-null city of the buyer: exact order count and HyperLogLog++ distinct customers."""
    joined = orders.select("customer_id").join(customers.select("customer_id", "city"), "customer_id")
    return (
        joined.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", 0.01).alias("customers"),
        )
    )
