"""Fact-table builders: the relational star join and the seeded feed orders.

Both are narrow chains of projections around at most two equi-joins, so the
plan is scans, joins and one whole-stage-codegen projection.  Join sides are
not hinted: the planner broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both, and
adaptive execution splits skewed keys (one customer places a tenth of the
orders; one user writes a tenth of the posts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado import functions as mf

# --- relational job ---------------------------------------------------------


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner equi-join on customer_id; an order with a NULL or unknown customer is dropped."""
    return orders.join(customers.withColumnRenamed("name", "customer"), "customer_id", "inner")


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on product_id, completing the three-table star."""
    return orders.join(products.withColumnRenamed("name", "product"), "product_id", "inner")


def extract_order_detail(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The joined eleven-column order detail with the order date as 'YYYY-MM-DD' text.

    Customers come last: their names and addresses are most of a row, and so are not shuffled.
    """
    with_customer = orders.where(F.col("customer_id").isNotNull())
    joined = join_customers(join_products(with_customer, products), customers)
    return joined.select(
        "order_id",
        "customer",
        "email",
        "city",
        "product",
        "category",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        mf.date_text(F.col("order_date")).alias("order_date"),
        "status",
    )


def price_orders(detail: DataFrame, now: dt.datetime) -> DataFrame:
    """Transform stage: subtotal, discount, total, segment, calendar fields and run time."""
    sub = mf.subtotal(F.col("quantity"), F.col("price"))
    disc = mf.discount_value(F.col("subtotal"), F.col("discount_pct"))
    ts = mf.parse_date_text(F.col("order_date"))
    return (
        detail.withColumn("order_date", ts)
        .withColumn("subtotal", sub)
        .withColumn("discount_value", disc)
        .withColumn("total", mf.total_less_discount(F.col("subtotal"), F.col("discount_value")))
        .select(
            "order_id",
            "customer",
            "email",
            "city",
            "product",
            "category",
            "quantity",
            "price",
            "discount_pct",
            "order_date",
            "status",
            "subtotal",
            "discount_value",
            "total",
            mf.segment(F.col("total")).alias("segment"),
            mf.month_of(F.col("order_date")).alias("month"),
            mf.quarter_of(F.col("order_date")).alias("quarter"),
            mf.now_literal(now).alias("processed_at"),
        )
    )


def build_orders_clean(
    orders: DataFrame, customers: DataFrame, products: DataFrame, now: dt.datetime
) -> DataFrame:
    """Extract then transform: the ``orders_clean`` rows."""
    return price_orders(extract_order_detail(orders, customers, products), now)


def price_orders_with_customer(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, customer, city, total`` of every ``orders_clean`` row, priced by the same rule."""
    joined = join_products(join_customers(orders, customers), products)
    sub = mf.subtotal(F.col("quantity"), F.col("price"))
    total = mf.total_less_discount(sub, mf.discount_value(sub, F.col("discount_pct")))
    return joined.select("customer_id", "customer", "city", total.alias("total"))


def filter_negative_total(table: DataFrame) -> DataFrame:
    """Rows whose total is below zero; zero and NULL do not match."""
    return table.where(F.col("total") < 0)


def dropped_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders the star join drops, with the first reason that applies.

    Two left joins find unknown keys; each shuffles only the key column
    of the dimension, and the order side keeps its partitioning.
    """
    keys = orders.select("order_id", "customer_id", "product_id")
    known_customers = customers.select("customer_id").distinct()
    known_products = products.select("product_id").distinct()
    customer_ok = keys.join(known_customers.withColumn("_c", F.lit(True)), "customer_id", "left")
    both = customer_ok.join(known_products.withColumn("_p", F.lit(True)), "product_id", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("customer_null"))
        .when(F.col("_c").isNull(), F.lit("customer_unknown"))
        .when(F.col("product_id").isNull(), F.lit("product_null"))
        .when(F.col("_p").isNull(), F.lit("product_unknown"))
    )
    return (
        both.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "customer_id", "product_id", "reason")
    )


def calendar_fields(orders: DataFrame) -> DataFrame:
    """ISO text, midnight timestamp, month and quarter of each order date."""
    ts = mf.midnight(F.col("order_date"))
    return orders.select(
        "order_id",
        mf.date_text(F.col("order_date")).alias("order_date_text"),
        ts.alias("order_ts"),
        mf.month_of(ts).alias("month"),
        mf.quarter_of(ts).alias("quarter"),
    )


def rounding_rules(detail: DataFrame) -> DataFrame:
    """Each order's raw total under the three rounding rules."""
    raw = mf.raw_total_less_discount(F.col("quantity"), F.col("price"), F.col("discount_pct"))
    return detail.select("order_id", raw.alias("raw_total")).select(
        "order_id",
        "raw_total",
        mf.round_half_even_scaled(F.col("raw_total")).alias("total_half_even_scaled"),
        mf.round_half_even_exact(F.col("raw_total")).alias("total_half_even_exact"),
        mf.round_half_away(F.col("raw_total")).alias("total_half_away"),
    )


def total_formula_comparison(detail: DataFrame) -> DataFrame:
    """Subtract-the-discount total next to the multiply-by-factor total of each order."""
    sub = mf.subtotal(F.col("quantity"), F.col("price"))
    by_subtraction = mf.total_less_discount(sub, mf.discount_value(sub, F.col("discount_pct")))
    by_factor = mf.total_by_factor(F.col("quantity"), F.col("price"), F.col("discount_pct"))
    both = detail.select(
        "order_id", by_subtraction.alias("total_by_subtraction"), by_factor.alias("total_by_factor")
    )
    a, b = F.col("total_by_subtraction"), F.col("total_by_factor")
    return both.withColumn("differs", F.when(a.isNotNull() & b.isNotNull(), a != b))


# --- feed jobs --------------------------------------------------------------

DEFAULT_SEED = 42

# Value pools of the seeded order columns, in draw order.
FEED_CITIES = ["Bogotá", "Medellín", "Cali", "Barranquilla"]
# Cumulative weights: discount 0 (40%), 5, 10, 15 (20% each).
FEED_DISCOUNT_STEPS = [(0.4, 0), (0.6, 5), (0.8, 10)]
FEED_DISCOUNT_LAST = 15
# Cumulative weights: completado (50%), pendiente, cancelado (25% each).
FEED_STATUS_STEPS = [(0.5, "completado"), (0.75, "pendiente")]
FEED_STATUS_LAST = "cancelado"
FEED_QUANTITY = (1, 5)
FEED_PRICE = (15.0, 1500.0)


def order_keys(posts: DataFrame) -> DataFrame:
    """One order per post: ``order_id`` from id, ``user_id`` from userId."""
    return posts.select(F.col("id").alias("order_id"), F.col("userId").alias("user_id"))


def user_dimension(users: DataFrame) -> DataFrame:
    """``user_id, nombre, email`` of every delivered user record, not deduplicated."""
    return users.select(F.col("id").alias("user_id"), F.col("name").alias("nombre"), "email")


def draw(seed: int, column_name: str):
    return mf.unit_draw(seed, column_name, F.col("order_id"))


def seeded_choice_columns(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniform seeded picks: product and city."""
    return keys.select(
        "order_id",
        mf.choice(draw(seed, "producto"), mf.FEED_PRODUCTS).alias("producto"),
        mf.choice(draw(seed, "ciudad"), FEED_CITIES).alias("ciudad"),
    )


def seeded_weighted_columns(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Weighted seeded picks: discount percentage and status."""
    return keys.select(
        "order_id",
        mf.weighted_choice(draw(seed, "descuento_pct"), FEED_DISCOUNT_STEPS, FEED_DISCOUNT_LAST)
        .cast("long")
        .alias("descuento_pct"),
        mf.weighted_choice(draw(seed, "estado"), FEED_STATUS_STEPS, FEED_STATUS_LAST).alias("estado"),
    )


def seeded_numeric_columns(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded quantity (1..5) and unit price (15..1500, two decimals)."""
    return keys.select(
        "order_id",
        mf.seeded_int(draw(seed, "cantidad"), *FEED_QUANTITY).alias("cantidad"),
        mf.seeded_uniform(draw(seed, "precio_unitario"), *FEED_PRICE).alias("precio_unitario"),
    )


def enrich_orders(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded order columns and total for each ``(order_id, user_id)``; no shuffle."""
    return (
        keys.withColumns(
            {
                "producto": mf.choice(draw(seed, "producto"), mf.FEED_PRODUCTS),
                "cantidad": mf.seeded_int(draw(seed, "cantidad"), *FEED_QUANTITY),
                "precio_unitario": mf.seeded_uniform(draw(seed, "precio_unitario"), *FEED_PRICE),
                "descuento_pct": mf.weighted_choice(
                    draw(seed, "descuento_pct"), FEED_DISCOUNT_STEPS, FEED_DISCOUNT_LAST
                ).cast("long"),
                "estado": mf.weighted_choice(draw(seed, "estado"), FEED_STATUS_STEPS, FEED_STATUS_LAST),
                "ciudad": mf.choice(draw(seed, "ciudad"), FEED_CITIES),
            }
        )
        .withColumn("categoria", mf.category_of_product(F.col("producto")))
        .withColumn(
            "total",
            mf.total_by_factor(F.col("cantidad"), F.col("precio_unitario"), F.col("descuento_pct")),
        )
        .select(
            "order_id",
            "user_id",
            "producto",
            "categoria",
            "cantidad",
            "precio_unitario",
            "descuento_pct",
            "total",
            "estado",
            "ciudad",
        )
    )


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Posts that can become orders: a NULL id is rejected."""
    return posts.where(F.col("id").isNotNull())


def seeded_orders(posts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One seeded order per post with a non-null id, no deduplication."""
    return enrich_orders(order_keys(accepted_posts(posts)), seed)


def heavy_users(posts: DataFrame, tasks: int) -> list[int]:
    """Users who write more posts than one of so many tasks should join; fewer than ``tasks``."""
    counts = posts.where(F.col("id").isNotNull() & F.col("userId").isNotNull()).groupBy("userId").agg(F.count(F.lit(1)).alias("posts"))
    share = counts.agg(F.sum("posts") / F.lit(tasks)).first()[0]
    return [] if share is None else [r["userId"] for r in counts.where(F.col("posts") > share).collect()]


def join_users_left(orders: DataFrame, users: DataFrame, heavy: Sequence[int] = (), ways: int = 16) -> DataFrame:
    """Left join to the user dimension, NULL-safe on the user id.

    A NULL user id matches users with a NULL id; repeated users multiply
    orders; an unmatched order keeps one row with NULL ``nombre`` and ``email``.

    Adaptive execution splits skewed keys of batch joins, but not of streams.  There the
    orders of ``heavy`` users are dealt over so many ``ways``, each with its own copy of
    these users.
    """
    dim = user_dimension(users).withColumnRenamed("user_id", "_uid")
    if not heavy:
        return orders.join(dim, orders["user_id"].eqNullSafe(dim["_uid"]), "left").drop("_uid")
    dealt = F.pmod(F.xxhash64("order_id"), F.lit(ways)).cast("int")
    orders = orders.withColumn("_way", F.when(F.col("user_id").isin(*heavy), dealt).otherwise(0))
    copies = F.when(F.col("_uid").isin(*heavy), F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))
    dim = dim.withColumn("_copy", F.explode(copies))
    same = orders["user_id"].eqNullSafe(dim["_uid"]) & (orders["_way"] == dim["_copy"])
    return orders.join(dim, same, "left").drop("_uid", "_way", "_copy")


def build_pedidos(posts: DataFrame, users: DataFrame, seed: int = DEFAULT_SEED, heavy: Sequence[int] = ()) -> DataFrame:
    """The twelve-column ``pedidos`` rows of the feed jobs."""
    return join_users_left(seeded_orders(posts, seed), users, heavy)


def with_processed_at(pedidos: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp every order with the ISO text of one clock reading."""
    return pedidos.withColumn("processed_at", F.lit(mf.iso_text_of(now)))


def unmatched_orders(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted posts whose user id (NULL-safe) matches no user record."""
    keys = order_keys(accepted_posts(posts))
    ids = users.select(F.col("id").alias("_uid")).distinct()
    return keys.join(ids, keys["user_id"].eqNullSafe(ids["_uid"]), "left_anti")


def duplicate_users(users: DataFrame) -> DataFrame:
    """User ids (NULL as one value) delivered in two or more records."""
    return (
        users.groupBy(F.col("id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct("email").alias("distinct_emails"),
        )
        .where(F.col("records") >= 2)
    )


def repeated_posts(posts: DataFrame) -> DataFrame:
    """Non-null post ids delivered in two or more rows, with title and fetch-time spread."""
    return (
        posts.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("post_id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("title").alias("distinct_titles"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
