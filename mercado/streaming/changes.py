"""The order change log as streams.

* :func:`start_change_merge`: each micro-batch of changes is merged into an
  :class:`~mercado.plans.changes.OrderStore` (and, with the dimension tables
  given, into its ``orders_clean`` rows).  The merge keeps the
  change with the greatest ``change_seq`` per order, so arrival order, late
  rows and a batch re-run after a restart all give the same tables.
* :func:`start_change_dedup`: one copy of each change, appended through the
  exactly-once file sink.  The seen sequence numbers live in the state
  store (use the RocksDB provider at scale, see ``mercado.runtime``).
* :func:`start_daily_revenue`: revenue per commit day, with a watermark on
  the commit time that closes a day once changes ``delay`` later have
  arrived; changes older than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercado import functions as mf
from mercado import schemas
from mercado.plans import changes as change_plan
from mercado.plans.changes import OrderStore
from mercado.sources.tables import read_source, read_table
from mercado.streaming.runner import StreamRun, read_source_stream, run_available

DEFAULT_DELAY = "1 day"


def start_change_merge(
    spark: SparkSession,
    change_stream: DataFrame,
    store: OrderStore,
    checkpoint: str,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert each batch of changes into ``store``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        change_plan.apply_changes(spark, store, batch, customers, products)
        change_plan.compact_if_grown(spark, store)

    return run_available(change_stream.writeStream.foreachBatch(merge_batch), checkpoint)


def start_change_dedup(change_stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the first copy of each change (by ``change_seq``) to the table at ``path``."""
    distinct = change_stream.dropDuplicates(["change_seq"])
    writer = distinct.writeStream.format("parquet").option("path", path).outputMode("append")
    return run_available(writer, checkpoint)


def daily_revenue(
    change_stream: DataFrame, customers: DataFrame, products: DataFrame, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Per commit day: changes, changes that price an order, and their exact revenue.

    An insert or update whose customer and product are known is priced by the
    relational job's rule; deletes and unknown keys count as changes only.
    Copies of a change within the watermark are counted once.  Both
    dimension joins are stream-static, so only the per-day partial
    aggregates are shuffled.
    """
    events = (
        change_stream.withColumn("commit_ts", F.col("changed_at").cast("timestamp"))
        .withWatermark("commit_ts", delay)
        .dropDuplicatesWithinWatermark(["change_seq"])
    )
    known = customers.select("customer_id", F.lit(True).alias("_known_customer"))
    prices = products.select("product_id", F.col("price").alias("_price"))
    joined = events.join(known, "customer_id", "left").join(prices, "product_id", "left")
    sub = mf.subtotal(F.col("quantity"), F.col("_price"))
    priced = F.when(
        (F.col("op") != F.lit("delete")) & F.col("_known_customer") & F.col("_price").isNotNull(),
        mf.total_less_discount(sub, mf.discount_value(sub, F.col("discount_pct"))),
    )
    return (
        joined.withColumn("_total", priced)
        .groupBy(F.window("commit_ts", "1 day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count("_total").alias("priced_changes"),
            mf.sum_cents(F.col("_total")).alias("_cents"),
        )
        .select(
            F.to_date(F.col("day.start")).alias("commit_day"),
            "changes",
            "priced_changes",
            mf.cents_to_money(F.coalesce(F.col("_cents"), F.lit(0).cast("long"))).alias("revenue"),
        )
    )


def start_daily_revenue(
    change_stream: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Append each commit day's revenue once the watermark closes the day."""
    revenue = daily_revenue(change_stream, customers, products, delay)
    writer = revenue.writeStream.format("parquet").option("path", path).outputMode("append")
    return run_available(writer, checkpoint)


# --- queries ----------------------------------------------------------------


def _merged_store(spark: SparkSession, source_dir: str, derived: bool) -> OrderStore:
    store = change_plan.stream_ready_store(spark, source_dir, derived)
    dims = (
        (read_source(spark, source_dir, "shop_customers"), read_source(spark, source_dir, "shop_products"))
        if derived
        else (None, None)
    )
    start_change_merge(
        spark,
        read_source_stream(spark, source_dir, "order_changes"),
        store,
        f"{store.root.rstrip('/')}/_checkpoints/merge",
        *dims,
    )
    return store


def stream_order_changes_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_plan.read_orders(spark, _merged_store(spark, source_dir, derived=False))


def stream_orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_plan.read_orders_clean(spark, _merged_store(spark, source_dir, derived=True))


def stream_summary_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_plan.read_summary_by_category(spark, _merged_store(spark, source_dir, derived=True))


def stream_summary_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_plan.read_summary_by_city(spark, _merged_store(spark, source_dir, derived=True))


def stream_change_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "change-dedup")
    start_change_dedup(read_source_stream(spark, source_dir, "order_changes"), run.table("changes"), run.checkpoint("dedup"))
    return read_table(spark, run.table("changes"), schemas.ORDER_CHANGES)


def stream_daily_revenue_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "daily-revenue")
    start_daily_revenue(
        read_source_stream(spark, source_dir, "order_changes"),
        read_source(spark, source_dir, "shop_customers"),
        read_source(spark, source_dir, "shop_products"),
        run.table("daily_revenue"),
        run.checkpoint("daily_revenue"),
    )
    return read_table(spark, run.table("daily_revenue"))
