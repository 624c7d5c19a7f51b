"""The daily feed job as streams.

* :func:`start_feed_orders`: posts arrive as a stream, become seeded orders,
  are left-joined to the user table (a stream-static join, so the stream is
  never shuffled against itself) and are appended to ``pedidos`` through the
  exactly-once file sink.
* :func:`start_category_totals`: ``pedidos`` read back as a stream and
  aggregated per categoria.  Running counts and cents live in the state
  store; each batch replaces the small summary table, so re-running a batch
  writes the same table.
* :func:`start_payload_decode`: saved endpoint responses decoded as they
  arrive; decoded posts and quarantined payloads are written per batch into
  a ``batch_id`` partition that a re-run of the batch replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercado import functions as mf
from mercado import schemas
from mercado.operators import orders
from mercado.plans import feed as feed_plan
from mercado.plans import payloads as payload_plan
from mercado.sources import payloads
from mercado.sources.tables import read_source, read_table, replace_table
from mercado.streaming.runner import StreamRun, read_source_stream, read_stream, run_available

PEDIDOS = "pedidos"
SUMMARY = "resumen_categoria"


def start_feed_orders(
    posts_stream: DataFrame,
    users: DataFrame,
    pedidos_path: str,
    checkpoint: str,
    seed: int = orders.DEFAULT_SEED,
    heavy: Sequence[int] = (),
) -> StreamingQuery:
    """Append the ``pedidos`` rows of each arriving batch of posts.

    ``heavy`` names users with very many posts (:func:`mercado.operators.orders.heavy_users`
    finds them in earlier posts), whose orders are spread over tasks.
    """
    pedidos = orders.build_pedidos(posts_stream, users, seed, heavy)
    writer = pedidos.writeStream.format("parquet").option("path", pedidos_path).outputMode("append")
    return run_available(writer, checkpoint)


def category_totals(pedidos_stream: DataFrame) -> DataFrame:
    """Running orders and exact revenue per categoria over a stream of ``pedidos`` rows."""
    return (
        pedidos_stream.where(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(F.count("order_id").alias("total_pedidos"), mf.sum_cents(F.col("total")).alias("_cents"))
        .select(
            "categoria",
            "total_pedidos",
            mf.cents_to_money(F.coalesce(F.col("_cents"), F.lit(0).cast("long"))).alias("ingresos"),
        )
    )


def start_category_totals(spark: SparkSession, pedidos_path: str, summary_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the category summary of ``pedidos`` current as its files land."""
    totals = category_totals(read_stream(spark, pedidos_path, schemas.PEDIDOS))

    def replace_summary(batch: DataFrame, batch_id: int) -> None:
        # Complete output mode: the batch is the whole summary (one row per category).
        replace_table(batch, summary_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(replace_summary)
    return run_available(writer, checkpoint)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_payload_decode(payload_stream: DataFrame, posts_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Decode arriving payloads into post records and a quarantine of rejected payloads."""

    def decode_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_payloads(batch).drop("body").persist()
        try:
            _write_batch_partition(payloads.decode_posts(parsed), posts_path, batch_id)
            _write_batch_partition(payloads.quarantine(parsed), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return run_available(payload_stream.writeStream.foreachBatch(decode_batch), checkpoint)


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return read_table(spark, path).select(*names)


# --- queries ----------------------------------------------------------------


def _feed_orders_run(spark: SparkSession, source_dir: str) -> StreamRun:
    run = StreamRun.fresh(spark, "feed-orders")
    landed = read_source(spark, source_dir, "feed_posts")
    start_feed_orders(
        read_source_stream(spark, source_dir, "feed_posts"),
        read_source(spark, source_dir, "feed_users"),
        run.table(PEDIDOS),
        run.checkpoint(PEDIDOS),
        heavy=orders.heavy_users(landed, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    return run


def stream_feed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _feed_orders_run(spark, source_dir)
    return read_table(spark, run.table(PEDIDOS), schemas.PEDIDOS)


def stream_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _feed_orders_run(spark, source_dir)
    start_category_totals(spark, run.table(PEDIDOS), run.table(SUMMARY), run.checkpoint(SUMMARY))
    return read_table(spark, run.table(SUMMARY), feed_plan.SUMMARY_DAILY)


def stream_feed_payload_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "payload-decode")
    start_payload_decode(
        read_source_stream(spark, source_dir, "feed_payloads"),
        run.table(payload_plan.POSTS),
        run.table(payload_plan.QUARANTINE),
        run.checkpoint("decode"),
    )
    return _read_batches(spark, run.table(payload_plan.POSTS), payload_plan.POSTS_SCHEMA)
