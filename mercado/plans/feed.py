"""The feed jobs: posts become seeded orders, joined to users, published as ``pedidos``.

``daily`` publishes twelve columns and a category summary of counts and
revenue, and checks that ``pedidos`` is not empty.  ``full`` adds a
``processed_at`` text column, the average ticket, and a no-negative-total
check.  Rows are written once, into the folder of a new version, and checked
before readers are switched to it, so a failed run leaves the earlier outputs
in place; the published table is checked again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercado import schemas
from mercado.functions import read_clock
from mercado.operators import checks, orders, summaries
from mercado.runtime import new_run_dir
from mercado.sources import published, snapshot
from mercado.sources.tables import read_source, read_table, replace_table

PEDIDOS = "pedidos"
RESUMEN_CATEGORIA = "resumen_categoria"

SUMMARY_DAILY = schemas.StructType(
    [
        schemas.StructField("categoria", schemas.StringType(), True),
        schemas.StructField("total_pedidos", schemas.LongType(), True),
        schemas.StructField("ingresos", schemas.DoubleType(), True),
    ]
)
SUMMARY_FULL = schemas.StructType(
    SUMMARY_DAILY.fields + [schemas.StructField("ticket_promedio", schemas.DoubleType(), True)]
)


@dataclass
class FeedRun:
    """Where a run of a feed job wrote its tables, and what it counted."""

    target_dir: str
    variant: str
    folder: str
    counts: dict[str, int] = field(default_factory=dict)
    checks: list[tuple[str, int, bool]] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def pedidos_schema(self):
        return schemas.PEDIDOS_FULL if self.variant == "full" else schemas.PEDIDOS

    @property
    def summary_schema(self):
        return SUMMARY_FULL if self.variant == "full" else SUMMARY_DAILY


def read_feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Posts and users with their declared schemas; other fields are never read."""
    return read_source(spark, source_dir, "feed_posts"), read_source(spark, source_dir, "feed_users")


def run_feed_job(
    spark: SparkSession,
    posts: DataFrame,
    users: DataFrame,
    target_dir: str,
    variant: str = "daily",
    seed: int = orders.DEFAULT_SEED,
    now: dt.datetime | None = None,
) -> FeedRun:
    """Run transform, load and validate of the ``daily`` or ``full`` feed job."""
    if variant not in ("daily", "full"):
        raise ValueError(f"unknown feed job variant: {variant}")
    run = FeedRun(target_dir, variant, published.new_version(target_dir))

    # Posts are counted in the pass that turns them into orders.
    seen = Observation()
    posts = posts.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("rejected"))
    pedidos = orders.build_pedidos(posts, users, seed)
    if variant == "full":
        pedidos = orders.with_processed_at(pedidos, now or read_clock())
    replace_table(pedidos, run.path(PEDIDOS))
    written = read_pedidos(spark, run)
    names = [checks.NOT_EMPTY] + ([checks.NO_NEGATIVE_TOTAL] if variant == "full" else [])
    transformed = checks.enforce(checks.run_checks(written, names), f"feed {variant} transform")[0][1]
    run.counts = {
        "posts_extracted": seen.get["rows"],
        "posts_rejected": seen.get["rejected"],
        "users_extracted": users.count(),
        "transformed": transformed,
    }

    summary = summaries.feed_category_ticket(written) if variant == "full" else summaries.feed_category_totals(written)
    replace_table(summary, run.path(RESUMEN_CATEGORIA))
    published.switch_version(spark, target_dir, run.folder)

    loaded = published.read_published(spark, target_dir, PEDIDOS)
    run.checks = checks.enforce(checks.run_checks(loaded, names), f"feed {variant} load")
    run.counts["loaded"] = run.checks[0][1]
    return run


def read_pedidos(spark: SparkSession, run: FeedRun) -> DataFrame:
    return read_table(spark, run.path(PEDIDOS), run.pedidos_schema)


def read_resumen(spark: SparkSession, run: FeedRun) -> DataFrame:
    return read_table(spark, run.path(RESUMEN_CATEGORIA), run.summary_schema)


def fresh_run(spark: SparkSession, source_dir: str, variant: str = "daily", **kwargs) -> FeedRun:
    """Run a feed job on the record tables into a new folder below the checkpoint root."""
    posts, users = read_feeds(spark, source_dir)
    return run_feed_job(spark, posts, users, new_run_dir(spark, f"feed-{variant}"), variant, **kwargs)


# --- queries ----------------------------------------------------------------


def feed_daily_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_pedidos(spark, fresh_run(spark, source_dir))


def feed_daily_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_resumen(spark, fresh_run(spark, source_dir))


def feed_daily_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.createDataFrame(fresh_run(spark, source_dir).checks, schemas.CHECK_RESULT)


def feed_full_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_pedidos(spark, fresh_run(spark, source_dir, "full"))


def feed_full_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_resumen(spark, fresh_run(spark, source_dir, "full"))


def feed_full_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.createDataFrame(fresh_run(spark, source_dir, "full").checks, schemas.CHECK_RESULT)


def feed_seeded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded orders; the number of posts rejected for want of an id is observed as ``rejected_posts``."""
    posts = read_source(spark, source_dir, "feed_posts")
    return orders.seeded_orders(posts.observe("rejected_posts", F.count_if(F.col("id").isNull()).alias("rows")))


def _distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    posts = read_source(spark, source_dir, "feed_posts")
    return orders.accepted_posts(posts).select(F.col("id").alias("order_id")).distinct()


def seeded_choice_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.seeded_choice_columns(_distinct_keys(spark, source_dir))


def seeded_weighted_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.seeded_weighted_columns(_distinct_keys(spark, source_dir))


def seeded_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.seeded_numeric_columns(_distinct_keys(spark, source_dir))


def feed_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_keys(read_source(spark, source_dir, "feed_posts"))


def feed_user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.user_dimension(read_source(spark, source_dir, "feed_users"))


def feed_unmatched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.unmatched_orders(*read_feeds(spark, source_dir))


def feed_duplicate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.duplicate_users(read_source(spark, source_dir, "feed_users"))


def feed_repeated_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.repeated_posts(read_source(spark, source_dir, "feed_posts"))


def feed_snapshot_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job's joined orders handed to the load stage as a JSON snapshot."""
    pedidos = read_pedidos(spark, fresh_run(spark, source_dir))
    return snapshot.round_trip(spark, pedidos, new_run_dir(spark, "snapshot"))


def feed_control_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.control_total(read_pedidos(spark, fresh_run(spark, source_dir)))


def feed_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fresh_run(spark, source_dir)
    stages = ("posts_extracted", "users_extracted", "transformed", "loaded")
    rows = summaries.row_counts({k: run.counts[k] for k in stages})
    return spark.createDataFrame(rows, "stage string, row_count bigint")
