"""The relational job: star-join the shop relations into ``orders_clean`` and summaries.

1. extract and transform: orders ⋈ customers ⋈ products, priced, with segment and calendar
   fields, written once into the folder of a new version and counted on the way;
2. load: both summaries from the written rows, then all checks, then the switch to the new
   version.  Until then readers see the earlier tables (:mod:`mercado.sources.published`);
3. validate: the published ``orders_clean`` is checked again.

The module also holds the report queries; each takes ``(spark, source_dir)``
and returns a DataFrame.  Queries about the job's run (its checks, counts and
published tables) run the job; queries that only aggregate ``orders_clean``
plan it lazily over the sources (:func:`clean_plan`), one job and one
shuffle each.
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
from mercado.sources import jdbc, published, snapshot
from mercado.sources.tables import read_source, read_table, replace_table

ORDERS_CLEAN = "orders_clean"
SUMMARY_BY_CATEGORY = "summary_by_category"
SUMMARY_BY_CITY = "summary_by_city"


@dataclass
class RelationalRun:
    """Where a run of the relational job wrote its tables, and what it counted."""

    target_dir: str
    now: dt.datetime
    folder: str
    counts: dict[str, int] = field(default_factory=dict)
    checks: list[tuple[str, int, bool]] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def read_relations(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three source relations with their declared schemas."""
    return (
        read_source(spark, source_dir, "shop_orders"),
        read_source(spark, source_dir, "shop_customers"),
        read_source(spark, source_dir, "shop_products"),
    )


def run_relational_job(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    now: dt.datetime | None = None,
    check_negative: bool = False,
    database: tuple[str, dict[str, str]] | None = None,
    database_writers: int | None = None,
) -> RelationalRun:
    """Run extract, transform, load and validate; return the run's locations and counts.

    ``now`` is read once from the clock unless given, so every row of a run
    carries the same ``processed_at``.  With ``database`` given as
    ``(jdbc_url, options)``, the load also replaces the three tables of the
    same names in that database, over at most ``database_writers`` connections
    at once.
    """
    run = RelationalRun(target_dir, now or read_clock(), published.new_version(target_dir))
    rows = F.count(F.lit(1)).alias("rows")

    # extract and transform
    extracted, transformed = Observation(), Observation()
    detail = orders.extract_order_detail(*read_relations(spark, source_dir)).observe(extracted, rows)
    replace_table(orders.price_orders(detail, run.now).observe(transformed, rows), run.path(ORDERS_CLEAN))
    clean = read_orders_clean(spark, run)
    names = [checks.NOT_EMPTY] + ([checks.NO_NEGATIVE_TOTAL] if check_negative else [])
    checks.enforce(checks.run_checks(clean, names), "relational transform")
    run.counts = {"extracted": extracted.get["rows"], "transformed": transformed.get["rows"]}

    # load
    replace_table(summaries.summary_by_category(clean), run.path(SUMMARY_BY_CATEGORY))
    replace_table(summaries.summary_by_city(clean), run.path(SUMMARY_BY_CITY))
    published.switch_version(spark, target_dir, run.folder)
    if database is not None:
        url, options = database
        tables = {name: published.read_published(spark, target_dir, name) for name in (ORDERS_CLEAN, SUMMARY_BY_CATEGORY, SUMMARY_BY_CITY)}
        jdbc.load_relational_outputs(tables, url, options, database_writers)
        from_db = jdbc.read_db_table(spark, url, ORDERS_CLEAN, options)
        checks.enforce(checks.run_checks(from_db, [checks.NOT_EMPTY]), "relational database load")

    # validate the table as readers see it
    loaded = published.read_published(spark, target_dir, ORDERS_CLEAN)
    run.checks = checks.enforce(checks.run_checks(loaded, names), "relational load")
    run.counts["loaded"] = run.checks[0][1]
    return run


def read_orders_clean(spark: SparkSession, run: RelationalRun) -> DataFrame:
    return read_table(spark, run.path(ORDERS_CLEAN), schemas.ORDERS_CLEAN)


def fresh_run(spark: SparkSession, source_dir: str, **kwargs) -> RelationalRun:
    """Run the relational job into a new folder below the checkpoint root."""
    return run_relational_job(spark, source_dir, new_run_dir(spark, "relational"), **kwargs)


# --- queries over the job's outputs -----------------------------------------


def relational_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """``orders_clean`` as published by a run of the job."""
    return read_orders_clean(spark, fresh_run(spark, source_dir))


def relational_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined order detail, handed on as a typed table."""
    path = new_run_dir(spark, "order-detail")
    replace_table(orders.extract_order_detail(*read_relations(spark, source_dir)), path)
    return read_table(spark, path, schemas.ORDER_DETAIL)


def clean_plan(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The ``orders_clean`` rows as one lazy plan over the sources, for queries that only aggregate them.

    Nothing is staged: Catalyst prunes each scan to the columns the query
    uses, pushes the join-key filters into the scans, and plans the star
    join and the partial aggregation in one job.
    """
    return orders.build_orders_clean(*read_relations(spark, source_dir), now or read_clock())


def relational_summary_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category summary alone, published as its own table."""
    summary = summaries.summary_by_category(clean_plan(spark, source_dir))
    return published.publish_table(summary, new_run_dir(spark, "summaries"), SUMMARY_BY_CATEGORY)


def relational_summary_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city summary alone, published as its own table."""
    summary = summaries.summary_by_city(clean_plan(spark, source_dir))
    return published.publish_table(summary, new_run_dir(spark, "summaries"), SUMMARY_BY_CITY)


def relational_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fresh_run(spark, source_dir)
    return spark.createDataFrame(run.checks[:1], schemas.CHECK_RESULT)


def relational_negative_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The optional no-negative-total check, reported without failing the job."""
    return checks.run_checks(clean_plan(spark, source_dir), [checks.NO_NEGATIVE_TOTAL])


def relational_negative_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.filter_negative_total(clean_plan(spark, source_dir)).select(
        "order_id", "quantity", "price", "discount_pct", "total"
    )


def relational_dropped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.dropped_orders(*read_relations(spark, source_dir))


def relational_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fresh_run(spark, source_dir)
    rows = summaries.row_counts({k: run.counts[k] for k in ("extracted", "transformed", "loaded")})
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def relational_control_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.control_total(clean_plan(spark, source_dir))


def relational_snapshot_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """``orders_clean`` written as a JSON snapshot and read back with its declared schema."""
    clean = read_orders_clean(spark, fresh_run(spark, source_dir))
    return snapshot.round_trip(spark, clean, new_run_dir(spark, "snapshot"))


def relational_city_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.city_category_revenue(clean_plan(spark, source_dir))


def relational_revenue_by_segment_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_by_segment_quarter(clean_plan(spark, source_dir))


def relational_revenue_by_year_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_by_year_month_category(clean_plan(spark, source_dir))


def relational_revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_by_status(clean_plan(spark, source_dir))


def relational_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the most revenue in orders_clean."""
    src_orders, customers, products = read_relations(spark, source_dir)
    priced = orders.price_orders_with_customer(src_orders, customers, products)
    return summaries.top_customers_by_revenue(priced, 10)


def order_calendar_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.calendar_fields(read_source(spark, source_dir, "shop_orders"))


def rounding_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.rounding_rules(orders.extract_order_detail(*read_relations(spark, source_dir)))


def total_formula_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.total_formula_comparison(
        orders.extract_order_detail(*read_relations(spark, source_dir))
    )


def approx_ticket_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.approx_ticket_quantiles(clean_plan(spark, source_dir))


def approx_distinct_customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.approx_distinct_customers_by_city(
        read_source(spark, source_dir, "shop_orders"),
        read_source(spark, source_dir, "shop_customers"),
    )
