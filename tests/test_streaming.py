"""Streaming jobs over a landing folder that receives the source table in several files.

Each job runs one file per micro-batch, is stopped after part of the files
and restarted on the same checkpoint after the rest land; the final tables
must equal the batch jobs' results, with nothing lost or repeated.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_result
from mercado import schemas
from mercado.plans import changes as change_plan
from mercado.plans import changes_sql, feed_sql
from mercado.sources.tables import read_source, read_table, table_path
from mercado.streaming import changes as stream_changes
from mercado.streaming import feed as stream_feed
from mercado.streaming.runner import read_stream


def land_in_parts(source: str, landing, parts: int, first: int, last: int) -> None:
    """Write rows of ``source`` split into ``parts`` files; land files ``first..last-1``."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    landing.mkdir(exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), str(landing / f"part-{i:03d}.parquet"))


def test_feed_orders_resume_after_restart(spark, odd_dir, tmp_path):
    landing = tmp_path / "posts"
    users = read_source(spark, odd_dir, "feed_users")
    pedidos, checkpoint = str(tmp_path / "pedidos"), str(tmp_path / "cp")
    land_in_parts(table_path(odd_dir, "feed_posts"), landing, 4, 0, 2)
    stream_feed.start_feed_orders(read_stream(spark, str(landing), schemas.FEED_POSTS, 1), users, pedidos, checkpoint)
    land_in_parts(table_path(odd_dir, "feed_posts"), landing, 4, 2, 4)
    stream_feed.start_feed_orders(read_stream(spark, str(landing), schemas.FEED_POSTS, 1), users, pedidos, checkpoint)
    # A third run with nothing new changes nothing.
    stream_feed.start_feed_orders(read_stream(spark, str(landing), schemas.FEED_POSTS, 1), users, pedidos, checkpoint)
    got = read_table(spark, pedidos, schemas.PEDIDOS).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, feed_sql.PEDIDOS))

    summary = str(tmp_path / "summary")
    stream_feed.start_category_totals(spark, pedidos, summary, str(tmp_path / "cp-summary"))
    got = read_table(spark, summary).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, feed_sql.DAILY_CATEGORY_SUMMARY))


def test_payload_decode_by_batches_equals_batch_decode(spark, odd_dir, tmp_path):
    from mercado.plans import payloads as payload_plan

    landing = tmp_path / "payloads"
    land_in_parts(table_path(odd_dir, "feed_payloads"), landing, 5, 0, 5)
    posts, quarantine = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    stream = read_stream(spark, str(landing), schemas.FEED_PAYLOADS, 1)
    stream_feed.start_payload_decode(stream, posts, quarantine, str(tmp_path / "cp"))
    columns = [c.split(" ")[0] for c in payload_plan.POSTS_SCHEMA.split(", ")]
    got = read_table(spark, posts).select(*columns).toPandas()
    want = payload_plan.feed_payload_posts(spark, odd_dir).toPandas()
    assert_same_rows(got, want)
    q_columns = [c.split(" ")[0] for c in payload_plan.QUARANTINE_SCHEMA.split(", ")]
    got_q = read_table(spark, quarantine).select(*q_columns).toPandas()
    assert_same_rows(got_q, payload_plan.feed_payload_quarantine(spark, odd_dir).toPandas())


@pytest.fixture()
def change_landing(odd_dir, tmp_path):
    """The change log landed in six files, the first three before the first run."""
    landing = tmp_path / "changes"
    source = table_path(odd_dir, "order_changes")
    land_in_parts(source, landing, 6, 0, 3)
    return landing, lambda: land_in_parts(source, landing, 6, 3, 6)


def test_change_merge_resumes_and_matches_merge(spark, odd_dir, tmp_path, change_landing):
    landing, land_rest = change_landing
    store = change_plan.stream_ready_store(spark, odd_dir, derived=True)
    customers = read_source(spark, odd_dir, "shop_customers")
    products = read_source(spark, odd_dir, "shop_products")
    checkpoint = str(tmp_path / "cp")

    def run():
        stream = read_stream(spark, str(landing), schemas.ORDER_CHANGES, 1)
        stream_changes.start_change_merge(spark, stream, store, checkpoint, customers, products)

    run()
    land_rest()
    run()
    assert_same_rows(
        change_plan.read_orders(spark, store).toPandas(),
        duckdb_result(odd_dir, changes_sql.ORDER_CHANGES_MERGE),
    )
    assert_same_rows(
        change_plan.read_summary_by_category(spark, store).toPandas(),
        duckdb_result(odd_dir, changes_sql.SUMMARY_BY_CATEGORY),
    )
    assert_same_rows(
        change_plan.read_summary_by_city(spark, store).toPandas(),
        duckdb_result(odd_dir, changes_sql.SUMMARY_BY_CITY),
    )
    clean = change_plan.read_orders_clean(spark, store).drop("processed_at").toPandas()
    full = change_plan.relational_orders_from_log(spark, odd_dir).drop("processed_at").toPandas()
    assert_same_rows(clean, full)


def test_change_dedup_across_batches(spark, odd_dir, tmp_path, change_landing):
    landing, land_rest = change_landing
    out, checkpoint = str(tmp_path / "dedup"), str(tmp_path / "cp")

    def run():
        stream_changes.start_change_dedup(read_stream(spark, str(landing), schemas.ORDER_CHANGES, 1), out, checkpoint)

    run()
    land_rest()
    run()
    got = read_table(spark, out, schemas.ORDER_CHANGES).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, changes_sql.CHANGE_DEDUP))


def test_daily_revenue_closes_days_behind_the_watermark(spark, odd_dir, tmp_path, change_landing):
    landing, land_rest = change_landing
    land_rest()
    out = str(tmp_path / "daily")
    stream_changes.start_daily_revenue(
        read_stream(spark, str(landing), schemas.ORDER_CHANGES, 1),
        read_source(spark, odd_dir, "shop_customers"),
        read_source(spark, odd_dir, "shop_products"),
        out,
        str(tmp_path / "cp"),
    )
    got = read_table(spark, out).toPandas()
    assert list(got.columns) == ["commit_day", "changes", "priced_changes", "revenue"]
    assert got["commit_day"].is_unique
    assert (got["priced_changes"] <= got["changes"]).all()
    # Every emitted day is closed: no later change may reach it, so each day's
    # count is at most the distinct changes committed that day.
    per_day = duckdb_result(
        odd_dir,
        "SELECT changed_at::DATE AS commit_day, count(DISTINCT change_seq) AS n FROM order_changes GROUP BY 1",
    )
    bound = dict(zip(per_day["commit_day"].dt.date, per_day["n"]))
    for day, n in zip(got["commit_day"], got["changes"]):
        assert n <= bound[day]


def test_watermark_drops_changes_older_than_the_closed_days(spark, tmp_path):
    import datetime as dt
    import decimal

    landing = tmp_path / "late"
    landing.mkdir()
    price = decimal.Decimal("10.00")

    def row(seq, day, hour=12, op="insert", product=1):
        at = dt.datetime(2024, 1, day, hour)
        return (seq, op, at, at, seq, 1, product, 2, decimal.Decimal("0.00"), at.date(), "entregado")

    # Made-up change files, landing in this order: day 10; day 12; a change
    # from day 1, older than the watermark by then (late rows are compared with
    # the watermark of the batch before); day 20, which closes days 10 and 12.
    files = [
        [row(1, 10), row(2, 10, 13), row(2, 10, 13), row(3, 10, 14, "delete")],
        [row(5, 12, product=9)],
        [row(4, 1)],
        [row(6, 20)],
    ]
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, schemas.ORDER_CHANGES)
        path = landing / f"part-{i}.parquet"
        pq.write_table(df.toArrow(), str(path))
        # The file source takes files in modification-time order.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    customers = spark.createDataFrame([(1, "Ana", "a@example.com", "Cali")], schemas.SHOP_CUSTOMERS)
    products = spark.createDataFrame([(1, "Mouse", "Periféricos", price)], schemas.SHOP_PRODUCTS)
    out = str(tmp_path / "daily")
    stream_changes.start_daily_revenue(
        read_stream(spark, str(landing), schemas.ORDER_CHANGES, 1), customers, products, out, str(tmp_path / "cp")
    )
    got = sorted(tuple(r) for r in read_table(spark, out).collect())
    # Day 10: three distinct changes, two priced at 2 x 10.00; day 12: an unknown
    # product, so not priced; day 1 came too late; day 20 is still open.
    assert got == [(dt.date(2024, 1, 10), 3, 2, 40.0), (dt.date(2024, 1, 12), 1, 0, 0.0)]
