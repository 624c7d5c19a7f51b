"""The order store shuffles narrow rows only, in partitions that a task can sort."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from mercado import schemas
from mercado.operators import marked_rows, orders
from mercado.plans import changes as change_plan
from mercado.runtime import new_run_dir
from mercado.streaming.changes import start_change_merge
from mercado.streaming.runner import read_stream

D, T, P = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 10, 0), decimal.Decimal("5.00")


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def shuffled(plan: str) -> list[set[str]]:
    """The columns of every shuffle in a formatted plan."""
    found = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]$", plan, re.M)
    return [set(re.sub(r"#\d+L?", "", columns).split(", ")) for columns in found]


@pytest.fixture(scope="module")
def dims(spark):
    customers = spark.createDataFrame([(1, "Ana", "ana@example.com", "Cali")], schemas.SHOP_CUSTOMERS)
    products = spark.createDataFrame([(1, "Mouse", "Periféricos", decimal.Decimal("10.00"))], schemas.SHOP_PRODUCTS)
    return customers, products


@pytest.fixture(scope="module")
def store(spark, dims):
    """Three orders, of which a batch changes one."""
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, spark.createDataFrame([(i, 1, 1, 1, P, D, "entregado") for i in range(3)], schemas.SHOP_ORDERS), *dims)
    log = spark.createDataFrame([(1, "update", T, T, 1, 1, 1, 4, P, D, "pendiente")], schemas.ORDER_CHANGES)
    change_plan.apply_changes(spark, store, log, *dims)
    return store


def test_marked_rows_are_left_out_and_no_others(spark):
    rows = spark.range(0, 30_000, 1, 3).select("id", (F.col("id") % 2 + 1).alias("turn"), F.monotonically_increasing_id().alias("place"))
    rows = rows.localCheckpoint()
    marked = rows.where("id % 7 = 0 or place % 64 = 63")
    want = rows.where("not (id % 7 = 0 or place % 64 = 63)")
    got = marked_rows.without(rows, marked)
    assert got.columns == rows.columns
    assert sorted(got.collect()) == sorted(want.collect())
    assert marked_rows.without(rows, rows.where("false")).count() == 30_000


def test_clean_rows_are_read_without_a_shuffle_of_their_own(spark, store, capsys):
    clean = change_plan.read_orders_clean(spark, store)
    assert sorted((r["order_id"], r["quantity"]) for r in clean.collect()) == [(0, 1), (1, 4), (2, 1)]
    moved = shuffled(plan_text(clean, capsys))
    assert moved and all(columns <= {"order_id", "applied_seq", "turn", "batch", "place", "chunk", "_groupingexpression", "bit_or", "buf"} for columns in moved), moved


def test_names_and_addresses_join_last(spark, dims, capsys):
    orders_df = spark.createDataFrame([(1, 1, 1, 1, P, D, "entregado")], schemas.SHOP_ORDERS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = shuffled(plan_text(orders.extract_order_detail(orders_df, *dims), capsys))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(moved) == 4 and not any({"email", "quantity"} <= columns for columns in moved), moved


def test_summaries_look_up_the_parts_of_changed_orders_only(spark, store, capsys):
    generation = change_plan._generation(spark, store)
    base, batch = (b["name"] for b in change_plan._batches(spark, generation))
    change = change_plan._change_in_shares(spark, generation, [base], batch)
    assert sorted(tuple(r)[1:] for r in change.collect()) == [("Cali", 0, 2850, 0), ("Periféricos", 0, 2850, 0)]
    moved = [columns for columns in shuffled(plan_text(change, capsys)) if "order_id" in columns]
    assert moved and all(columns <= {"order_id", "applied_seq", "turn", "category", "city", "total"} for columns in moved), moved


def test_a_batch_reads_its_changes_once(spark, dims):
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, spark.createDataFrame([(1, 1, 1, 1, P, D, "entregado")], schemas.SHOP_ORDERS), *dims)
    log = spark.createDataFrame([(i, "update", T, T, 1, 1, 1, i, P, D, "pendiente") for i in range(1, 51)], schemas.ORDER_CHANGES)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    change_plan.apply_changes(spark, store, log.mapInArrow(counted, schemas.ORDER_CHANGES), *dims)
    assert [tuple(r) for r in change_plan.read_summary_by_city(spark, store).collect()] == [("Cali", 1, 475.0)]
    assert read.value == 50


def assert_versions_are_sorted_after_their_shuffle(plan: str) -> None:
    """A task that scans files gets many more order versions than one that reads a shuffle."""
    tree = plan.split("\n\n")[0]
    above, below = tree.split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below, tree


def test_merged_orders_are_sorted_after_their_shuffle(spark, store, capsys):
    merged = change_plan.read_orders(spark, store)
    assert_versions_are_sorted_after_their_shuffle(plan_text(merged, capsys))
    assert sorted((r["order_id"], r["quantity"]) for r in merged.collect()) == [(0, 1), (1, 4), (2, 1)]


def test_streamed_orders_are_sorted_after_their_shuffle(spark, tmp_path, capsys):
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, spark.createDataFrame([(1, 1, 1, 1, P, D, "entregado")], schemas.SHOP_ORDERS))
    landing = str(tmp_path / "changes")
    for seq in (2, 1):
        log = spark.createDataFrame([(seq, "update", T, T, 1, 1, 1, 10 * seq, P, D, "pendiente")], schemas.ORDER_CHANGES)
        log.coalesce(1).write.mode("append").parquet(landing)
        start_change_merge(spark, read_stream(spark, landing, schemas.ORDER_CHANGES, 1), store, str(tmp_path / "checkpoint"))
    merged = change_plan.read_orders(spark, store)
    assert_versions_are_sorted_after_their_shuffle(plan_text(merged, capsys))
    assert [r["quantity"] for r in merged.collect()] == [20]


def test_a_sieve_keeps_all_wanted_keys(spark):
    keys = [0, 1, 63, 64, 4095, 4096, 123_456_789, 2**40 + 5, -3]
    rows = spark.createDataFrame([(k, turn) for k in [*keys, 2, 4097, 5_000_000, None] for turn in (1, 2)], "order_id long, turn long")
    wanted = spark.createDataFrame([(k,) for k in [*keys, keys[0], None]], "order_id long")
    assert sorted(marked_rows.sieve(rows, wanted, "order_id").collect()) == sorted((k, turn) for k in keys for turn in (1, 2))
    far = spark.createDataFrame([(1 + marked_rows.SIEVE_MARKS, 1)], "order_id long, turn long")
    assert marked_rows.sieve(far, wanted, "order_id").count() == 1
    assert marked_rows.sieve(rows, wanted.where("false"), "order_id").count() == 0


def shuffled_unsieved(plan: str, column: str) -> list[str]:
    """The shuffles of ``column`` that no sieve comes before; fails if it is never shuffled."""
    tree = plan.split("\n\n")[0]
    found = [k for k, columns in re.findall(r"^\((\d+)\) Exchange\s*\nInput \[\d+\]: \[(.*)\]$", plan, re.M) if re.search(rf"\b{column}#", columns) and "order_id#" in columns]
    assert found, plan
    return [k for k in found if "BroadcastHashJoin" not in re.split(rf"\bExchange \({k}\)", tree)[1].split("Exchange")[0]]


def plan_of_change(spark, store, capsys) -> str:
    """How the summaries' change is computed when tables are too large to be sent to every task."""
    generation = change_plan._generation(spark, store)
    base, batch = (b["name"] for b in change_plan._batches(spark, generation))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_text(change_plan._change_in_shares(spark, generation, [base], batch), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_summaries_shuffle_the_parts_of_changed_orders_only(spark, store, capsys):
    assert shuffled_unsieved(plan_of_change(spark, store, capsys), "category") == []


def test_summaries_shuffle_the_versions_of_changed_orders_only(spark, store, capsys):
    assert shuffled_unsieved(plan_of_change(spark, store, capsys), "applied_seq") == []
