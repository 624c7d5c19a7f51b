"""Change-log merge: order independence, idempotence and tombstones."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from mercado import schemas
from mercado.operators import summaries
from mercado.plans import changes as change_plan
from mercado.plans import changes_sql
from mercado.runtime import new_run_dir
from mercado.sources.tables import read_source, table_path

D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 1, 1, 10, 0)
P = decimal.Decimal("5.00")


def change(seq, op, order_id, qty=1, status="pendiente"):
    image = (None,) * 6 if op == "delete" else (1, 1, qty, P, D, status)
    return (seq, op, T, T, order_id, *image)


def store_with(spark, orders_rows):
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, spark.createDataFrame(orders_rows, schemas.SHOP_ORDERS))
    return store


def live(spark, store):
    return sorted(tuple(r) for r in change_plan.read_orders(spark, store).collect())


def test_late_update_never_undoes_a_newer_delete(spark):
    store = store_with(spark, [(1, 1, 1, 1, P, D, "entregado"), (2, 1, 1, 1, P, D, "entregado")])
    log = spark.createDataFrame([change(10, "delete", 1), change(20, "update", 2, qty=3)], schemas.ORDER_CHANGES)
    change_plan.apply_changes(spark, store, log)
    # Arrives later, but committed before the delete and before the update.
    late = spark.createDataFrame([change(5, "update", 1, qty=9), change(15, "update", 2, qty=7)], schemas.ORDER_CHANGES)
    change_plan.apply_changes(spark, store, late)
    assert live(spark, store) == [(2, 1, 1, 3, P, D, "pendiente")]


def test_reinsert_after_delete_and_repeated_batches(spark):
    store = store_with(spark, [(1, 1, 1, 1, P, D, "entregado")])
    log = spark.createDataFrame(
        [change(1, "delete", 1), change(2, "insert", 1, qty=4), change(2, "insert", 1, qty=4), change(3, "insert", 9)],
        schemas.ORDER_CHANGES,
    )
    change_plan.apply_changes(spark, store, log)
    first = live(spark, store)
    change_plan.apply_changes(spark, store, log)
    assert live(spark, store) == first == [(1, 1, 1, 4, P, D, "pendiente"), (9, 1, 1, 1, P, D, "pendiente")]


def test_batches_in_any_order_equal_the_whole_log(spark, odd_dir):
    orders_df = read_source(spark, odd_dir, "shop_orders")
    log = read_source(spark, odd_dir, "order_changes")
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, orders_df)
    part = F.pmod(F.xxhash64("change_seq", F.lit(3)), F.lit(3))
    for i in (2, 0, 1):
        change_plan.apply_changes(spark, store, log.where(part == i))
    assert_same_rows(
        change_plan.read_orders(spark, store).toPandas(),
        duckdb_result(odd_dir, changes_sql.ORDER_CHANGES_MERGE),
    )


def test_incremental_clean_rows_equal_a_full_rebuild(spark, odd_dir):
    store = change_plan.run_incremental(spark, odd_dir, change_plan.OrderStore(new_run_dir(spark, "inc")))
    got = change_plan.read_orders_clean(spark, store).drop("processed_at").toPandas()
    want = change_plan.relational_orders_from_log(spark, odd_dir).drop("processed_at").toPandas()
    assert_same_rows(got, want)


def test_deleted_orders_leave_the_derived_rows(spark):
    customers = spark.createDataFrame(
        [(1, "Ana", "ana@example.com", "Cali")], "customer_id bigint, name string, email string, city string"
    )
    products = spark.createDataFrame(
        [(1, "Mouse", "Periféricos", decimal.Decimal("10.00"))],
        "product_id bigint, name string, category string, price decimal(10,2)",
    )
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    orders_df = spark.createDataFrame([(1, 1, 1, 2, P, D, "entregado"), (2, 1, 1, 1, P, D, "entregado")], schemas.SHOP_ORDERS)
    change_plan.bootstrap(spark, store, orders_df, customers, products)
    log = spark.createDataFrame([change(5, "delete", 1)], schemas.ORDER_CHANGES)
    change_plan.apply_changes(spark, store, log, customers, products)
    assert [r["order_id"] for r in change_plan.read_orders_clean(spark, store).collect()] == [2]
    by_city = [tuple(r) for r in change_plan.read_summary_by_city(spark, store).collect()]
    assert by_city == [("Cali", 1, 9.5)]
    by_category = [tuple(r) for r in change_plan.read_summary_by_category(spark, store).collect()]
    assert by_category == [("Periféricos", 1, 9.5, 9.5)]
    change_plan.apply_changes(spark, store, spark.createDataFrame([change(6, "delete", 2)], schemas.ORDER_CHANGES), customers, products)
    assert change_plan.read_orders_clean(spark, store).count() == 0
    assert change_plan.read_summary_by_city(spark, store).count() == 0


def test_a_stop_before_the_commit_and_a_second_load_change_nothing(spark, monkeypatch):
    rows = [(i, 1, 1, 1, P, D, "entregado") for i in range(20)]
    store = store_with(spark, rows)
    change_plan.apply_changes(spark, store, spark.createDataFrame([change(1, "delete", 3)], schemas.ORDER_CHANGES))
    before = live(spark, store)
    assert len(before) == 19

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(change_plan.published, "switch_version", stopped)
        with pytest.raises(KeyboardInterrupt):
            change_plan.bootstrap(spark, store, spark.createDataFrame(rows, schemas.SHOP_ORDERS))
    assert live(spark, store) == before
    change_plan.bootstrap(spark, store, spark.createDataFrame(rows, schemas.SHOP_ORDERS))
    assert live(spark, store) == sorted(rows)


def landed(spark, folder, odd_dir):
    """The odd tables in a folder of their own, whose log can grow."""
    for name in ("shop_orders", "shop_customers", "shop_products", "order_changes"):
        read_source(spark, odd_dir, name).write.parquet(table_path(folder, name))
    return folder


def test_a_second_run_appends_only_what_arrived_since(spark, tmp_path, odd_dir):
    source = landed(spark, str(tmp_path / "shop"), odd_dir)
    log = read_source(spark, odd_dir, "order_changes")
    store = change_plan.run_incremental(spark, source, change_plan.OrderStore(str(tmp_path / "store")))
    # Arrives last, though its number is lower than those already merged.
    late = (-5, "insert", T, dt.datetime(2100, 1, 1), 10**9, 1, 1, 1, P, D, "pendiente")
    spark.createDataFrame([late], schemas.ORDER_CHANGES).write.mode("append").parquet(table_path(source, "order_changes"))
    change_plan.run_incremental(spark, source, store)
    again = log.where(F.col("received_at").isNull() | (F.col("received_at") == log.agg(F.max("received_at")).first()[0]))
    batches = change_plan._batches(spark, change_plan._generation(spark, store))
    assert len(batches) == 3 and batches[-1]["rows"] <= again.count() + 1
    assert change_plan.read_orders(spark, store).where("order_id = 1000000000").count() == 1


def assert_summaries_equal_a_recount(spark, store):
    clean = change_plan.read_orders_clean(spark, store)
    by_category, by_city = change_plan.read_summary_by_category(spark, store), change_plan.read_summary_by_city(spark, store)
    assert_same_rows(by_category.toPandas(), summaries.summary_by_category(clean).toPandas())
    assert_same_rows(by_city.toPandas(), summaries.summary_by_city(clean).toPandas())


def test_stored_summaries_follow_every_batch_and_survive_a_stop(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(change_plan, "ORDERS_PER_SLOT", 3000)
    dims = [read_source(spark, odd_dir, name) for name in ("shop_customers", "shop_products")]
    log = read_source(spark, odd_dir, "order_changes")
    part = F.pmod(F.xxhash64("change_seq", F.lit(5)), F.lit(3))
    store = change_plan.OrderStore(new_run_dir(spark, "test-store"))
    change_plan.bootstrap(spark, store, read_source(spark, odd_dir, "shop_orders"), *dims)
    assert_summaries_equal_a_recount(spark, store)

    def stopped(*_):
        raise KeyboardInterrupt

    for i in (1, 0, 2):
        before = sorted(change_plan.read_shares(spark, store).collect(), key=repr)
        with monkeypatch.context() as patched:
            patched.setattr(change_plan.published, "append_log", stopped)
            with pytest.raises(KeyboardInterrupt):
                change_plan.apply_changes(spark, store, log.where(part == i), *dims)
        assert sorted(change_plan.read_shares(spark, store).collect(), key=repr) == before
        change_plan.apply_changes(spark, store, log.where(part == i), *dims)
        assert_summaries_equal_a_recount(spark, store)
    before = sorted(change_plan.read_shares(spark, store).collect(), key=repr)
    change_plan.apply_changes(spark, store, log, *dims)
    assert sorted(change_plan.read_shares(spark, store).collect(), key=repr) == before
    assert_same_rows(change_plan.read_summary_by_category(spark, store).toPandas(), duckdb_result(odd_dir, changes_sql.SUMMARY_BY_CATEGORY))


def test_a_batch_looks_up_only_the_ranges_of_its_orders(spark, monkeypatch, capsys):
    monkeypatch.setattr(change_plan, "ORDERS_PER_SLOT", 10)
    store = store_with(spark, [(i, 1, 1, 1, P, D, "entregado") for i in range(40)])
    change_plan.apply_changes(spark, store, spark.createDataFrame([change(1, "update", 25)], schemas.ORDER_CHANGES))
    generation = change_plan._generation(spark, store)
    base, batch = (b["name"] for b in change_plan._batches(spark, generation))
    change_plan._change_in_shares(spark, generation, [base], batch).explain()
    assert re.search(r"PartitionFilters: \[[^]]*slot#\d+L (=|IN) \(?2\)?\]", capsys.readouterr().out)


def test_compaction_keeps_the_newest_versions(spark):
    store = store_with(spark, [(1, 1, 1, 1, P, D, "entregado"), (2, 1, 1, 1, P, D, "entregado")])
    for seq in range(1, 4):
        change_plan.apply_changes(spark, store, spark.createDataFrame([change(seq, "update", 1, qty=seq)], schemas.ORDER_CHANGES))
    before = live(spark, store)
    assert change_plan.compact_if_grown(spark, store) and not change_plan.compact_if_grown(spark, store)
    assert live(spark, store) == before == [(1, 1, 1, 3, P, D, "pendiente"), (2, 1, 1, 1, P, D, "entregado")]
