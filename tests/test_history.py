"""The history of orders: periods that join, deletes between them, and orders with most of all changes."""

from __future__ import annotations

import datetime as dt
import decimal

from compare import assert_same_rows, duckdb_result
from mercado import schemas
from mercado.operators import changes
from mercado.plans import history, history_sql
from mercado.plans import changes as change_plan
from mercado.sources.published import read_published

P = decimal.Decimal("5.00")
D = dt.date(2024, 1, 1)


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_states_follow_the_sequence_numbers(spark):
    orders = spark.createDataFrame([(1, 1, 1, 1, P, D, "new"), (2, 1, 1, 1, P, D, "new")], schemas.SHOP_ORDERS)
    image = lambda status: (1, 1, 2, P, D, status)
    rows = [
        (7, "update", at(3), at(9), 1, *image("paid")),
        (5, "update", at(4), at(1), 1, *image("sent")),  # an earlier change with a later time
        (7, "update", at(3), at(9), 1, *image("paid")),  # delivered again
        (8, "delete", at(5), at(5), 1, *[None] * 6),
        (9, "insert", at(6), at(6), 1, *image("back")),
        (6, "insert", at(2), at(2), 3, *image("new")),
    ]
    got = changes.order_states(orders, spark.createDataFrame(rows, schemas.ORDER_CHANGES))
    assert sorted((r.order_id, r.version, r.valid_from, r.valid_to, r.status) for r in got.collect()) == [
        (1, 0, None, at(4), "new"),
        (1, 1, at(4), at(3), "sent"),
        (1, 2, at(3), at(5), "paid"),
        (1, 4, at(6), None, "back"),
        (2, 0, None, None, "new"),
        (3, 1, at(2), None, "new"),
    ]


def test_pieces_of_the_log_join_up_and_a_rerun_replaces(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "CHANGES_PER_PIECE", 150)
    for _ in range(2):
        history.publish_order_history(spark, odd_dir, str(tmp_path))
    got = read_published(spark, str(tmp_path), history.ORDER_HISTORY)
    assert_same_rows(got.toPandas(), duckdb_result(odd_dir, history_sql.ORDER_HISTORY))
    # The states that still hold are the merged orders.
    now = got.where("valid_to is null").select(*changes.ORDER_COLUMNS)
    assert_same_rows(now.toPandas(), change_plan.order_changes_merge(spark, odd_dir).toPandas())


def test_empty_log(spark):
    orders = spark.createDataFrame([(1, 1, 1, 1, P, D, "new")], schemas.SHOP_ORDERS)
    got = changes.order_states(orders, spark.createDataFrame([], schemas.ORDER_CHANGES)).collect()
    assert [(r.version, r.valid_to) for r in got] == [(0, None)]
