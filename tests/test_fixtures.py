"""Small hand-built fixtures with known answers: thresholds, NULLs, ties and failing checks.

All names, emails and orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from mercado import functions as mf
from mercado import schemas
from mercado.operators import checks, summaries
from mercado.plans import feed, relational, report
from mercado.sources import published

D = decimal.Decimal

CUSTOMERS = [
    (1, "Ana", "ana@example.com", "Bogotá"),
    (2, "Luis", "luis@example.com", "Cali"),
    (3, "Sol", None, None),
    (4, "Noa", "noa@example.com", "Medellín"),
]
PRODUCTS = [
    (1, "Laptop", "Computadores", D("1000.00")),
    (2, "Monitor", "Pantallas", D("200.00")),
    (3, "Teclado", "Periféricos", D("199.99")),
    (4, "Mouse", "Periféricos", D("5.35")),
    (5, "Cable", None, D("222.22")),
    (6, "Audífonos", "Audio", None),
    (7, "Tablet", "Computadores", D("999.99")),
]


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


ORDERS = [
    (1, 1, 1, 1, D("0"), day("2024-01-15"), "completado"),
    (2, 1, 7, 1, D("0"), day("2024-03-31"), "cancelado"),
    (3, 2, 2, 1, D("0"), day("2024-04-01"), "completado"),
    (4, 2, 3, 1, D("0"), day("2024-02-29"), "pendiente"),
    (5, 2, 4, 1, D("50"), day("2024-12-31"), "completado"),
    (6, 3, 5, 1, D("10"), day("2024-07-01"), "completado"),
    (7, 1, 2, 1, None, None, "pendiente"),
    (8, 2, 6, 2, D("0"), day("2024-10-01"), "completado"),
    (9, 1, 2, 1, D("110"), day("2024-06-30"), "completado"),
    (10, 1, 1, 2, D("50"), day("2024-09-30"), "completado"),
    (11, 2, 4, 2, D("0"), day("2025-01-01"), None),
    (12, None, 1, 1, D("0"), day("2024-05-05"), "completado"),
    (13, 1, None, 1, D("0"), day("2024-05-06"), "completado"),
]

EXPECTED_CLEAN = [
    (1, 1000.00, "premium", 1, 1),
    (2, 999.99, "medium", 3, 1),
    (3, 200.00, "medium", 4, 2),
    (4, 199.99, "basic", 2, 1),
    (5, 2.68, "basic", 12, 4),
    (6, 200.00, "medium", 7, 3),
    (7, None, "basic", None, None),
    (8, None, "basic", 10, 4),
    (9, -20.00, "basic", 6, 2),
    (10, 1000.00, "premium", 9, 3),
    (11, 10.70, "basic", 1, 1),
]


@pytest.fixture()
def shop_dir(spark, tmp_path):
    folder = tmp_path / "shop"
    for name, rows in (("shop_customers", CUSTOMERS), ("shop_products", PRODUCTS), ("shop_orders", ORDERS)):
        spark.createDataFrame(rows, schemas.SOURCES[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_relational_job_on_the_edge_fixture(spark, shop_dir, tmp_path):
    run = relational.run_relational_job(spark, shop_dir, str(tmp_path / "out"))
    clean = relational.read_orders_clean(spark, run)
    got = sorted(tuple(r) for r in clean.select("order_id", "total", "segment", "month", "quarter").collect())
    assert got == EXPECTED_CLEAN
    assert run.counts == {"extracted": 11, "transformed": 11, "loaded": 11}
    by_category = sorted(tuple(r) for r in relational.relational_summary_by_category(spark, shop_dir).collect())
    assert by_category == [
        ("Audio", 1, 0.0, None),
        ("Computadores", 3, 2999.99, 1000.0),
        ("Pantallas", 3, 180.0, 90.0),
        ("Periféricos", 3, 213.37, 71.12),
    ]
    by_city = sorted(tuple(r) for r in relational.relational_summary_by_city(spark, shop_dir).collect())
    assert by_city == [("Bogotá", 5, 2979.99), ("Cali", 5, 413.37)]
    dropped = sorted(tuple(r) for r in relational.relational_dropped_orders(spark, shop_dir).collect())
    assert dropped == [(12, None, 1, "customer_null"), (13, 1, None, "product_null")]


def test_negative_total_fails_the_optional_check_and_keeps_old_tables(spark, shop_dir, tmp_path):
    target = str(tmp_path / "out")
    relational.run_relational_job(spark, shop_dir, target)
    with pytest.raises(checks.CheckFailed, match="no_negative_total"):
        relational.run_relational_job(spark, shop_dir, target, check_negative=True)
    # The failed run stopped before replacing anything.
    assert published.read_published(spark, target, "orders_clean").count() == 11
    got = [tuple(r) for r in relational.relational_negative_check(spark, shop_dir).collect()]
    assert got == [("no_negative_total", 1, False)]


def feed_tables(spark, posts, users):
    """Posts and users decoded from JSON records with the declared schemas."""
    lines = spark.sparkContext.parallelize

    def decode(records, schema):
        if not records:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(lines([json.dumps(r) for r in records]))

    return decode(posts, schemas.FEED_POSTS), decode(users, schemas.FEED_USERS)


POSTS = [
    {"id": 1, "userId": 1, "title": "ignored"},
    {"id": 2, "userId": 1},
    {"id": 3, "userId": 2},
    {"id": 4, "userId": 99},
    {"id": 5, "userId": None},
]
USERS = [
    {"id": 1, "name": "Ana", "email": "ana@example.com", "address": {"city": "ignored"}},
    {"id": 2, "name": "Luis", "email": "luis@example.com"},
    {"id": 2, "name": "Luis B", "email": "luisb@example.com"},
    {"id": 3, "name": "Sol", "email": "sol@example.com"},
]


def test_feed_job_on_the_fixture(spark, tmp_path):
    posts, users = feed_tables(spark, POSTS, USERS)
    target = str(tmp_path / "feed")
    run = feed.run_feed_job(spark, posts, users, target)
    pedidos = feed.read_pedidos(spark, run)
    rows = pedidos.collect()
    assert len(rows) == 6
    assert sorted(r["order_id"] for r in rows) == [1, 2, 3, 3, 4, 5]
    assert {(r["order_id"], r["nombre"], r["email"]) for r in rows if r["order_id"] in (4, 5)} == {
        (4, None, None),
        (5, None, None),
    }
    draws = {(r["order_id"], r["cantidad"], r["precio_unitario"]) for r in rows}
    assert draws == {(1, 3, 194.55), (2, 1, 959.9), (3, 1, 769.47), (4, 5, 495.64), (5, 2, 272.14)}

    # An empty posts feed fails the not-empty check and leaves the outputs in place.
    empty_posts, _ = feed_tables(spark, [], USERS)
    with pytest.raises(checks.CheckFailed, match="not_empty"):
        feed.run_feed_job(spark, empty_posts, users, target)
    assert feed.read_pedidos(spark, run).count() == 6


def test_null_user_id_matches_a_user_with_a_null_key(spark, tmp_path):
    posts, users = feed_tables(spark, POSTS, USERS + [{"id": None, "name": "Nadie", "email": "nadie@example.com"}])
    run = feed.run_feed_job(spark, posts, users, str(tmp_path / "feed"))
    order5 = [r for r in feed.read_pedidos(spark, run).collect() if r["order_id"] == 5]
    assert [(r["nombre"], r["email"]) for r in order5] == [("Nadie", "nadie@example.com")]


REPORT_ROWS = [
    (1, "Computadores", 1200.00, "completado", "Cali"),
    (2, "Audio", 50.25, "completado", "Bogotá"),
    (3, "Audio", 49.75, "cancelado", "Cali"),
    (4, "Pantallas", 300.00, "pendiente", "Cali"),
]


def report_pedidos(spark, rows):
    shaped = [(o, None, None, c, None, None, None, t, e, ci, None, None) for o, c, t, e, ci in rows]
    return spark.createDataFrame(shaped, schemas.PEDIDOS)


def test_report_on_the_fixture(spark):
    pedidos = report_pedidos(spark, REPORT_ROWS)
    resumen = summaries.feed_category_totals(pedidos)
    assert [tuple(r) for r in report.report_kpis(pedidos).collect()] == [(4, 1600.0, 400.0)]
    by_status = [tuple(r) for r in report.report_by_status(pedidos).orderBy("position").collect()]
    assert by_status == [("completado", 2, 1), ("cancelado", 1, 2), ("pendiente", 1, 3)]
    by_category = [tuple(r) for r in report.report_by_category(resumen).collect()]
    assert [r[:3] for r in by_category] == [("Computadores", 1, 1200.0), ("Pantallas", 1, 300.0), ("Audio", 2, 100.0)]
    by_city = [tuple(r) for r in report.report_by_city(pedidos).orderBy("position").collect()]
    assert by_city == [("Cali", 3, 1), ("Bogotá", 1, 2)]
    lines = {r["line"] for r in report.report_lines(pedidos, resumen).collect()}
    assert "Ingresos totales: $1,600.00" in lines


def test_report_on_no_rows(spark):
    pedidos = report_pedidos(spark, [])
    assert [tuple(r) for r in report.report_kpis(pedidos).collect()] == [(0, None, None)]
    assert report.report_by_status(pedidos).count() == 0
    assert report.report_by_city(pedidos).count() == 0


def test_rounding_fixture(spark):
    cases = [
        (0.015, 0.02, 0.01, 0.02),
        (0.025, 0.02, 0.03, 0.03),
        (0.125, 0.12, 0.12, 0.13),
        (1.005, 1.00, 1.00, 1.01),
        (2.665, 2.66, 2.67, 2.67),
        (2.675, 2.68, 2.67, 2.68),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "x double")
    got = df.select(
        "x",
        mf.round_half_even_scaled(F.col("x")),
        mf.round_half_even_exact(F.col("x")),
        mf.round_half_away(F.col("x")),
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)
