"""Column functions against brute-force Python on small hand-built rows, odd values included."""

from __future__ import annotations

import decimal
import random

import numpy as np
from pyspark.sql import functions as F

from mercado import functions as mf

# Ties, values just off a tie, negatives, zero, large and tiny magnitudes.
VALUES = [
    0.0, -0.0, 0.005, 0.015, 0.125, 0.135, 1.005, 2.675, -2.675, -0.125, 1234.565,
    99999.995, 1e-9, 123456789.125, -1e6 - 0.005, 0.1 + 0.2, 1 / 3, 2 / 3,
]
random.seed(7)
VALUES += [round(random.uniform(-5000, 5000), 4) for _ in range(300)]
VALUES += [i / 1000 for i in range(-2000, 2000, 7)]


def python_half_away(x: float) -> float:
    d = decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return float(d)


def test_rounding_rules_match_their_python_counterparts(spark):
    df = spark.createDataFrame([(v,) for v in VALUES] + [(None,)], "x double")
    rows = df.select(
        "x",
        mf.round_half_even_scaled(F.col("x")).alias("scaled"),
        mf.round_half_even_exact(F.col("x")).alias("exact"),
        mf.round_half_away(F.col("x")).alias("away"),
    ).collect()
    for r in rows:
        if r["x"] is None:
            assert r["scaled"] is None and r["exact"] is None and r["away"] is None
            continue
        x = r["x"]
        assert r["scaled"] == np.rint(x * 100) / 100, x
        assert r["exact"] == round(x, 2), x
        assert r["away"] == python_half_away(x), x


def test_cent_sums_are_exact_and_means_round_half_even(spark):
    amounts = [0.01, 0.02, 0.1, 0.2, 1999.99, -5.55, 0.05]
    df = spark.createDataFrame([(a,) for a in amounts] + [(None,)], "total double")
    r = df.agg(mf.sum_cents(F.col("total")).alias("c"), F.count("total").alias("n")).select(
        "c",
        mf.cents_to_money(F.col("c")).alias("money"),
        mf.mean_cents_half_even(F.col("c"), F.col("n")).alias("mean_even"),
        mf.mean_cents_half_away(F.col("c"), F.col("n")).alias("mean_away"),
    ).first()
    cents = sum(round(a * 100) for a in amounts)
    assert r["c"] == cents
    assert r["money"] == cents / 100
    exact = decimal.Decimal(cents) / len(amounts)
    assert r["mean_even"] == float(exact.quantize(1, decimal.ROUND_HALF_EVEN)) / 100
    assert r["mean_away"] == float(exact.quantize(1, decimal.ROUND_HALF_UP)) / 100


def test_integer_division_rounding_on_ties(spark):
    pairs = [(5, 2), (7, 2), (-5, 2), (-7, 2), (1, 3), (2, 3), (-1, 3), (10**15 + 1, 2), (0, 5)]
    df = spark.createDataFrame(pairs, "num long, den long")
    rows = df.select(
        "num", "den",
        mf.div_round_half_even(F.col("num"), F.col("den")).alias("even"),
        mf.div_round_half_away(F.col("num"), F.col("den")).alias("away"),
    ).collect()
    for r in rows:
        q = decimal.Decimal(r["num"]) / decimal.Decimal(r["den"])
        assert r["even"] == int(q.quantize(1, decimal.ROUND_HALF_EVEN))
        assert r["away"] == int(q.quantize(1, decimal.ROUND_HALF_UP))


def test_money_text_and_padding(spark):
    df = spark.createDataFrame([(1234.5,), (-3.1,), (0.0,), (1234567.891,), (None,)], "x double")
    got = [r[0] for r in df.select(mf.money_text(F.col("x"))).collect()]
    assert got[:4] == ["$1,234.50", "$-3.10", "$0.00", "$1,234,567.89"]
    assert got[4] is None
    words = spark.createDataFrame([("Bogotá",), ("a" * 20,)], "s string")
    padded = [r for r in words.select(mf.pad_right(F.col("s"), 15), mf.pad_left(F.col("s"), 15)).collect()]
    assert padded[0][0] == "Bogotá" + " " * 9 and padded[0][1] == " " * 9 + "Bogotá"
    assert padded[1][0] == "a" * 20 and padded[1][1] == "a" * 20


def test_seeded_draws_depend_only_on_seed_column_and_key(spark):
    keys = spark.range(0, 5000).withColumnRenamed("id", "order_id")
    once = keys.select("order_id", mf.unit_draw(42, "cantidad", F.col("order_id")).alias("u"))
    shuffled = keys.repartition(7).select("order_id", mf.unit_draw(42, "cantidad", F.col("order_id")).alias("u"))
    a = {r[0]: r[1] for r in once.collect()}
    b = {r[0]: r[1] for r in shuffled.collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    other = {r[0]: r[1] for r in keys.select("order_id", mf.unit_draw(43, "cantidad", F.col("order_id"))).collect()}
    assert sum(a[k] == other[k] for k in a) < 5
    # Roughly uniform: each tenth of [0, 1) holds about a tenth of the draws.
    counts = np.histogram(list(a.values()), bins=10, range=(0, 1))[0]
    assert counts.min() > 350 and counts.max() < 650


def test_seeded_int_covers_both_ends(spark):
    keys = spark.range(0, 2000).withColumnRenamed("id", "order_id")
    values = {
        r[0]
        for r in keys.select(mf.seeded_int(mf.unit_draw(42, "cantidad", F.col("order_id")), 1, 5)).collect()
    }
    assert values == {1, 2, 3, 4, 5}


def test_segment_thresholds(spark):
    totals = [(1000.0,), (999.99,), (200.0,), (199.99,), (-5.0,), (None,), (float("nan"),)]
    got = [r[0] for r in spark.createDataFrame(totals, "t double").select(mf.segment(F.col("t"))).collect()]
    assert got == ["premium", "medium", "medium", "basic", "basic", "basic", "basic"]


def test_date_text_keeps_four_digit_years(spark):
    df = spark.sql("SELECT * FROM VALUES (DATE'0099-01-02'), (DATE'2024-02-29'), (CAST(NULL AS DATE)) AS t(d)")
    got = [r[0] for r in df.select(mf.date_text(F.col("d"))).collect()]
    assert got == ["0099-01-02", "2024-02-29", None]
