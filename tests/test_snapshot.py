"""JSON snapshots hand tables between stages without changing a value or a type."""

from __future__ import annotations

import datetime as dt

from mercado import schemas
from mercado.plans import relational
from mercado.runtime import new_run_dir
from mercado.sources import snapshot


def test_round_trip_keeps_types_and_values(spark, tmp_path):
    schema = "id bigint, amount double, code string, at timestamp_ntz, day date, note string"
    rows = [
        (1, 2.0, "00123", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), dt.date(2024, 1, 2), "Bogotá ñ \"quoted\""),
        (2, -0.0, "", dt.datetime(1999, 12, 31, 23, 59, 59), dt.date(1, 1, 1), None),
        (3, 1e300, None, None, None, "line\nbreak"),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    back = snapshot.round_trip(spark, df, str(tmp_path / "snap"))
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_orders_clean_round_trip_is_exact(spark, odd_dir):
    run = relational.fresh_run(spark, odd_dir)
    clean = relational.read_orders_clean(spark, run)
    back = snapshot.round_trip(spark, clean, new_run_dir(spark, "snapshot"))
    assert back.schema == schemas.ORDERS_CLEAN
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
