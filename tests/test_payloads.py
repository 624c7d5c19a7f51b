"""Decoding of saved endpoint responses, and the fetch step that saves them."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from mercado import schemas
from mercado.plans import feed_sql
from mercado.plans import payloads as payload_plans
from mercado.sources import http, payloads

T = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)

# Made-up responses for the test: good arrays, a quoted id, a fractional id,
# a non-array body, broken JSON, an empty body and a server error.
POSTS_OK = json.dumps([{"id": 1, "userId": 7, "title": "a", "body": "x"}, {"id": 2, "userId": None, "title": "b"}])
POSTS_QUOTED_ID = json.dumps([{"id": "3", "userId": 7, "title": "c", "body": "y"}, {"id": 4, "userId": 8}])
POSTS_FRACTION = json.dumps([{"id": 5.5, "userId": 1}])
USERS_OK = json.dumps([{"id": 7, "name": "Ana", "email": "ana@example.com", "address": {"city": "Cali"}}])
ROWS = [
    (1, "posts", T, 200, "application/json", POSTS_OK),
    (2, "posts", T, 200, "application/json", POSTS_QUOTED_ID),
    (3, "posts", T, 200, "application/json", POSTS_FRACTION),
    (4, "posts", T, 200, "application/json", json.dumps({"id": 9})),
    (5, "posts", T, 200, "application/json", "[{"),
    (6, "users", T, 200, "application/json", None),
    (7, "users", T, 500, "text/html", "<html>error</html>"),
    (8, "users", T, 200, "application/json", USERS_OK),
]


def parsed(spark):
    return payloads.parse_payloads(spark.createDataFrame(ROWS, schemas.FEED_PAYLOADS))


def test_posts_keep_only_records_with_integer_ids(spark):
    got = sorted(tuple(r) for r in payloads.decode_posts(parsed(spark)).collect())
    assert got == [
        (1, T, 1, 7, "a", "x"),
        (1, T, 2, None, "b", None),
        (2, T, 4, 8, None, None),
    ]


def test_users_take_the_nested_city(spark):
    got = [tuple(r) for r in payloads.decode_users(parsed(spark)).collect()]
    assert got == [(8, T, 7, "Ana", "ana@example.com", "Cali")]


def test_quarantine_names_each_failure(spark):
    got = sorted(tuple(r) for r in payloads.quarantine(parsed(spark)).collect())
    assert got == [
        (2, "posts", 200, "bad_id", 1),
        (3, "posts", 200, "bad_id", 1),
        (4, "posts", 200, "unparsable", None),
        (5, "posts", 200, "unparsable", None),
        (6, "users", 200, "unparsable", None),
        (7, "users", 500, "http_status", None),
    ]


def test_bodies_are_loaded_whole_or_not_at_all(spark):
    # Made-up bodies: arrays with something after them, other values, and a very long string.
    broken = [
        '[{"id":1}][{"id":2}]', '[{"id":1}]<html>oops', '[{"id":1}],[{"id":2}]', '[{"id":1}] x', '[{"id":1}]}', '[{"id":1}],"a":[2]',
        '{"id":1}', "[null]", "[1]", "null", "", '[{"id":1}', '"[]"', '[{"id":1}]]',
    ]
    rows = [(i, "posts", T, 200, "application/json", body) for i, body in enumerate(broken)]
    rows += [(100, "posts", T, 200, "application/json", ' \n[{"id":5}]\r\n'), (101, "posts", T, 200, "application/json", "[]")]
    table = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    found = payloads.parse_payloads(table)
    assert {(r.payload_id, r.reason) for r in payloads.quarantine(found).collect()} == {(i, "unparsable") for i in range(len(broken))}
    assert [(r.payload_id, r.id) for r in payloads.decode_posts(found).collect()] == [(100, 5)]


def test_very_long_strings_are_loaded(spark):
    body = F.concat(F.lit('[{"id":6,"title":"'), F.repeat(F.lit("x"), F.lit(20_000_001)), F.lit('"}]'))
    table = spark.range(1).select(
        F.col("id").alias("payload_id"), F.lit("posts").alias("endpoint"), F.lit(T).alias("fetched_at"), F.lit(200).alias("http_status"), body.alias("body")
    )
    posts = payloads.decode_posts(payloads.parse_payloads(table))
    assert [tuple(r) for r in posts.select("id", F.length("title")).collect()] == [(6, 20_000_001)]


def test_fetch_keeps_every_response_as_delivered(spark, tmp_path):
    good = tmp_path / "posts.json"
    good.write_text(POSTS_OK, encoding="utf-8")
    requests = http.endpoint_requests(
        spark, {"posts": good.as_uri(), "users": (tmp_path / "missing.json").as_uri()}
    )
    fetched = {r["endpoint"]: r for r in http.fetch_endpoints(requests, timeout=5).collect()}
    assert fetched["posts"]["http_status"] == 200 and fetched["posts"]["body"] == POSTS_OK
    assert fetched["users"]["http_status"] == 0 and fetched["users"]["body"] is None
    decoded = payloads.decode_posts(payloads.parse_payloads(http.fetch_endpoints(requests, timeout=5)))
    assert sorted(r["id"] for r in decoded.collect()) == [1, 2]


def test_endpoints_as_a_source_keep_errors_and_have_a_partition_each(spark, tmp_path):
    good = tmp_path / "posts.json"
    good.write_text(POSTS_OK, encoding="utf-8")
    table = http.read_endpoints(spark, {"posts": good.as_uri(), "users": (tmp_path / "missing.json").as_uri()}, timeout=5)
    rows = table.select("*", F.spark_partition_id().alias("part")).collect()
    assert sorted((r.endpoint, r.http_status, r.body) for r in rows) == [("posts", 200, POSTS_OK), ("users", 0, None)]
    assert len({r.part for r in rows}) == 2


def test_fetch_hands_responses_on_before_the_last_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(http, "BYTES_AT_ONCE", 1)
    (tmp_path / "posts.json").write_text(POSTS_OK, encoding="utf-8")
    requests = http.endpoint_requests(spark, {str(i): (tmp_path / "posts.json").as_uri() for i in range(5)})
    assert [r.body for r in http.fetch_endpoints(requests.coalesce(1), timeout=5).collect()] == [POSTS_OK] * 5


def test_fetch_keeps_bytes_that_are_not_utf8(spark, tmp_path):
    # Made up for the test: a Latin-1 body.
    (tmp_path / "posts.json").write_bytes('["año"]'.encode("latin-1"))
    requests = http.endpoint_requests(spark, {"posts": (tmp_path / "posts.json").as_uri()})
    body = http.fetch_endpoints(requests).select(F.col("body").cast("binary")).first()[0]
    assert bytes(body) == '["año"]'.encode("latin-1")


def decoded_records(folder):
    """(endpoint, payload_id, record) of every usable record of the saved responses, read by the json module."""
    for row in pq.read_table(f"{folder}/feed_payloads.parquet").to_pylist():
        try:
            records = json.loads(row["body"]) if row["http_status"] == 200 and row["body"] else None
        except ValueError:
            records = None
        if isinstance(records, list) and all(isinstance(r, dict) for r in records):
            yield from ((row["endpoint"], row["payload_id"], r) for r in records if type(r.get("id")) is int)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_job_on_saved_responses(spark, odd_dir, sf_dir, tmp_path, folder):
    source = odd_dir if folder == "odd" else sf_dir
    found = list(decoded_records(source))
    posts = [{"id": r["id"], "userId": r.get("userId")} for endpoint, _, r in found if endpoint == "posts"]
    users = [{k: r.get(k) for k in ("id", "name", "email")} for endpoint, _, r in found if endpoint == "users"]
    assert posts and users
    pq.write_table(pa.Table.from_pylist(posts, pa.schema({"id": pa.int64(), "userId": pa.int64()})), tmp_path / "feed_posts.parquet")
    pq.write_table(pa.Table.from_pylist(users, pa.schema({"id": pa.int64(), "name": pa.string(), "email": pa.string()})), tmp_path / "feed_users.parquet")
    got = payload_plans.feed_daily_from_payloads(spark, source).toPandas()
    assert_same_rows(got, duckdb_result(str(tmp_path), feed_sql.PEDIDOS))


def test_posts_and_users_of_saved_responses(spark, sf_dir):
    found = list(decoded_records(sf_dir))
    key = lambda row: repr(row)
    posts = payload_plans.feed_payload_posts(spark, sf_dir).select("payload_id", "id", "userId", "title", "body").collect()
    want = [(p, *map(r.get, ("id", "userId", "title", "body"))) for endpoint, p, r in found if endpoint == "posts"]
    assert sorted(map(tuple, posts), key=key) == sorted(want, key=key)
    users = payload_plans.feed_payload_users(spark, sf_dir).select("payload_id", "id", "name", "email", "city").collect()
    want = [(p, *map(r.get, ("id", "name", "email")), (r.get("address") or {}).get("city")) for endpoint, p, r in found if endpoint == "users"]
    assert sorted(map(tuple, users), key=key) == sorted(want, key=key)
