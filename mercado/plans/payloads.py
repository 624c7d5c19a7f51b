"""Feed jobs fed from raw saved endpoint responses.

Payloads are decoded in place (see :mod:`mercado.sources.payloads`); usable
records feed the daily job, and failed payloads or records are written to a
quarantine table next to the decoded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.plans import feed
from mercado.runtime import new_run_dir
from mercado.sources import payloads
from mercado.sources.tables import read_source, read_table, replace_table

POSTS = "payload_posts"
USERS = "payload_users"
QUARANTINE = "payload_quarantine"

POSTS_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, id bigint, userId bigint, title string, body string"
USERS_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, id bigint, name string, email string, city string"
QUARANTINE_SCHEMA = "payload_id bigint, endpoint string, http_status int, reason string, bad_records bigint"


def decode_payload_table(spark: SparkSession, payload_df: DataFrame, target_dir: str) -> dict[str, str]:
    """Decode payloads once and write posts, users and the quarantine; return their paths."""
    base = target_dir.rstrip("/")
    parsed = payloads.parse_payloads(payload_df)
    staged = f"{base}/_stages/parsed"
    # The parse result feeds three outputs; staging it parses each body once.
    replace_table(parsed.drop("body"), staged)
    paths = {name: f"{base}/{name}" for name in (POSTS, USERS, QUARANTINE)}
    reparsed = read_table(spark, staged)
    replace_table(payloads.decode_posts(reparsed), paths[POSTS])
    replace_table(payloads.decode_users(reparsed), paths[USERS])
    replace_table(payloads.quarantine(reparsed), paths[QUARANTINE])
    return paths


def _decoded(spark: SparkSession, source_dir: str) -> dict[str, str]:
    return decode_payload_table(
        spark, read_source(spark, source_dir, "feed_payloads"), new_run_dir(spark, "payloads")
    )


def feed_payload_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, _decoded(spark, source_dir)[POSTS], POSTS_SCHEMA)


def feed_payload_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, _decoded(spark, source_dir)[USERS], USERS_SCHEMA)


def feed_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, _decoded(spark, source_dir)[QUARANTINE], QUARANTINE_SCHEMA)


def feed_daily_from_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily feed job on decoded payload records, with no deduplication."""
    paths = _decoded(spark, source_dir)
    posts = read_table(spark, paths[POSTS], POSTS_SCHEMA)
    users = read_table(spark, paths[USERS], USERS_SCHEMA)
    run = feed.run_feed_job(spark, posts, users, new_run_dir(spark, "feed-payloads"))
    return feed.read_pedidos(spark, run)
