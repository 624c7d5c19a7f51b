"""Decoding of saved endpoint responses, each a JSON array of records.

Each record of a response is parsed into a VARIANT of its own, which keeps every
JSON type, so the decoder can tell an integer id from a quoted or fractional one,
and a response may be as long as a string can be.  Typed
fields are taken only when their JSON type is right.  Responses that cannot
be used, and records without a usable id, go to a quarantine with the reason
instead of disappearing.  All of it is native expressions over the payload
rows: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = "BIGINT"
_TEXT = "STRING"
# The parser's own limit for one string is 20 million characters.
_WHOLE = {"maxStringLen": str(2**31 - 1)}


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _field(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "variant")


def _typed(record: Column, path: str, json_type: str, spark_type: str) -> Column:
    value = _field(record, path)
    return F.when(_json_type(value) == F.lit(json_type), F.try_variant_get(value, "$", spark_type))


def _is_object(value: Column) -> Column:
    return F.coalesce(_json_type(value).startswith("OBJECT<"), F.lit(False))


def _has_integer_id(record: Column) -> Column:
    return F.coalesce(_json_type(_field(record, "$.id")) == F.lit(_INTEGER), F.lit(False))


def _array_items(body: Column) -> Column:
    """The elements of a body that is one JSON array and nothing else, or NULL.

    The parser stops after the first array, whatever follows.  Inside brackets, further
    values become further elements; inside an object, other trailing text breaks it.
    """
    inside_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<variant>>", _WHOLE)
    inside_object = F.from_json(F.concat(F.lit('{"r":'), body, F.lit("}")), "r array<variant>", _WHOLE)
    alone = (F.size(inside_array) == 1) & inside_object["r"].isNotNull() & F.ltrim(body, F.lit(" \t\r\n")).startswith("[")
    return F.when(alone, F.from_json(body, "array<variant>", _WHOLE))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``records`` (array of variants, NULL when unusable) and ``reason`` to each payload.

    ``reason`` is 'http_status' for a non-200 response, 'unparsable' for a
    body that is missing or not a JSON array of objects, 'bad_id' when some
    record lacks an integer id, and NULL for a clean payload.
    """
    items = F.when(F.col("http_status") == 200, _array_items(F.col("body")))
    staged = F.col("_items")
    all_objects = F.forall(staged, _is_object)
    usable = (F.col("http_status") == 200) & staged.isNotNull() & F.coalesce(all_objects, F.lit(False))
    bad = F.size(F.filter(F.col("records"), lambda r: ~_has_integer_id(r)))
    return (
        payloads.withColumn("_items", items)
        .withColumn("records", F.when(usable, staged))
        .drop("_items")
        .withColumn("bad_records", F.when(F.col("records").isNotNull(), bad).cast("long"))
        .withColumn(
            "reason",
            F.when(F.col("http_status") != 200, F.lit("http_status"))
            .when(F.col("records").isNull(), F.lit("unparsable"))
            .when(F.col("bad_records") > 0, F.lit("bad_id")),
        )
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Payloads with a problem: ``payload_id, endpoint, http_status, reason, bad_records``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "payload_id",
        "endpoint",
        "http_status",
        "reason",
        F.when(F.col("reason") == "bad_id", F.col("bad_records")).alias("bad_records"),
    )


def _records(parsed: DataFrame, endpoint: str) -> DataFrame:
    return (
        parsed.where((F.col("endpoint") == endpoint) & F.col("records").isNotNull())
        .select("payload_id", "fetched_at", F.explode("records").alias("record"))
        .where(_has_integer_id(F.col("record")))
    )


def decode_posts(parsed: DataFrame) -> DataFrame:
    """One typed row per post record with an integer id, from usable 'posts' payloads."""
    r = F.col("record")
    return _records(parsed, "posts").select(
        "payload_id",
        "fetched_at",
        _typed(r, "$.id", _INTEGER, "bigint").alias("id"),
        _typed(r, "$.userId", _INTEGER, "bigint").alias("userId"),
        _typed(r, "$.title", _TEXT, "string").alias("title"),
        _typed(r, "$.body", _TEXT, "string").alias("body"),
    )


def decode_users(parsed: DataFrame) -> DataFrame:
    """One typed row per user record with an integer id, from usable 'users' payloads."""
    r = F.col("record")
    return _records(parsed, "users").select(
        "payload_id",
        "fetched_at",
        _typed(r, "$.id", _INTEGER, "bigint").alias("id"),
        _typed(r, "$.name", _TEXT, "string").alias("name"),
        _typed(r, "$.email", _TEXT, "string").alias("email"),
        _typed(r, "$.address.city", _TEXT, "string").alias("city"),
    )
