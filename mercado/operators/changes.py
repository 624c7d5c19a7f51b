"""Applying the order change log to the orders table.

The log carries one row per change: a sequence number (greater is later),
an operation and the row image after the change.  A change wins over the
stored state of its order only when its sequence number is greater than the
one already applied, so late and re-delivered rows never undo a newer change
and applying a batch twice changes nothing.

Versions keep ``applied_seq`` and a ``deleted`` tombstone, so a late update
that is older than a delete cannot bring the order back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMAGE_COLUMNS = ["customer_id", "product_id", "quantity", "discount_pct", "order_date", "status"]
ORDER_COLUMNS = ["order_id", *IMAGE_COLUMNS]

# Sequence number of rows loaded from the orders relation: older than any change.
BASE_SEQ = -(2**63)


def initial_state(orders: DataFrame) -> DataFrame:
    """Versions for the orders relation, before any change is applied."""
    return orders.select(
        *ORDER_COLUMNS,
        F.lit(BASE_SEQ).cast("long").alias("applied_seq"),
        F.lit(False).alias("deleted"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest sequence number of each order, as a version.

    ``max_by`` is a partial aggregate, so an order with very many changes is
    reduced map-side before the shuffle.  Rows sharing a sequence number are
    copies of one change, so which copy is kept does not matter.
    """
    image = F.struct(*[F.col(c) for c in IMAGE_COLUMNS], F.col("op"), F.col("change_seq"))
    latest = changes.groupBy("order_id").agg(F.max_by(image, F.col("change_seq")).alias("c"))
    return latest.select(
        "order_id",
        *[F.col(f"c.{c}").alias(c) for c in IMAGE_COLUMNS],
        F.col("c.change_seq").alias("applied_seq"),
        (F.col("c.op") == F.lit("delete")).alias("deleted"),
    )


def per_order(versions: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``order_id`` and aggregates over the stored versions of each order, of which a batch adds one.

    As most orders have a single version, combining before the shuffle would only sort
    all that a task scans; so versions are shuffled first and sorted in small partitions.
    """
    return versions.repartition("order_id").groupBy("order_id").agg(*[value.alias(name) for name, value in values.items()])


def newest_versions(versions: DataFrame, columns: list[str], recency: Column) -> DataFrame:
    """The given columns of each order's version with the greatest ``recency``."""
    return per_order(versions, {"v": F.max_by(F.struct(*columns), recency)}).select("v.*")


def live_orders(state: DataFrame) -> DataFrame:
    """The orders table: versions that are not deleted, order columns only."""
    return state.where(~F.col("deleted")).select(*ORDER_COLUMNS)


# Changes that one task orders at a time.
CHANGES_PER_PIECE = 1_000_000


def order_states(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Every state each order has had: ``version, valid_from, valid_to`` and the order's columns.

    Version 0 is the order as loaded, before any change; change ``n`` of an order, deletes
    counted, gives version ``n``.  A state ends when the order's next change commits.

    The log is cut into pieces by sequence number.  Changes are numbered within their order
    and piece, then the pieces of each order are put one after the other, so that not even
    an order with most of all changes has to be sorted by one task.
    """
    low, high, count = log.agg(F.min("change_seq"), F.max("change_seq"), F.count(F.lit(1))).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, -(-count // CHANGES_PER_PIECE))))
    cut = log.withColumn("piece", F.floor((F.col("change_seq") - F.lit(low or 0)) / F.lit(width)))
    image = F.struct("op", "changed_at", *IMAGE_COLUMNS)
    # Copies of a change are one; the partitioning by order and piece serves all that follows.
    changes = cut.repartition("order_id", "piece").groupBy("order_id", "piece", "change_seq").agg(F.first(image).alias("c"))
    changes = changes.select("order_id", "piece", "change_seq", "c.*")

    inside = Window.partitionBy("order_id", "piece").orderBy("change_seq")
    numbered = changes.withColumns({"place": F.row_number().over(inside), "next_at": F.lead("changed_at").over(inside)})
    pieces = changes.groupBy("order_id", "piece").agg(
        F.count(F.lit(1)).alias("size"), F.min_by("changed_at", "change_seq").alias("first_at")
    )
    along = Window.partitionBy("order_id").orderBy("piece")
    pieces = pieces.select(
        "order_id",
        "piece",
        "first_at",
        F.coalesce(F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first_at").over(along).alias("later_at"),
    )
    changed = numbered.join(pieces, ["order_id", "piece"]).where(F.col("op") != F.lit("delete"))
    later = changed.select(
        "order_id",
        (F.col("before") + F.col("place")).cast("long").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce("next_at", "later_at").alias("valid_to"),
        *IMAGE_COLUMNS,
    )
    first = orders.join(pieces.where("before = 0").select("order_id", "first_at"), "order_id", "left").select(
        "order_id",
        F.lit(0).cast("long").alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("first_at").alias("valid_to"),
        *IMAGE_COLUMNS,
    )
    return first.union(later)
