"""Keeping the orders table, ``orders_clean`` and both summaries current from the change log.

An :class:`OrderStore` holds three tables that batches are added to:

* ``orders``: order versions, which are an order's columns, the sequence number of the change
  that set them and a tombstone flag.  The version with the greatest number counts.
* ``clean``: the priced ``orders_clean`` rows of these versions, numbered by ``place``.  These
  wide rows are written once, where the star join leaves them, and never shuffled again.
* ``parts``: what each of these rows adds to the summaries, and its place.

``orders`` and ``parts`` lie in folders by ranges of order ids.  Readers of ``orders_clean``
find the places of outdated rows from these two narrow tables and skip them in ``clean``.

:func:`apply_changes` adds a batch: one version per changed order, its priced rows, and the
new state of the summaries.  For that it looks up what the changed orders had contributed, in
their ranges only, takes it back and adds what they contribute now.  No batch reads or
rewrites the whole store.

A batch counts once its row in the ``batches`` log is there, which is appended last.  A stop
at any point before leaves the store as it was.  A batch applied twice changes nothing, as
only changes newer than the stored ones contribute.

:func:`compact_if_grown` publishes a new generation of the store with the newest versions
only, once old ones outnumber them or batches have piled up.  One job at a time writes to a
store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercado import schemas
from mercado.functions import read_clock
from mercado.operators import changes, checks, marked_rows, orders, summaries
from mercado.runtime import new_run_dir
from mercado.sources import published
from mercado.sources.tables import read_source

BATCH = "number long, name string, rows long, read_upto timestamp_ntz"
TABLES = {
    "orders": "order_id long, customer_id long, product_id long, quantity int, discount_pct decimal(5,2), order_date date, "
    "status string, applied_seq long, deleted boolean, batch string, slot long",
    "clean": StructType([*schemas.ORDERS_CLEAN.fields]).add("place", "long").add("batch", "string"),
    "parts": "order_id long, category string, city string, total double, place long, batch string, slot long",
}
SHARES = "kind string, value string, orders long, cents long, priced long"

# Order ids in one folder of versions, and the files a large batch writes to it.
ORDERS_PER_SLOT = 1_000_000
FILES_PER_SLOT = 8
# Compact when the store holds so many versions per order of its last compaction, or so many batches.
VERSIONS_PER_ORDER = 2
MOST_BATCHES = 32


@dataclass(frozen=True)
class OrderStore:
    """Where the order versions and summaries lie."""

    root: str


def _generation(spark: SparkSession, store: OrderStore) -> str:
    folder = published.published_folder(spark, store.root)
    if folder is None:
        raise FileNotFoundError(f"the order store {store.root} was never filled")
    return folder


def _batches(spark: SparkSession, generation: str) -> list[Row]:
    return published.read_log(spark, f"{generation}/batches", BATCH)


def _names(batches: list[Row]) -> list[str]:
    return [b["name"] for b in batches]


def _stored(spark: SparkSession, generation: str, table: str, names: list[str]) -> DataFrame:
    """Rows that the named batches wrote to ``table``; ``turn`` says which of them, counted from 1."""
    base = f"{generation}/{table}"
    rows = spark.read.schema(TABLES[table]).option("basePath", base).parquet(*[f"{base}/batch={name}" for name in names])
    return rows.withColumn("turn", F.array_position(F.array(*[F.lit(name) for name in names]), F.col("batch")))


def _recency() -> Column:
    """Orders the versions of an order; a change that came again does not replace its first copy."""
    return F.struct(F.col("applied_seq"), -F.col("turn"))


def _write_by_slot(generation: str, table: str, name: str, rows: DataFrame) -> None:
    slotted = rows.withColumn("slot", F.floor(F.col("order_id") / ORDERS_PER_SLOT))
    spread = slotted.repartition("slot", F.pmod("order_id", F.lit(FILES_PER_SLOT)))
    spread.write.partitionBy("slot").option("compression", "zstd").parquet(f"{generation}/{table}/batch={name}")


def _write_clean(spark: SparkSession, generation: str, name: str, clean: DataFrame) -> None:
    """Write ``orders_clean`` rows and, from the written ones, their parts in the summaries."""
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ORDERS_CLEAN.fields]
    placed = clean.select(*columns, F.monotonically_increasing_id().alias("place"))
    placed.write.option("compression", "zstd").parquet(f"{generation}/clean/batch={name}")
    written = _stored(spark, generation, "clean", [name])
    _write_by_slot(generation, "parts", name, written.select("order_id", "category", "city", "total", "place"))


def _write_shares(generation: str, name: str, shares: DataFrame) -> None:
    shares.coalesce(1).write.parquet(f"{generation}/shares/{name}")


def read_shares(spark: SparkSession, store: OrderStore) -> DataFrame:
    """The state of both summaries after the last batch."""
    generation = _generation(spark, store)
    return _shares(spark, generation, _batches(spark, generation)[-1])


def _shares(spark: SparkSession, generation: str, batch: Row) -> DataFrame:
    return spark.read.schema(SHARES).parquet(f"{generation}/shares/{batch['name']}")


def _write_batch(
    spark: SparkSession,
    generation: str,
    name: str,
    versions: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    now: dt.datetime | None,
) -> int:
    """Write order versions and the ``orders_clean`` rows of the live ones (none without dimensions); counts the versions."""
    _write_by_slot(generation, "orders", name, versions)
    written = _stored(spark, generation, "orders", [name])
    if customers is None or products is None:
        clean = spark.createDataFrame([], schemas.ORDERS_CLEAN)
    else:
        clean = orders.build_orders_clean(changes.live_orders(written), customers, products, now or read_clock())
    _write_clean(spark, generation, name, clean)
    return written.count()


def bootstrap(
    spark: SparkSession,
    store: OrderStore,
    orders_df: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    now: dt.datetime | None = None,
) -> None:
    """Fill the store from the orders relation (a full load), replacing what it held.

    Without ``customers`` and ``products`` the store keeps orders only.
    """
    generation, name = published.new_version(store.root), uuid.uuid4().hex
    rows = _write_batch(spark, generation, name, changes.initial_state(orders_df), customers, products, now)
    parts = _stored(spark, generation, "parts", [name])
    _write_shares(generation, name, summaries.shares(parts.withColumn("sign", F.lit(1))))
    published.append_log(spark, f"{generation}/batches", BATCH, [], name, rows, None)
    published.switch_version(spark, store.root, generation)


def _change_in_shares(spark: SparkSession, generation: str, earlier: list[str], name: str) -> DataFrame:
    """What batch ``name`` adds to the summaries, less what its orders had added before."""
    changed = _stored(spark, generation, "orders", [name])
    slots = [r["slot"] for r in changed.select("slot").distinct().collect()]
    names = [*earlier, name]
    touched, turn, last = F.col("slot").isin(slots), F.col("turn"), len(names)
    versions = marked_rows.sieve(_stored(spark, generation, "orders", names).where(touched), changed, "order_id")
    before = F.when(turn < last, _recency())
    turns = changes.per_order(versions, {"old": F.max_by("turn", before), "new": F.max_by("turn", _recency())})
    parts = marked_rows.sieve(_stored(spark, generation, "parts", names).where(touched), changed, "order_id")
    moved = parts.join(turns.where(F.col("new") == last), "order_id").where((turn == F.col("new")) | (turn == F.col("old")))
    return summaries.shares(moved.withColumn("sign", F.when(turn == last, 1).otherwise(-1)))


def apply_changes(
    spark: SparkSession,
    store: OrderStore,
    change_rows: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    now: dt.datetime | None = None,
    read_upto: dt.datetime | None = None,
) -> None:
    """Merge one batch of changes: the newest version of each changed order, and the summaries that follow.

    ``read_upto`` is kept with the batch as how far the log was read.
    """
    generation, name = _generation(spark, store), uuid.uuid4().hex
    batches = _batches(spark, generation)
    rows = _write_batch(spark, generation, name, changes.latest_changes(change_rows), customers, products, now)
    shares = _shares(spark, generation, batches[-1])
    if rows and customers is not None and products is not None:
        shares = summaries.add_shares(shares.union(_change_in_shares(spark, generation, _names(batches), name)))
    _write_shares(generation, name, shares)
    published.append_log(spark, f"{generation}/batches", BATCH, batches, name, rows, read_upto)


def compact_if_grown(spark: SparkSession, store: OrderStore) -> bool:
    """Leave outdated versions behind once they outnumber the current ones; tells whether it did."""
    old = _generation(spark, store)
    batches = _batches(spark, old)
    if len(batches) <= MOST_BATCHES and sum(b["rows"] for b in batches) <= VERSIONS_PER_ORDER * max(batches[0]["rows"], 1):
        return False
    generation, name = published.new_version(store.root), uuid.uuid4().hex
    versions = _stored(spark, old, "orders", _names(batches))
    columns = [*changes.ORDER_COLUMNS, "applied_seq", "deleted"]
    _write_by_slot(generation, "orders", name, changes.newest_versions(versions, columns, _recency()))
    _write_clean(spark, generation, name, _current_clean(spark, old, _names(batches)))
    _write_shares(generation, name, _shares(spark, old, batches[-1]))
    rows = _stored(spark, generation, "orders", [name]).count()
    published.append_log(spark, f"{generation}/batches", BATCH, [], name, rows, batches[-1]["read_upto"])
    published.switch_version(spark, store.root, generation)
    return True


def read_orders(spark: SparkSession, store: OrderStore) -> DataFrame:
    """The live orders table, shaped as ``shop_orders``."""
    generation = _generation(spark, store)
    versions = _stored(spark, generation, "orders", _names(_batches(spark, generation)))
    return changes.live_orders(changes.newest_versions(versions, [*changes.ORDER_COLUMNS, "deleted"], _recency())).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SHOP_ORDERS.fields]
    )


def _current_clean(spark: SparkSession, generation: str, names: list[str]) -> DataFrame:
    """The ``orders_clean`` rows of each order's newest version."""
    clean = _stored(spark, generation, "clean", names)
    if len(names) > 1:
        versions = _stored(spark, generation, "orders", names)
        turns = changes.per_order(versions, {"new": F.max_by("turn", _recency())})
        parts = _stored(spark, generation, "parts", names).select("order_id", "turn", "place")
        clean = marked_rows.without(clean, parts.join(turns, "order_id").where(F.col("turn") != F.col("new")))
    return clean.select(*schemas.ORDERS_CLEAN.fieldNames())


def read_orders_clean(spark: SparkSession, store: OrderStore) -> DataFrame:
    generation = _generation(spark, store)
    return _current_clean(spark, generation, _names(_batches(spark, generation)))


def read_summary_by_category(spark: SparkSession, store: OrderStore) -> DataFrame:
    return summaries.category_summary_of_shares(read_shares(spark, store))


def read_summary_by_city(spark: SparkSession, store: OrderStore) -> DataFrame:
    return summaries.city_summary_of_shares(read_shares(spark, store))


def check_not_empty(spark: SparkSession, store: OrderStore) -> list[tuple[str, int, bool]]:
    """Fail if ``orders_clean`` has no rows, as the stored summaries tell."""
    by_category = read_shares(spark, store).where("kind = 'category'")
    rows = by_category.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("observed"))
    return checks.enforce(rows.select(F.lit(checks.NOT_EMPTY).alias("check"), "observed", (F.col("observed") > 0).alias("passed")), "incremental load")


def run_incremental(
    spark: SparkSession, source_dir: str, store: OrderStore, now: dt.datetime | None = None, priced: bool = True
) -> OrderStore:
    """Merge the changes that arrived since the last run; the first run loads the orders relation.

    The log is followed by arrival time, not by sequence number, so late
    changes with lower numbers still count.  Rows with the last run's newest
    arrival time, or with none, are merged again, which changes nothing.
    """
    dims = [read_source(spark, source_dir, name) for name in ("shop_customers", "shop_products")] if priced else []
    if published.published_folder(spark, store.root) is None:
        bootstrap(spark, store, read_source(spark, source_dir, "shop_orders"), *dims, now=now)
    last = _batches(spark, _generation(spark, store))[-1]["read_upto"]
    log = read_source(spark, source_dir, "order_changes")
    if last is not None:
        log = log.where(F.col("received_at").isNull() | (F.col("received_at") >= F.lit(last).cast("timestamp_ntz")))
    newest = log.agg(F.max("received_at")).first()[0]
    apply_changes(spark, store, log, *dims, now=now, read_upto=newest or last)
    compact_if_grown(spark, store)
    if priced:
        check_not_empty(spark, store)
    return store


# --- queries ----------------------------------------------------------------


def order_changes_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    store = OrderStore(new_run_dir(spark, "order-store"))
    return read_orders(spark, run_incremental(spark, source_dir, store, priced=False))


def relational_etl_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    store = OrderStore(new_run_dir(spark, "order-store"))
    return read_orders_clean(spark, run_incremental(spark, source_dir, store))


def stream_ready_store(spark: SparkSession, source_dir: str, derived: bool) -> OrderStore:
    """A store filled from the source orders, ready to take a change stream."""
    store = OrderStore(new_run_dir(spark, "order-store"))
    dims = [read_source(spark, source_dir, name) for name in ("shop_customers", "shop_products")] if derived else []
    bootstrap(spark, store, read_source(spark, source_dir, "shop_orders"), *dims)
    return store


def relational_orders_from_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full relational job run on the merged orders, for comparison with the store."""
    return orders.build_orders_clean(
        order_changes_merge(spark, source_dir),
        read_source(spark, source_dir, "shop_customers"),
        read_source(spark, source_dir, "shop_products"),
        read_clock(),
    )
