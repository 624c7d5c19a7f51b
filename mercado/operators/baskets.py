"""Products that the same customers bought."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products whose counts one task keeps, and pairs of products that it counts, in all and at a time.
PRODUCTS_PER_BLOCK = 64
PAIRS_PER_TASK = 1 << 27
PAIRS_AT_ONCE = 1 << 22

COUNTS = "product_id long, other_product_id long, shared_customers long"


def baskets(bought: DataFrame) -> DataFrame:
    """``customer_id`` and ``basket``, the distinct products of every customer."""
    return bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("basket"))


def _summed(counts: list[pa.Table]) -> pa.Table:
    keys = ["product_id", "other_product_id"]
    total = pa.concat_tables(counts).group_by(keys).aggregate([("shared_customers", "sum")])
    return total.select([*keys, "shared_customers_sum"]).rename_columns([*keys, "shared_customers"])


def _pairs(batch: pa.RecordBatch, blocks: int, block: int) -> Iterator[pa.Table]:
    """Every product of the block with all products of the same basket, itself included."""
    items, sizes = batch["basket"].flatten().to_numpy(), np.diff(batch["basket"].offsets.to_numpy())
    starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    chosen = np.flatnonzero(items % blocks == block)
    upto = np.cumsum(sizes[row[chosen]], dtype=np.int64)
    for part in np.split(chosen, np.searchsorted(upto, np.arange(PAIRS_AT_ONCE, upto[-1], PAIRS_AT_ONCE))):
        width = sizes[row[part]]
        place = np.arange(width.sum()) + np.repeat(starts[row[part]] - np.cumsum(width) + width, width)
        columns = [np.repeat(items[part], width), items[place], np.ones(len(place), np.int64)]
        yield pa.table(columns, ["product_id", "other_product_id", "shared_customers"])


def _best(counts: pa.Table, most: int) -> pa.Table:
    """Of each product its own row and the ``most`` first others."""
    product, other, shared = (column.to_numpy() for column in counts.columns)
    order = np.lexsort((other, -shared, other != product, product))
    product = product[order]
    place = np.arange(len(order)) - np.searchsorted(product, product)
    return counts.take(order[place <= most])


def _counter(blocks: int, most: int) -> Callable:
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts = key[0].as_py(), key[1].as_py()
        counts: list[pa.Table] = []
        for batch in batches:
            for pairs in _pairs(batch, blocks, block):
                counts.append(_summed([pairs]))
                if sum(c.num_rows for c in counts[1:]) > counts[0].num_rows:
                    counts = [_summed(counts)]
        total = _summed(counts)
        yield from (_best(total, most) if parts == 1 else total).to_batches()

    return count


def also_bought(customers: DataFrame, most: int = 10) -> DataFrame:
    """For every product the ``most`` others that most of its customers also bought.

    ``customers`` comes from :func:`baskets` and is read several times.  Most shared
    customers come first, equal numbers by the smaller product.

    Pairs of products are never rows.  Products are dealt into blocks, a basket travels
    once to each block that it has products of, and the block's task counts in memory.  So
    a customer who bought the whole catalogue costs one basket per block.  A block with
    more than ``PAIRS_PER_TASK`` pairs is split by customer, and its counts are added up
    before the first ones are chosen; the other blocks hand on no more than their result.
    """
    products = customers.select(F.explode("basket").alias("product_id"), F.size("basket").alias("pairs"))
    blocks = -(-products.select("product_id").distinct().count() // PRODUCTS_PER_BLOCK) or 1
    block_of = lambda product: F.pmod(product, F.lit(blocks).cast("long"))
    parts = products.groupBy(block_of(F.col("product_id")).alias("block")).agg(F.ceil(F.sum("pairs") / PAIRS_PER_TASK).alias("parts"))
    visits = customers.select("customer_id", "basket", F.explode(F.array_distinct(F.transform("basket", block_of))).alias("block"))
    dealt = visits.join(parts, "block").select("block", "parts", F.pmod(F.xxhash64("customer_id"), "parts").alias("part"), "basket")
    counted = dealt.groupBy("block", "parts", "part").applyInArrow(_counter(blocks, most), COUNTS)
    total = counted.groupBy("product_id", "other_product_id").agg(F.sum("shared_customers").alias("shared_customers"))
    # A product's own row comes first and holds the number of its customers.
    own_first = Window.partitionBy("product_id").orderBy(
        F.col("other_product_id") != F.col("product_id"), F.desc("shared_customers"), "other_product_id"
    )
    buyers = F.first("shared_customers").over(own_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = total.select("*", (F.row_number().over(own_first) - 1).alias("position"), buyers.alias("buyers"))
    return ranked.filter(F.col("position").between(1, most)).select(
        "product_id", "position", "other_product_id", "shared_customers", (F.col("shared_customers") / F.col("buyers")).alias("share")
    )
