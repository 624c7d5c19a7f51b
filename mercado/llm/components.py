"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.work_tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b`` (long), in any direction, repeated or
    not.  Returns ``id`` and ``component`` for every id that is linked to a smaller
    one; the others are the smallest of their component, or alone.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to the smallest one, then its smaller ones.  Links always lead to
    smaller ids, so at the end each id has one link, to the smallest of all.  The
    number of rounds grows with the logarithm of the number of ids, and an id with
    very many links is summed before the shuffle and split by the skewed join.
    """
    edges = _downward(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    before = None
    while True:
        edges = written(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
