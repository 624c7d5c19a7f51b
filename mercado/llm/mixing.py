"""A balanced sample of documents that mixes their sources to target weights.

Sources, by name with null last, weigh 1, 2, 3 and again.  Together they shall give as
many words as there are; a source gives at most ``MOST_COPIES`` times its own words, and
what it can't give is shared among the others by weight.

A source whose target is r times its words takes every document floor(r) times, and a
sample of them once more.  The cube method draws that sample: starting from equal chances
r - floor(r), chances are moved along directions that keep both the expected number of
documents and the expected number of words, until all but two in a block are 0 or 1.
The undecided ones of all blocks meet in new, fewer blocks.  When a source has two left,
they land at random.  So a source misses its target by less than the two largest
documents among the last ones.

Blocks hold about ``BLOCK_ROWS`` documents, so a source with most of all rows is shared
by many tasks.  Of each source, the session gathers its name and number of words.  Draws
depend on the documents and ``SEED`` alone, and repeated rows are drawn one by one.
Documents without text have no words and are never in the way.
"""

from __future__ import annotations

from functools import reduce
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCK_ROWS = 20_000
SEED = 4

ROWS = "doc_id long, text_key long, size long, source string, chance double, copies int, fallback long"


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """How many words each source shall give."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        share = left / sum(weights[n] for n in open_names)
        full = [n for n in open_names if share * weights[n] >= MOST_COPIES * sizes[n]]
        if not full:
            return targets | {n: share * weights[n] for n in open_names}
        targets |= {n: float(MOST_COPIES * sizes[n]) for n in full}
        left -= sum(MOST_COPIES * sizes[n] for n in full)
        open_names = [n for n in open_names if n not in full]
    return targets


def balance(sizes: list[int], chances: list[float], rng: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and the expected size; at most two stay between."""
    chances, between = list(chances), []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        between.append(i)
        while len(between) == 3 or (len(between) == 2 and sizes[between[0]] == sizes[between[1]]):
            a, b, c = (sizes[j] for j in [*between, between[0]][:3])
            move = (c - b, a - c, b - a) if len(between) == 3 else (1, -1)
            if not any(move):
                move = (1, -1, 0)
            up = min((1 - chances[j]) / m if m > 0 else chances[j] / -m for j, m in zip(between, move, strict=True) if m)
            down = min(chances[j] / m if m > 0 else (1 - chances[j]) / -m for j, m in zip(between, move, strict=True) if m)
            by = up if rng.random() * (up + down) < down else -down
            for j, m in zip(between, move, strict=True):
                moved = chances[j] + by * m
                chances[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            between = [j for j in between if 0 < chances[j] < 1]
    return chances


def _balance_block(rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block").sort_by([(c, "ascending") for c in ("fallback", "doc_id", "size")])
    rng = np.random.default_rng([SEED, len(rows), rows["fallback"][0].as_py() & (2**63 - 1)])
    chances = balance(rows["size"].to_pylist(), rows["chance"].to_pylist(), rng)
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` (how often the mix takes it) and ``text_key``."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = written(docs.select("doc_id", F.xxhash64("text").alias("text_key"), size.alias("size"), "source", F.xxhash64("doc_id", "text", F.lit(SEED)).alias("fallback")), "sizes")
    found = {r["source"]: (r["size"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({name: words for name, (words, _) in found.items()})
    plan = []
    for name, (words, n) in found.items():
        times = targets[name] / words if words else 0.0
        plan.append((name, words, targets[name], floor(times), times - floor(times), n))
    schema = "name string, source_size long, target double, whole int, part double, n long"
    sources = docs.sparkSession.createDataFrame(plan, schema)
    same = F.col("source").eqNullSafe(F.col("name"))

    waiting = rows.join(sources, same).select("doc_id", "text_key", "size", "source", F.col("part").alias("chance"), F.col("whole").alias("copies"), "fallback")
    waiting = waiting.withColumn("chance", F.when(F.col("size") > 0, F.col("chance")).otherwise(0.0))
    most = max([n for _, n in found.values()], default=0)
    settled = []
    while True:
        blocks = -(-most // BLOCK_ROWS) or 1
        # A source gets blocks in proportion to its rows, so that none grows with the table.
        counts = waiting.filter("chance > 0").groupBy("source").count().select(F.col("source").alias("name"), "count")
        counts = written(counts, "source-counts")
        own = F.ceil(F.col("count") / BLOCK_ROWS)
        dealt = waiting.filter("chance > 0").join(counts, same).withColumn("block", F.pmod("fallback", own)).drop("name", "count")
        moved = written(dealt.groupBy("source", "block").applyInArrow(_balance_block, ROWS), "balanced")
        settled += [waiting.filter("chance = 0"), moved.filter("chance in (0, 1)")]
        waiting = moved.filter("chance > 0 and chance < 1").withColumn("fallback", F.xxhash64("fallback"))
        if blocks == 1:
            break
        most = 2 * blocks
    last = F.when(F.pmod("fallback", F.lit(1 << 20)) / (1 << 20) < F.col("chance"), 1.0).otherwise(0.0)
    done = reduce(DataFrame.union, [*settled, waiting.withColumn("chance", last)])
    return done.join(sources, same).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("int").alias("copies"), "text_key"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(read_table(spark, table_path(sf_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
