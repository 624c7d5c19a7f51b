"""Near-duplicate documents by SetSketch registers.

Two documents are linked when the sets of their shingles (runs of five words, A-Z
read as a-z) overlap by at least three quarters: 100 * intersection >= 75 * union.

1. Every document's set becomes ``REGISTERS`` small numbers.  Each is the minimum
   of the set under one hash function, taken as an exponential variable and kept as
   its exponent to ``BASE``.  Registers of a union are the maxima of the registers.
2. Documents with equal sets are one class from here on.
3. Four registers make a band.  Classes that share a band are candidates: at an
   overlap of 0.75 a pair shares none of the 40 bands once in four million pairs.
4. From the registers and set sizes of a candidate pair follows the likelihood of
   each overlap; pairs for which 0.75 is out of the question are left out.
5. The whole sets of the others decide.

A band that thousands of near copies share is not expanded into all pairs.  Its
members are compared with one of them.  What then still lies in different components
is joined by its rarest shingles: sets that overlap enough to be linked have one of
those in common (prefix filtering), while copies that have been changed too much
share only what all have.

Rows without words have an empty set and no links.  Rows without ``doc_id`` come after
all others.  Rows that share a ``doc_id``, or have none, are judged each by its own text
and come in the order of its hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.components import connected_components
from mercado.llm.word_arrays import mix, window_hashes, word_blocks
from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

SHINGLE_WORDS = 5
REGISTERS = 160
BAND_REGISTERS = 4
BASE = 1.001
RATE = 20.0
PERCENT = 75
# Natural logarithm of how much less likely than the best estimate an overlap of PERCENT must be.
HOPELESS = 20.0
# Up to so many ids (with their rows' keys, 24 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_rng = np.random.default_rng(3)
_FACTORS = (_rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in word_blocks(texts, fold_case=True):
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            width = min(SHINGLE_WORDS, b - a)
            starts = np.arange(b - a - width + 1 if width else 0)
            yield np.unique(window_hashes(block.hashes[a:b], starts, width))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(low, (short[None, i : i + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    minima = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def may_be_linked(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether an overlap of PERCENT or more is possible for pairs of register rows.

    Maximises the joint likelihood of how many registers are larger in a, larger in
    b and equal, given both set sizes, over the possible overlaps.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    overlaps = most * np.linspace(0, 1, 101)[None, :]

    def likelihood(overlap: np.ndarray) -> np.ndarray:
        larger = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)
        p, q = larger(share - (1 - share) * overlap), larger(1 - share - share * overlap)
        log = lambda x: np.log(np.maximum(x, 1e-9))
        return above[:, None] * log(p) + below[:, None] * log(q) + (REGISTERS - above - below)[:, None] * log(1 - p - q)

    wanted = overlaps >= PERCENT / 100 - 0.01
    found = likelihood(overlaps)
    best_wanted = np.where(wanted, found, -np.inf).max(axis=1)
    return (most[:, 0] >= PERCENT / 100 - 1e-9) & (best_wanted >= found.max(axis=1) - HOPELESS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, values = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            keys.append(np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))], np.uint64).tobytes())
            values.append(registers(shingles).tobytes() if len(shingles) else b"")
        yield pa.record_batch(
            [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "registers"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch["text"])]
        yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], ["id", "shingles"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            keep = may_be_linked(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, values: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach columns of ``values`` to both ids of each pair, under the given prefixes."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), *[F.col(c).alias(f"{p}_{side}") for c, p in columns.items()]), side)
    return pairs


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch["shingles"]]
        for i in range(0, len(sets), 100):
            part = sets[i : i + 100]
            sizes = np.array([len(s) for s in part])
            ids, components = (np.repeat(batch[c].to_numpy()[i : i + 100], sizes) for c in ("id", "component"))
            yield pa.record_batch([ids, components, np.repeat(sizes, sizes), np.concatenate(part)], ["id", "component", "size", "shingle"])


def _joined_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """All pairs of different components that could reach PERCENT.

    A pair needs ``least`` common shingles.  Sorted from rare to common, the first of
    them stands early enough in both sets to leave room for the others.
    """
    rows = written(sets.mapInArrow(_exploded, "id long, component long, size long, shingle long"), "open-shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    by_rarity = F.sort_array(F.collect_set(F.struct("n", "shingle")))  # a set, as rows may be repeated
    ranked = written(rows.join(common, "shingle").groupBy("id", "component", "size").agg(by_rarity.alias("all")), "ranked-shingles")

    early = (F.col("size") - F.ceil(F.col("size") * PERCENT / 100 - 1e-6) + 1).cast("int")
    ranked = ranked.select("id", "component", "size", F.posexplode(F.slice("all", 1, early)).alias("rank", "at"))
    ranked = ranked.filter("at.n > 1").withColumn("shingle", F.col("at.shingle"))
    least = f"ceil({PERCENT} * (x.size + y.size) / {100 + PERCENT} - 1e-6)"
    fits = f"x.component <> y.component and (x.size, x.id) < (y.size, y.id) and x.size - x.rank >= {least} and y.size - y.rank >= {least}"
    pairs = ranked.alias("x").join(ranked.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & F.expr(fits))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def similar_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Components of classes (``id``, ``first`` row, ``n_shingles``, ``registers``) linked directly or through others."""
    n_bands = REGISTERS // BAND_REGISTERS
    band = lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND_REGISTERS + 1, F.lit(2 * BAND_REGISTERS)))
    bands = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), band)).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("hub")).filter("size > 1")
    members = written(bands.join(shared, "band"), "bands")

    ids = written(members.select("id").distinct(), "candidates")
    rows = classes.join(ids, "id", "left_semi").select("id", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    wanted = F.broadcast(rows) if ids.count() <= BROADCAST_IDS else rows
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
    sets = written(texts.select("id", "text").mapInArrow(_sets, "id long, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sketched = _with_both(pairs, classes, {"registers": "registers", "n_shingles": "size"})
        possible = sketched.mapInArrow(_possible, "a long, b long")
        return written(_with_both(possible, sets, {"shingles": "shingles"}).mapInArrow(_confirmed, "a long, b long"), "links")

    links = confirmed(members.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    placed = members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.filter("size > 2").groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still_open = placed.join(apart.filter("low < high"), "band").select("id", "component").distinct()
    links = links.union(confirmed(_joined_by_rare_shingles(sets.join(still_open, "id"))))
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked doc_id), ``kept`` (the first row of its component) and ``text_key`` per document."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = written(docs.mapInArrow(_sketches, "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"), "sketches")
    filled = sketches.filter("n_shingles > 0")
    row = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_key")
    classes = filled.groupBy("set_key").agg(
        F.min(row).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = written(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    placed = classes.select("set_key", "id", "first").join(similar_classes(docs, classes), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = placed.join(firsts, "component").select("set_key", "lowest")
    labelled = sketches.join(groups, "set_key", "left").withColumn("lowest", F.coalesce("lowest", row))
    return labelled.select("doc_id", "n_shingles", F.col("lowest.doc_id").alias("component_id"), (row == F.col("lowest")).alias("kept"), "text_key")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicate_groups(read_table(spark, table_path(sf_dir, "documents"))).drop("text_key")
