"""Near-duplicate embeddings by exact blockwise cosine.

Every vector belongs to the cell of its nearest pivot.  It only has to meet the
cells that can hold a vector within the threshold: whoever lies closer to another
pivot is beyond the plane halfway between both, so the distance to that plane
decides.  Clustered vectors meet few cells, unrelated ones meet all; no link is lost.

A cell is split into blocks of ``BLOCK_ROWS`` residents, so a crowded one is shared by
many tasks.  Each block compares its residents with the vectors that visit it, in two
passes:

1. Vectors travel as 8-bit integers, whose products are exact.  Each comes with the length
   of what rounding cut off from it, which bounds how far its products can be off.  The
   pass keeps the residents and visitors that may have a link.
2. Only those travel in double precision.  Pairs that reach the threshold whatever the
   error are links, those that miss it are none, and the others are computed exactly.

Equal vectors are one class with a weight, and a block hands on one link per vector
and not every pair, so dense groups cost no more rows than they have members.

Vectors that are null, zero, or hold null or non-finite components have no links, nor
have vectors of different lengths with each other.  Every row stays.  Rows that are equal in
``vec_id`` and vector count as one vector; different vectors may share a ``vec_id`` or have
none, and each has its own links.  A group without any ``vec_id`` has no ``component_id``,
and all its rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.components import connected_components
from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

COSINE = 0.9
BLOCK_ROWS = 8192
MOST_PIVOTS = 1024
VISITORS_AT_ONCE = 2048
PAIRS_AT_ONCE = 65536


def _unit_rows(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, and the scale and the length of the error of each."""
    scale = np.abs(rows).max(axis=1, keepdims=True) / 127
    whole = np.rint(rows / scale)
    return whole.astype(np.int8), np.hstack([scale, np.linalg.norm(rows - whole * scale, axis=1, keepdims=True)])


def _possible_pairs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of all pairs that may reach the cosine, and whether they surely do.

    Single-precision numbers hold 8-bit products and their sums exactly, and multiply fastest.
    """
    (whole_a, (scale_a, error_a)), (whole_b, (scale_b, error_b)) = (a[0], a[1].T), (b[0], b[1].T)
    most = whole_a.astype(np.float32) @ whole_b.T.astype(np.float32)
    most *= scale_a.astype(np.float32)[:, None]
    most *= scale_b.astype(np.float32)
    error_a = error_a + 1.2e-7 * (whole_a.shape[1] + 8)  # for the scaling, and sums beyond 2**24
    error_b = error_b * (1 + error_a.max(initial=0))
    most += error_a.astype(np.float32)[:, None]
    most += error_b.astype(np.float32)
    at_a, at_b = np.nonzero(most >= np.float32(cosine))
    return at_a, at_b, most[at_a, at_b] - 2 * (error_a[at_a] + error_b[at_b]) >= cosine


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit rows with at least the given cosine."""
    at_a, at_b, linked = _possible_pairs(_rounded(a), _rounded(b), cosine)
    unsure = np.flatnonzero(~linked)
    for part in np.split(unsure, range(PAIRS_AT_ONCE, len(unsure), PAIRS_AT_ONCE)):
        linked[part] = np.einsum("ij,ij->i", a[at_a[part]], b[at_b[part]]) >= cosine
    return at_a[linked], at_b[linked]


def _visits(rows: np.ndarray, pivots: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's home cell, and which cells it has to meet."""
    near = rows @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    ahead = near[np.arange(len(rows)), home][:, None] - near
    return home, ahead <= np.sqrt(1 - cosine**2) * apart[home] + 1e-9


def _meetings(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """The residents and visitors of each block that may have a link there; residents arrive first."""

    def met(block: int, visits: int, ids: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids), pa.array([block] * len(ids), pa.int32()), pa.array([visits] * len(ids), pa.int32())], ["id", "block", "visits"])

    home: list[tuple[np.ndarray, ...]] = []
    current, own, rows, bounds, linked = None, *[np.zeros(0)] * 4
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            part = ids, np.frombuffer(row["rows"], np.int8).reshape(len(ids), -1), np.frombuffer(row["bounds"]).reshape(-1, 2)
            if row["block"] != current:
                if current is not None:
                    yield met(current, 0, own[linked])
                current, home, own, linked = row["block"], [], np.zeros(0, np.int64), np.zeros(0, bool)
            if row["visits"] == 0:
                home.append(part)
                continue
            if home:
                own, rows, bounds = (np.concatenate(x) for x in zip(*home, strict=True))
                linked, home = np.zeros(len(own), bool), []
            if not len(own):  # a block that no vector was dealt to
                continue
            for i in range(0, len(ids), VISITORS_AT_ONCE):
                some = slice(i, i + VISITORS_AT_ONCE)
                visitor, resident, _ = _possible_pairs((part[1][some], part[2][some]), (rows, bounds), cosine)
                other = ids[some][visitor] != own[resident]
                linked[resident[other]] = True
                yield met(current, 1, ids[some][np.unique(visitor[other])])
    if current is not None:
        yield met(current, 0, own[linked])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Link counts and connecting links of each block's residents; they arrive before its visitors."""
    schema = ["a", "b", "links"]
    home: list[tuple[np.ndarray, ...]] = []
    current, own, unit, labels, links = None, *[np.zeros(0, np.int64)] * 4
    for batch in batches:
        blocks, visits, ids, weights = (batch[name].to_numpy() for name in ("block", "visits", "id", "weight"))
        ends = np.flatnonzero(np.diff(blocks) | np.diff(visits)) + 1
        for at in np.split(np.arange(len(ids)), ends) if len(ids) else []:
            rows = _unit_rows(batch["vector"].slice(at[0], len(at)).to_pylist())
            if blocks[at[0]] != current:
                if current is not None:
                    yield pa.record_batch([own, own[labels], links], schema)
                current, home, own, labels, links = blocks[at[0]], [], *[np.zeros(0, np.int64)] * 3
            if visits[at[0]] == 0:
                home.append((ids[at], rows))
                continue
            if home:
                own, unit = (np.concatenate(x) for x in zip(*home, strict=True))
                labels, links, home = np.arange(len(own)), np.zeros(len(own), np.int64), []
            for some in np.split(at, range(VISITORS_AT_ONCE, len(at), VISITORS_AT_ONCE)):
                visitor, resident = linked_pairs(rows[some - at[0]], unit, cosine)
                other = ids[some][visitor] != own[resident]
                visitor, resident = visitor[other], resident[other]
                np.add.at(links, resident, weights[some][visitor])
                begins = np.flatnonzero(np.diff(visitor, prepend=-1))
                for part in np.split(resident, begins[1:]) if len(begins) else []:
                    joined = np.unique(labels[part])
                    if len(joined) > 1:
                        labels[np.isin(labels, joined)] = joined[0]
                yield pa.record_batch([ids[some][visitor[begins]], own[resident[begins]], np.zeros(len(begins), np.int64)], schema)
    if current is not None:
        yield pa.record_batch([own, own[labels], links], schema)


def _class_links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar; rows with a count in ``links`` name their class in ``a``."""
    total = classes.count()
    first = classes.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, -(-total // BLOCK_ROWS))).collect()
    if not first:
        return classes.sparkSession.createDataFrame([], "a long, b long, links long")
    pivots = _unit_rows([r["vector"] for r in first])

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([_visits(_unit_rows(batch["vector"].to_pylist()), pivots, cosine)[0]], ["cell"])

    sizes = {r["cell"]: r["count"] for r in classes.select("vector").mapInArrow(homes, "cell long").groupBy("cell").count().collect()}
    parts = np.array([-(-sizes.get(c, 0) // BLOCK_ROWS) for c in range(len(pivots))])
    begin = np.concatenate([[0], np.cumsum(parts)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch["id"].to_numpy(), _unit_rows(batch["vector"].to_pylist())
            whole, bounds = _rounded(rows)
            home, meets = _visits(rows, pivots, cosine)
            block = begin[home] + ids % np.maximum(parts[home], 1)
            chosen = [(b, 0, np.flatnonzero(block == b)) for b in np.unique(block)]
            chosen += [(b, 1, np.flatnonzero(meets[:, c])) for c in range(len(pivots)) for b in range(begin[c], begin[c + 1])]
            for b, visits, at in chosen:
                if len(at):
                    columns = [[int(b)], [visits], [ids[at].tobytes()], [whole[at].tobytes()], [bounds[at].tobytes()]]
                    types = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "visits", "ids", "rows", "bounds"])

    def by_block(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(int(begin[-1]), F.col("block")).sortWithinPartitions("block", "visits")

    dealt = by_block(classes.mapInArrow(deal, "block int, visits int, ids binary, rows binary, bounds binary"))
    met = written(dealt.mapInArrow(lambda batches: _meetings(batches, cosine), "id long, block int, visits int"), "vector-meetings")
    return by_block(met.join(classes, "id")).mapInArrow(lambda batches: _compare(batches, cosine), "a long, b long, links long")


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for the columns ``vec_id`` and ``embedding``."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["embedding"]:
                row = value.values.to_numpy(zero_copy_only=False) + 0.0 if value.is_valid else np.zeros(0)
                with np.errstate(over="ignore", invalid="ignore"):
                    row = row / (np.abs(row).max() or 1) if len(row) else row
                rows.append(row.tobytes() if len(row) and np.isfinite(row).all() and row.any() else None)
            yield pa.record_batch([batch["vec_id"], pa.array(rows, pa.binary())], ["vec_id", "vector"])

    rows = written(vectors.mapInArrow(packed, "vec_id long, vector binary"), "vectors")
    same = rows.filter("vector is not null").groupBy("vector")
    classes = same.agg(F.min("vec_id").alias("low"), F.count_distinct(F.struct("vec_id")).alias("weight"))
    classes = written(classes.withColumn("id", F.monotonically_increasing_id()), "vector-classes")
    lengths = [r[0] for r in classes.select(F.octet_length("vector")).distinct().collect()]
    found = None
    for length in lengths:
        links = _class_links(classes.filter(F.octet_length("vector") == length), cosine)
        found = links if found is None else found.union(links)
    if found is None:
        found = _class_links(classes, cosine)
    found = written(found, "vector-links")
    labels = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    members = classes.join(counts, "id", "left").join(labels, "id", "left").select(
        "vector", "low", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    members = written(members, "vector-groups")
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    groups = members.join(lowest, "component").select("vector", "n_links", "component_id", F.lit(True).alias("grouped"))
    out = rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of links and its group."""
    return near_vector_groups(read_table(spark, table_path(sf_dir, "embeddings")))
