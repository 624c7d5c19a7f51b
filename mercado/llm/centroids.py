"""Centroid clustering of embeddings in exact whole numbers, pruned by Ptolemy's inequality.

Vectors become whole numbers, ``floor(SCALE * component)``, so that every distance, sum and
tie is exact and a rerun gives the same clusters on any cluster of machines.

For any four points Ptolemy's inequality bounds the distance between a vector ``x`` and a
centroid ``c`` from below by their distances to two pivots ``s`` and ``t``::

    |x - c| >= ||x - s| * |c - t| - |x - t| * |c - s|| / |s - t|

The pivots are fixed and each vector's distances to them are stored once, with the vector.
In every round the bounds, rounded down, rule out most centroids; the rest are compared
exactly.  Per task one row for each centroid and component is summed, so what reaches the
driver does not grow with the table.

Vectors that are null, have another length than ``COMPONENTS``, or hold null, non-finite or
too large components (beyond +-2**19, whose squared distances leave 64 bits) are left out.
Rows that are repeated count as often as they occur.  Rows without ``vec_id`` belong to
clusters like others, but start one only if rows with ``vec_id`` do not suffice.  With fewer
vectors than centroids every vector starts one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
LARGEST = 2**19
PIVOTS = 6
ROWS_AT_ONCE = 1024
# Far more than the rounding errors of a bound, as a share of its terms.
SLACK = 1e-12


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def spans(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every row to every pivot."""
    return np.sqrt(np.stack([_squared(rows, p) for p in pivots], axis=1).astype(float))


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = _squared(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(points, points[chosen[-1]]))
    return points[chosen]


def least_squared(row_spans: np.ndarray, centroid_spans: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What the squared distance of each row and centroid is at least, from all pairs of pivots."""
    low = np.zeros((len(row_spans), len(centroid_spans)))
    for s, t in combinations(range(len(pivots)), 2):
        one = row_spans[:, s, None] * centroid_spans[None, :, t]
        other = row_spans[:, t, None] * centroid_spans[None, :, s]
        apart = np.sqrt(float(_squared(pivots[s], pivots[t])))
        np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / apart, out=low)
    return low * low * (1 - SLACK)


def nearest_centroids(
    rows: np.ndarray, row_spans: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the smaller number on a tie) and its squared distance."""
    centroid_spans = spans(centroids, pivots)
    clusters, distances = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for i in range(0, len(rows), ROWS_AT_ONCE):
        part = rows[i : i + ROWS_AT_ONCE]
        low = least_squared(row_spans[i : i + ROWS_AT_ONCE], centroid_spans, pivots)
        guess = _squared(part, centroids[low.argmin(axis=1)])
        row, centroid = np.nonzero(low <= guess[:, None])
        exact = np.full(low.shape, np.iinfo(np.int64).max)
        exact[row, centroid] = _squared(part[row], centroids[centroid])
        clusters[i : i + ROWS_AT_ONCE] = exact.argmin(axis=1)
        distances[i : i + ROWS_AT_ONCE] = exact.min(axis=1)
    return clusters, distances


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)


def _new_centroids(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The floored means of the clusters; an empty cluster keeps its centroid."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch, "vector").astype(np.int64)
                clusters, _ = nearest_centroids(rows, _rows(batch, "spans"), centroids, pivots)
                for c in np.unique(clusters):
                    total[c, :width] += rows[clusters == c].sum(axis=0)
                    total[c, width] += (clusters == c).sum()
        cluster, place = np.nonzero(total)
        yield pa.record_batch([cluster, place, total[cluster, place]], ["cluster", "place", "value"])

    found = vectors.select("vector", "spans").mapInArrow(sums, "cluster long, place long, value long")
    total = [[0] * (width + 1) for _ in centroids]
    for row in found.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        total[row["cluster"]][row["place"]] = int(row["value"])
    return np.array([[v // t[width] for v in t[:width]] if t[width] else old for t, old in zip(total, centroids, strict=True)], np.int64)


def centroid_clusters(
    vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS
) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and figures of its cluster.

    These are ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and
    over all, and ``centroid_sha256``, a digest of the final centroid.
    """
    spark = vectors.sparkSession
    usable = reduce(
        lambda a, b: a & b,
        [F.size("embedding") == components, F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))],
    )
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("int"))
    kept = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(centroids).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    current = np.array([r["vector"] for r in first], np.int64)
    pivots = choose_pivots(current)

    def with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = pa.array(list(spans(_rows(batch, "vector").astype(np.int64), pivots)), pa.list_(pa.float64()))
                yield pa.record_batch([batch["vec_id"], batch["vector"], away], ["vec_id", "vector", "spans"])

    kept = written(kept.mapInArrow(with_spans, "vec_id long, vector array<int>, spans array<double>"), "whole-vectors")
    for _ in range(rounds):
        current = _new_centroids(kept, current, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest_centroids(_rows(batch, "vector").astype(np.int64), _rows(batch, "spans"), current, pivots)
                yield pa.record_batch([batch["vec_id"], found[0].astype(np.int32), found[1]], ["vec_id", "cluster", "distance"])

    assigned = written(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["sum"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in current.tolist()]
    figures = [(c, own, sum(inertia.values()), digest[c]) for c, own in inertia.items()]
    about = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return centroid_clusters(read_table(spark, table_path(sf_dir, "embeddings")))
