"""A quality score for texts from learned subword vectors.

Every word, every pair of neighbouring words and every run of three to five bytes
(n-grams) of a text has a vector, looked up by its hash.  A text's vectors are averaged,
and a softmax over two labels gives its score.  Vectors and softmax are learned together
by stochastic gradient descent on at most ``TRAINING_ROWS`` labelled texts; what is
scored is not limited.  A pair of equal words counts as "the same word again", whatever
the word.

A text is judged by its text alone.  Texts that are null or empty have no n-grams and
get the score that the learned bias gives.  Each labelled row counts; labels that
are null, or whose document is missing, are ignored.  Without any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.word_arrays import WordBlock, mix, word_blocks
from mercado.sources.tables import read_table, table_path

TRAINING_ROWS = 3000
BUCKETS = 1 << 15
VECTOR = 8
EPOCHS = 8
RATE = 0.25
BYTE_RUNS = (3, 4, 5)
# Shares are kept in half precision, scaled so that the smallest ones count.
SHARE_SCALE = 1024

_BYTE_FACTORS = np.random.default_rng(8).integers(1, 2**32, max(BYTE_RUNS), dtype=np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class QualityModel:
    """A weight per n-gram bucket and a bias: vectors times the softmax's difference of labels."""

    weights: np.ndarray
    bias: float


def _ngrams(block: WordBlock, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each n-gram, first n-gram of each text and the end), one kind of n-gram at a time."""
    top = np.uint64(64 - (BUCKETS.bit_length() - 1))
    yield (block.hashes >> top).astype(np.int32), block.first
    pairs = mix(block.hashes[:-1] * np.uint64(3) + block.hashes[1:])
    pairs[block.hashes[:-1] == block.hashes[1:]] = 0
    inside = np.ones(len(pairs), dtype=bool)
    inside[block.first[1:-1][(block.first[1:-1] > 0) & (block.first[1:-1] <= len(pairs))] - 1] = False
    yield (pairs[inside] >> top).astype(np.int32), np.concatenate([[0], np.cumsum(inside)])[np.clip(block.first, 0, len(pairs))]
    run = np.zeros(len(block.data), dtype=np.uint32)
    for i in range(max(BYTE_RUNS)):
        shifted = block.data[i:]
        run = run[: len(shifted)] + (shifted + np.uint32(1)) * _BYTE_FACTORS[i]
        if i + 1 in BYTE_RUNS:
            hashed = (run * np.uint32(0x9E3779B1)) >> np.uint32(top - np.uint64(32))
            ends = np.maximum(offsets[1:] - i, offsets[:-1])
            inside = np.zeros(len(run) + 1, dtype=np.int8)
            np.add.at(inside, np.minimum(offsets[:-1], len(run)), 1)
            np.add.at(inside, np.minimum(ends, len(run)), -1)
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            yield hashed[inside].astype(np.int32), np.concatenate([[0], np.cumsum(np.maximum(offsets[1:] - i - offsets[:-1], 0))])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    for block in word_blocks(texts):
        yield block.hi - block.lo, list(_ngrams(block, np.concatenate([[0], np.cumsum(sizes[block.lo : block.hi])])))


def ngram_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their scaled shares; every kind of n-gram weighs the same."""
    for rows, kinds in _blocks(texts):
        for row in range(rows):
            total = np.zeros(BUCKETS, dtype=np.float64)
            for buckets, first in kinds:
                part = buckets[first[row] : first[row + 1]]
                if len(part):
                    total += np.bincount(part, minlength=BUCKETS) / len(part) / len(kinds)
            used = np.flatnonzero(total)
            yield used.astype(np.uint16), (total[used] * SHARE_SCALE).astype(np.float16)


def scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The chance of label 1 for each text."""
    found = []
    for rows, kinds in _blocks(texts):
        sums = np.full(rows, model.bias)
        for buckets, first in kinds:
            summed = np.concatenate([[0.0], np.cumsum(model.weights[buckets])])
            sums += (summed[first[1:]] - summed[first[:-1]]) / np.maximum(np.diff(first), 1) / len(kinds)
        found.append(sums)
    return 1 / (1 + np.exp(-np.concatenate(found or [np.zeros(0)])))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> QualityModel:
    """Stochastic gradient descent, a text at a time, with a rate per bucket that falls with its past gradients."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.1, (BUCKETS, VECTOR))
    out, bias = rng.normal(0, 0.5, (2, VECTOR)), np.zeros(2)
    past, past_out = np.full(BUCKETS, 1e-8), 1e-2
    if not rows:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            buckets, scaled, label = rows[i]
            shares = scaled.astype(np.float64) / SHARE_SCALE
            hidden = shares @ vectors[buckets]
            logits = out @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ out
            past[buckets] += shares**2 * (back @ back)
            past_out += error @ error * (hidden @ hidden + 1)
            vectors[buckets] -= (RATE * shares / np.sqrt(past[buckets]))[:, None] * back
            out -= RATE / np.sqrt(past_out) * np.outer(error, hidden)
            bias -= RATE / np.sqrt(past_out) * error
    return QualityModel(vectors @ (out[1] - out[0]), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from up to TRAINING_ROWS labelled documents outside the held-out third.

    The rows are chosen by a hash of their id, so every run learns from the same ones.  Of
    documents that share an id one is learned from.
    A text reaches the session as its n-gram shares, 128 KB at most.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(ngram_shares(batch["text"]))
            columns = [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.record_batch([*columns, batch["quality"], batch["doc_id"]], ["buckets", "shares", "quality", "doc_id"])

    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    texts = labelled.select("text", F.col("quality").cast("int").alias("quality"), "doc_id")
    rows = texts.mapInArrow(shares, "buckets binary, shares binary, quality int, doc_id long").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["buckets"], r["shares"]))
    return train([(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float16), r["quality"]) for r in rows])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) of each document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(model, batch["text"])
            yield pa.record_batch([batch["doc_id"], found, (found >= 0.5).astype(np.int32)], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that the model takes for good ones."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(model, batch["text"]) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    model = fit_quality(docs, read_table(spark, table_path(sf_dir, "labels")))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
