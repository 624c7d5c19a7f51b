"""Ranked lexical search: the best documents for each item, scored by the terms they share.

A term is a run of letters a-z (A-Z read as a-z), digits and characters beyond ASCII.  A
document's score sums, over an item's distinct terms, the term's weight times a saturating
count, all in whole numbers, so that scores do not depend on the order of summation.

1. Every task cuts its documents into slices and lists, for each slice, where and how often
   the items' terms occur.
2. The terms are dealt to ``OWNERS`` in order of falling weight, each with a like share of
   the occurrences.
3. Bundles, one for each item and slice, carry the scores of the documents found so far.
   They visit one owner after the other; each visit is a cogroup of the bundles with the
   owner's lists, which adds the owner's terms.  A bundle leaves behind documents that the
   terms still to come cannot lift among the slice's best ``best``; no result is lost by it.
4. The last owner hands on the best of each slice, and the best of those are the result.

Items are taken in parts of about ``TERMS_AT_ONCE`` terms, each with a pass over the
documents, so memory stays bounded however many items there are.  Terms are told apart by
64-bit hashes.

Documents without terms (null or empty texts among them) do not count and are never found.
Items without terms have no rows.  Repeated items are one; items that share an ``item_id``
but not the text are each ranked by their own text.  Repeated documents are each found.
Documents without ``doc_id`` come last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercado.llm.word_arrays import mix, powers, text_blocks
from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

BEST = 50
OWNERS = 4
SLICE_DOCUMENTS = 8192
TERMS_AT_ONCE = 200_000
# No term adds more than its weight times this.
MOST_PER_WEIGHT = 1_000_000

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LETTER_VALUES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER_VALUES[0x41:0x5B] = _LETTER_VALUES[0x61:0x7B]

INDEX = "slice long, doc_ids array<long>, lengths array<long>, terms array<int>, found array<int>, docs array<int>, counts array<int>"
INDEX_NAMES = [part.split()[0] for part in INDEX.split(", ")]
BUNDLES = "slice long, item int, docs array<int>, scores array<long>"


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(lo, hi, first, hashes) of runs of rows; first[i]:first[i + 1] are row lo + i's terms in hashes."""
    for lo, hi, data, offsets in text_blocks(texts):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_TERM[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edge = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # terms do not reach into the next text
        starts[edge] = inside[edge + 1]
        ends[edge - 1] = inside[edge]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER_VALUES[data] * powers(len(data)), out=sums[1:])
        yield lo, hi, np.searchsorted(starts, offsets), mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item with its distinct terms."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(h[first[i] : first[i + 1]]).view(np.int64) for lo, hi, first, h in text_terms(batch["text"]) for i in range(hi - lo)]
            yield pa.record_batch([batch["item_id"], pa.array(rows, pa.list_(pa.int64()))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").distinct().mapInArrow(split, f"item_id {kind}, terms array<long>").where(F.size("terms") > 0)


def _index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each slice of documents: their ids and lengths, and the places and counts of known terms."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, terms, docs, counts = [], [], [], [], []
        held = 0

        def row() -> pa.RecordBatch:
            term, doc, count = (np.concatenate(x) for x in (terms, docs, counts))
            order = np.argsort(term, kind="stable")
            own, found = np.unique(term, return_counts=True)
            columns = [np.concatenate(lengths), own, found, doc[order], count[order]]
            types = [pa.int64(), *[pa.int32()] * 4]
            arrays = [pa.array([number]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64()))]
            return pa.record_batch(arrays + [pa.array([c], pa.list_(t)) for c, t in zip(columns, types, strict=True)], INDEX_NAMES)

        for batch in batches:
            for lo, hi, first, hashes in text_terms(batch["text"]):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                doc = np.repeat(np.arange(hi - lo), np.diff(first))[known]
                pair, count = np.unique(doc * len(vocabulary) + at[known], return_counts=True)
                ids.append(batch["doc_id"][lo:hi])
                lengths.append(np.diff(first))
                terms.append(pair % len(vocabulary))
                docs.append(pair // len(vocabulary) + held)
                counts.append(count)
                held += hi - lo
                if held >= SLICE_DOCUMENTS:
                    yield row()
                    number, held = number + 1, 0
                    ids, lengths, terms, docs, counts = [], [], [], [], []
        if held:
            yield row()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(slices, INDEX)


def _documents_with(index: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            np.add.at(found, batch["terms"].flatten().to_numpy(), batch["found"].flatten().to_numpy())
        yield pa.record_batch([np.flatnonzero(found), found[found > 0]], ["term", "found"])

    out = np.zeros(terms, np.int64)
    for row in index.select("terms", "found").mapInArrow(total, "term long, found long").groupBy("term").agg(F.sum("found")).collect():
        out[row[0]] = row[1]
    return out


def _owned(index: DataFrame, own: np.ndarray, weights: np.ndarray, documents: int, length: int, last: bool) -> DataFrame:
    """An owner's lists: for each slice its terms, how many documents each has, and what it adds to them."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n, terms, found, docs, counts = (batch[c][i].values.to_numpy() for c in INDEX_NAMES[2:])
                mine = own[terms]
                term = np.repeat(terms, found)
                chosen = own[term]
                term, docs, count = term[chosen], docs[chosen], counts[chosen].astype(np.int64)
                m = 50 + 50 * n[docs] * documents // length
                adds = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m))
                ids = batch["doc_ids"][i : i + 1] if last else pa.array([[]], pa.list_(pa.int64()))
                columns = [(terms[mine], pa.int32()), (found[mine], pa.int32()), (docs, pa.int32()), (adds, pa.int64())]
                yield pa.record_batch(
                    [batch["slice"][i : i + 1], ids, pa.array([len(n)]), *(pa.array([c], pa.list_(t)) for c, t in columns)],
                    ["slice", "doc_ids", "size", "terms", "found", "docs", "adds"],
                )

    return index.mapInArrow(lists, "slice long, doc_ids array<long>, size long, terms array<int>, found array<int>, docs array<int>, adds array<long>")


def _visit(bundles: DataFrame, owned: DataFrame, items: list[np.ndarray], still: np.ndarray, best: int, last: bool) -> DataFrame:
    """Bundles after an owner added its terms; ``still`` is what later owners can add to an item at most."""

    def add(carried: pa.Table, lists: pa.Table) -> pa.Table:
        held = {item: i for i, item in enumerate(carried["item"].to_pylist())}
        number, ids, size, terms, found, docs, adds = (lists[c][0] for c in lists.column_names)
        terms, docs, adds = (x.values.to_numpy() for x in (terms, docs, adds))
        ends = np.concatenate([[0], np.cumsum(found.values.to_numpy())])
        out = []
        for item, wanted in enumerate(items):
            scores = np.zeros(size.as_py(), np.int64)
            if item in held:
                scores[carried["docs"][held[item]].values.to_numpy()] = carried["scores"][held[item]].values.to_numpy()
            for at in np.flatnonzero(np.isin(terms, wanted, assume_unique=True)):
                scores[docs[ends[at] : ends[at + 1]]] += adds[ends[at] : ends[at + 1]]
            kept = np.flatnonzero(scores)
            if len(kept) > best:
                bar = np.partition(scores[kept], -best)[-best]
                kept = kept[scores[kept] + still[item] >= bar]
            if len(kept):
                out.append((item, kept, scores[kept]))
        if last:
            kept = np.concatenate([k for _, k, _ in out] or [np.zeros(0, int)])
            columns = [np.repeat([i for i, _, _ in out], [len(k) for _, k, _ in out]).astype(np.int32), ids.values.take(pa.array(kept))]
            return pa.table([*columns, np.concatenate([s for _, _, s in out] or [np.zeros(0, np.int64)])], ["item", "doc_id", "score"])
        columns = [pa.array([x[c] for x in out], t) for c, t in ((0, pa.int32()), (1, pa.list_(pa.int32())), (2, pa.list_(pa.int64())))]
        return pa.table([pa.array([number.as_py()] * len(out), pa.int64()), *columns], ["slice", "item", "docs", "scores"])

    schema = "item int, doc_id long, score long" if last else BUNDLES
    return bundles.groupBy("slice").cogroup(owned.groupBy("slice")).applyInArrow(add, schema)


def _search_part(documents: DataFrame, items: DataFrame, best: int) -> DataFrame | None:
    spark = documents.sparkSession
    rows = items.collect()
    if not rows:
        return None
    hashes = [np.array(r["terms"], np.int64).view(np.uint64) for r in rows]
    vocabulary = np.unique(np.concatenate(hashes))
    wanted = [np.searchsorted(vocabulary, h).astype(np.int32) for h in hashes]
    index = written(_index(documents, vocabulary), "term-index", compression="zstd")
    total = index.select(F.expr("size(filter(lengths, x -> x > 0))").alias("n"), F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("l"))
    count, length = total.agg(F.sum("n"), F.sum("l")).first()
    if not length:
        return None
    found = _documents_with(index, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(d) + 1))) for d in found], np.int64)
    order = np.argsort(-weights, kind="stable")
    owner = np.zeros(len(vocabulary), np.int64)
    owner[order] = np.minimum(np.cumsum(found[order]) * OWNERS // max(found.sum(), 1), OWNERS - 1)
    bundles = spark.createDataFrame([], BUNDLES)
    for stage in range(OWNERS):
        last = stage == OWNERS - 1
        still = np.array([weights[w[owner[w] > stage]].clip(0).sum() * MOST_PER_WEIGHT for w in wanted])
        own = [w[owner[w] == stage] for w in wanted]
        bundles = _visit(bundles, _owned(index, owner == stage, weights, count, length, last), own, still, best, last)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = bundles.where("score > 0").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's best documents."""
    items = written(_item_terms(items), "item-terms")
    terms = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = -(-terms // TERMS_AT_ONCE)
    out = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("terms"), F.lit(parts)) == part)
        found = _search_part(documents, chosen, best)
        if found is not None:
            out = found if out is None else out.union(found)
    if out is None:
        kind = items.schema["item_id"].dataType.simpleString()
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return out


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(read_table(spark, table_path(sf_dir, "documents")), read_table(spark, table_path(sf_dir, "benchmark")))
