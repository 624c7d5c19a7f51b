"""Remove passages that occur earlier in the corpus.

A word is removed when some window of ``width`` consecutive words that covers it
also starts earlier: in a document with a smaller id, or before it in the same
document.  Both operators here find those windows in two steps:

1. Pick few anchor positions per document, by a rule that gives two copies of a
   window at least one anchor in common, and find the anchors whose words occur
   more than once.
2. Extend around those anchors: hash the full windows that hold them and keep
   each window's earliest place; the words of all later ones go.

Most of a corpus is text that occurs once, so only the first step, with its thin
sample of positions, moves data for every document.

The rules for anchors are :class:`DifferenceCover` (positions of a difference
cover, for short windows) and :class:`SparseSuffixes` (a suffix array over
minimiser positions, for long ones).

Hash keys are exchanged as packed arrays, one row per batch and bucket.  Equal
keys are merged within a batch first, so a passage that a third of all documents
share reaches its bucket once per batch and not once per document.

Rows without text have no words.  Rows without ``doc_id`` come after all others.
Different texts that share a ``doc_id``, or have none, are documents of their own, in
the order of a hash.  Rows that are equal in both count as one document: what
occurs first in it stays in each of them.  Columns other than ``doc_id`` and
``text`` are ignored.

A document's numbers are ``doc_id`` and that hash.  Anchors travel with one number
only, the ``near`` that its rows are joined by: texts that share it get each other's
anchors, which costs a look at more windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.word_arrays import WordBlock, window_hashes, word_blocks
from mercado.llm.work_tables import bucket_count
from mercado.sources.tables import read_table, table_path

LAST_ID = 2**63 - 1

PACKED = "bucket int, settled boolean, keys binary, docs binary, places binary, repeated binary"
REPLIES = "bucket int, near binary, text_keys binary, places binary"
MARKS = "near long, text_keys binary, places binary"


@dataclass(frozen=True)
class DifferenceCover:
    """Anchors at positions p with p modulo ``period`` in ``cover``.

    Every difference modulo the period occurs between two members of the cover,
    so for any two copies of a window, wherever they start, some shift below the
    period lands on the cover in both.  An anchor of ``width - period + 1`` words
    at that shift still lies inside the window.
    """

    width: int
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    key_numbers = 1

    @property
    def anchor_words(self) -> int:
        return self.width - self.period + 1

    def anchors(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row in the block, word position in its row, key) of each anchor.

        Two different anchors may share a key: that costs a look at their windows.
        """
        rows, places = word_places(block, self.anchor_words)
        keep = np.isin(np.arange(self.period), self.cover)[places % self.period]
        rows, places = rows[keep], places[keep]
        return rows, places, halves(window_hashes(block.hashes, block.first[rows] + places, self.anchor_words))

    def candidates(self, n_words: int, anchors: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold a repeated anchor."""
        return windows_around(anchors, self.period, n_words - self.width + 1)


@dataclass(frozen=True)
class SparseSuffixes:
    """A suffix array of the positions that the text itself selects.

    Among the ``width - suffix_words + 1`` suffixes that start in a window and
    keep ``suffix_words`` words inside it, the one whose first words hash lowest
    is retained (the minimiser), so copies of a window retain the same suffix.
    Sorted suffixes with equal beginnings are neighbours; one that agrees with a
    neighbour over ``suffix_words`` words is repeated.
    """

    width: int
    suffix_words: int = 12
    lead_words: int = 4

    @property
    def key_numbers(self) -> int:
        return 1 + self.suffix_words

    def anchors(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row in the block, word position in its row, key) of each retained suffix.

        The key is the hash of the leading words, by which suffixes are dealt out
        and sorted first, then the suffix word by word.
        """
        rows, places = word_places(block, self.width)
        if not len(rows):
            return rows, places, np.zeros((0, 2 + self.suffix_words), dtype=np.uint32)
        n = len(block.hashes)
        lead = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
        lead[: n - self.lead_words + 1] = window_hashes(block.hashes, np.arange(n - self.lead_words + 1), self.lead_words)
        reach = self.width - self.suffix_words + 1
        lowest = np.lib.stride_tricks.sliding_window_view(lead, reach)
        starts = block.first[rows] + places
        chosen = np.unique(starts + _argmin_rows(lowest, starts))
        rows = np.searchsorted(block.first, chosen, side="right") - 1
        words = halves(block.hashes)[:, 1][chosen[:, None] + np.arange(self.suffix_words)]
        return rows, chosen - block.first[rows], np.hstack([halves(lead[chosen]), words])

    def candidates(self, n_words: int, anchors: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold a repeated suffix's retained words."""
        return windows_around(anchors, self.width - self.suffix_words + 1, n_words - self.width + 1)


def windows_around(anchors: np.ndarray, reach: int, starts: int) -> np.ndarray:
    """The window starts below ``starts`` with an anchor among their first ``reach`` positions."""
    anchors = anchors[anchors < starts + reach]
    edges = np.zeros(starts + reach + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(anchors - reach + 1, 0), 1)
    np.add.at(edges, anchors + 1, -1)
    return np.flatnonzero(np.cumsum(edges)[:starts] > 0)


def _argmin_rows(view: np.ndarray, rows: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    return np.concatenate([view[rows[i : i + step]].argmin(axis=1) for i in range(0, len(rows), step)])


def halves(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes as rows of two 32-bit numbers."""
    return np.ascontiguousarray(hashes).view(np.uint32).reshape(-1, 2)


def word_places(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row in the block, position) of every place from which width words of one text follow."""
    counts = np.maximum(np.diff(block.first) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _groups(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, then document and place; and where each run of equal keys begins."""
    order = np.lexsort((places, *docs.T[::-1], *keys.T[::-1]))
    ordered = keys[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    return order, np.flatnonzero(new)


def _later(order: np.ndarray, begins: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each ordered row lies at another place than the first of its run."""
    firsts = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
    return (docs[order] != docs[firsts]).any(axis=1) | (places[order] != places[firsts])


def _packed(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int, keep_first: bool) -> pa.RecordBatch:
    """Rows for the exchange of one batch's keys.

    Of equal keys in the batch one, the earliest, goes to the key's bucket.  The
    others are settled here: they repeat it.  So is the earliest itself when all
    places of a repeated key count.  A key's first number only names its bucket.
    Rows stay in the order of the text, which compresses documents and places well.
    """
    order, begins = _groups(keys, docs, places)
    sizes = np.diff(np.append(begins, len(order)))
    firsts = order[begins]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[firsts] = sizes > 1
    firsts.sort()
    if keep_first:
        settled = order[_later(order, begins, docs, places)]
    else:
        settled = order[np.repeat(sizes > 1, sizes)]
    settled.sort()
    columns: dict[str, list] = {name.split()[0]: [] for name in PACKED.split(", ")}

    def emit(rows: np.ndarray, numbers: np.ndarray, is_settled: bool) -> None:
        for part in _by_bucket(numbers):
            columns["bucket"].append(int(numbers[part[0]]))
            columns["settled"].append(is_settled)
            columns["keys"].append(b"" if is_settled else keys[rows[part], 1:].tobytes())
            columns["docs"].append(docs[rows[part]].tobytes())
            columns["places"].append(places[rows[part]].astype(np.int32).tobytes())
            columns["repeated"].append(b"" if is_settled else repeated[rows[part]].tobytes())

    emit(firsts, keys[firsts, 0].astype(np.int64) % buckets, False)
    emit(settled, _near(docs[settled]) % buckets, True)
    types = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], list(columns))


def _by_bucket(numbers: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each bucket that occurs."""
    order = np.argsort(numbers, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1) if len(order) else []


def _near(docs: np.ndarray) -> np.ndarray:
    """The number that rows are joined by: doc_id, or the hash where there is none."""
    return np.where(docs[:, 0] == LAST_ID, docs[:, -1], docs[:, 0])


def _replies(docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places on their way back to their documents, a row for each bucket of documents."""
    near = _near(docs)
    parts = _by_bucket(near % buckets)
    return pa.record_batch(
        [
            pa.array([int(near[p[0]] % buckets) for p in parts], pa.int32()),
            pa.array([near[p].tobytes() for p in parts], pa.binary()),
            pa.array([docs[p, 1:].tobytes() for p in parts], pa.binary()),
            pa.array([places[p].tobytes() for p in parts], pa.binary()),
        ],
        ["bucket", "near", "text_keys", "places"],
    )


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per joining number with all its places; a partition holds all of a number's replies."""
    kinds = {"near": np.int64, "text_keys": np.int64, "places": np.int32}
    parts = [[np.frombuffer(r[name], kind) for name, kind in kinds.items()] for batch in batches for r in batch.to_pylist()]
    if parts:
        near, text_keys, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        text_keys = text_keys.reshape(len(near), -1)  # anchors have none
        ids, numbers = np.unique(near, return_inverse=True)
        rows = _by_bucket(numbers)
        columns = [pa.array([x[p].tobytes() for p in rows], pa.binary()) for x in (text_keys, places)]
        yield pa.record_batch([pa.array(ids, pa.int64()), *columns], ["near", "text_keys", "places"])


def _repeats(packed: DataFrame, buckets: int, key_numbers: int, doc_numbers: int, keep_first: bool) -> DataFrame:
    """The places of keys that occur more than once, by document.

    With keep_first the earliest place of each key stays out.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for row in batch.to_pylist():
                docs, places = np.frombuffer(row["docs"], np.int64).reshape(-1, doc_numbers), np.frombuffer(row["places"], np.int32)
                if row["settled"]:
                    yield _replies(docs, places, buckets)
                else:
                    keys = np.frombuffer(row["keys"], np.uint32).reshape(-1, key_numbers)
                    parts.append((keys, docs, places, np.frombuffer(row["repeated"], bool)))
        if parts:
            keys, docs, places, repeated = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            order, begins = _groups(keys, docs, places)
            sizes = np.diff(np.append(begins, len(order)))
            if keep_first:
                hit = _later(order, begins, docs, places)
            else:  # places repeated within their own batch have been settled there
                hit = np.repeat(sizes > 1, sizes) & ~repeated[order]
            yield _replies(docs[order[hit]], places[order[hit]], buckets)

    found = packed.repartitionById(buckets, F.col("bucket")).mapInArrow(settle, REPLIES)
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(_by_document, MARKS)


def _places(packed: bytes | None, wanted: np.ndarray | slice = slice(None)) -> np.ndarray:
    return np.unique(np.frombuffer(packed or b"", np.int32)[wanted]).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, rule: DifferenceCover | SparseSuffixes) -> DataFrame:
    """Cut the words whose window of ``rule.width`` words occurs earlier.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (spans of word positions, end exclusive), ``kept_text`` (the words
    that stay, joined by one space) and ``kept_sha256``.
    """
    width = rule.width
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")
    texts = texts.withColumn("near", F.coalesce(F.nullif("doc_id", F.lit(LAST_ID)), "text_key"))
    buckets = bucket_count(texts, "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["near"].to_numpy()[:, None]
            found = [(ids[b.lo + rows], places, keys) for b in word_blocks(batch["text"]) for rows, places, keys in [rule.anchors(b)]]
            if found:
                ids, places, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                yield _packed(keys, ids, places, buckets, keep_first=False)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.column_stack([batch["doc_id"].fill_null(LAST_ID).to_numpy(), batch["text_key"].to_numpy()])
            marks = batch["places"].to_pylist()
            found = []
            for block in word_blocks(batch["text"]):
                for row in range(block.lo, block.hi):
                    a, b = block.first[row - block.lo : row - block.lo + 2]
                    if b - a >= width:
                        starts = rule.candidates(b - a, _places(marks[row]))
                        words = block.hashes[a:b]
                        keys = np.hstack([halves(window_hashes(words, starts, width, base)) for base in (0, 1)])
                        found.append((np.tile(ids[row], (len(starts), 1)), starts, keys))
            if found:
                ids, places, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                yield _packed(keys, ids, places, buckets, keep_first=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own, keys, later in zip(*(batch[c].to_pylist() for c in ("text", "text_key", "text_keys", "places")), strict=True):
                mine = np.frombuffer(keys or b"", np.int64) == own
                rows.append(_without(text, _places(later, mine), width))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string(), pa.string()]
            yield pa.record_batch(
                [batch["doc_id"], *[pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text", "kept_sha256"],
            )

    # Both joins are by the same number, so that the texts are shuffled once.
    anchored = _repeats(texts.mapInArrow(anchors, PACKED), buckets, rule.key_numbers, 1, keep_first=False)
    full = texts.join(anchored.hint("shuffle_hash"), "near").select("doc_id", "text_key", "text", "places")
    later = _repeats(full.mapInArrow(windows, PACKED), buckets, 3, 2, keep_first=True)
    return texts.join(later.hint("shuffle_hash"), "near", "left").select("doc_id", "text_key", "text", "text_keys", "places").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept_text string, kept_sha256 string"
    )


def _without(text: str | None, starts: np.ndarray, width: int) -> tuple[int, int, list[list[int]], str, str]:
    """A text without the windows of width words at the given starts."""
    words = (text or "").encode().split()
    spans: list[list[int]] = []
    for start in starts[starts < len(words)].tolist():
        if spans and start <= spans[-1][1]:
            spans[-1][1] = min(start + width, len(words))
        else:
            spans.append([start, min(start + width, len(words))])
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    joined = b" ".join(kept + words[at:])
    return len(words), sum(b - a for a, b in spans), spans, joined.decode(), hashlib.sha256(joined).hexdigest()


def without_repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 20-word windows that occur earlier, found by difference-cover anchors."""
    result = remove_repeated_passages(read_table(spark, table_path(sf_dir, "documents")), DifferenceCover(width=20))
    return result.select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")


def without_long_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 50-word passages that occur earlier, found by a sparse suffix array."""
    result = remove_repeated_passages(read_table(spark, table_path(sf_dir, "documents")), SparseSuffixes(width=50))
    return result.select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")
