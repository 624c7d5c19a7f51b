"""How likely texts are under a language model learned from the corpus itself.

Tokens are words (``[^\\x20\\x09-\\x0D]+``, A-Z read as a-z) and one end for each text.  With
``c`` the counts in the learned texts, ``N`` their tokens and ``V`` the distinct ones, a text
has two scores, both sums of decimal logarithms over its tokens:

* base: each token by itself, ``(c(w) + 1) / (N + V + 1)``;
* score: each token after the one before it, ``(c(v w) + M * base(w)) / (c(v) + M)`` with ``M``
  = ``PRIOR``; a text's first token has its base probability.

The counts of all pairs of tokens are a trie, dealt to parts that each fit a task:

1. Texts are packed into blocks; a block stores each distinct token once.
2. Every block asks each part for the tokens that belong there.  The part sums what the
   blocks learned and answers with the totals.
3. The same is done for pairs, which belong where their first token does.  A token too
   frequent for one part is spread over several by what follows it.  A part builds its trie:
   first tokens, monotone pointers to their followers, and for every follower the smoothed
   probability ``c(v w) / (c(v) + M)`` in one byte (about 5% exact).  Followers are stored
   relative to where the one before them ends, and found by successor search.
4. Each block adds up the answers for its texts.

Blocks ask once for each distinct token or pair, so a very frequent one is no heavier than a
rare one.  Tokens are told apart by 64-bit hashes, followers of one token by 32 bits.

Null and empty texts consist of their end.  Every row is scored by itself, repeated ones too.
With nothing to learn from, every token has probability one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.monotone import MonotoneSequence
from mercado.llm.word_arrays import mix, word_blocks
from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

PRIOR = 1000.0
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 4_000_000
END = np.uint64(1)  # no word has this hash, but for a chance of 2**-64
STEPS = 25  # of a probability's byte, for each power of ten
ABSENT = 255

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, size long, learned long, words binary, tokens binary"
ANSWERS = "block long, pairs boolean, begin long, answer binary"


def _packed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _blocks(texts: DataFrame) -> DataFrame:
    """Texts in blocks: the distinct tokens' hashes in order, and each text's tokens as places among them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, held, lengths, tokens = [], [], [], []

        def row() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            size, out = np.concatenate(lengths), np.concatenate([h.to_numpy(zero_copy_only=False) for h in held])
            columns = [[number], [pa.concat_arrays(ids).to_pylist()], [out], [size], [size.sum()], [size[~out].sum()], [_packed(words, np.uint64)], [_packed(places, np.int32)]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for part in word_blocks(batch["text"], fold_case=True):
                ids.append(batch["doc_id"][part.lo : part.hi])
                held.append(batch["held_out"][part.lo : part.hi])
                lengths.append(np.diff(part.first) + 1)
                tokens.append(np.insert(part.hashes, part.first[1:], END))
                if sum(map(len, tokens)) >= BLOCK_TOKENS:
                    yield row()
                    number += 1
                    ids, held, lengths, tokens = [], [], [], []
        if tokens:
            yield row()

    return texts.mapInArrow(pack, BLOCKS)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, words, tokens, learned): whether each token belongs to a text to learn from."""
    for batch in batches:
        for row in batch.to_pylist():
            learned = np.repeat(~np.array(row["held_out"], bool), row["lengths"])
            yield row["block"], _unpacked(row["words"], np.uint64), _unpacked(row["tokens"], np.int32), learned


def _share(hashes: np.ndarray, parts) -> np.ndarray:
    """Hashes in order dealt to parts in order."""
    return ((hashes >> np.uint64(32)) * np.asarray(parts).astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _runs(parts: np.ndarray) -> list[tuple[int, int]]:
    """The stretches of equal values."""
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _word_counts(blocks: DataFrame, parts: int, frequent: float) -> DataFrame:
    """Every block's tokens with their counts in all learned texts.

    Each part also tells how many distinct tokens were learned, and which occur more than
    ``frequent`` times.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, tokens, learned in _block_rows(batches):
            counts = np.bincount(tokens[learned], minlength=len(words))
            part = _share(words, parts)
            rows = [(int(part[a]), block, a, _packed(words[a:b], np.uint64), _packed(counts[a:b], np.int32)) for a, b in _runs(part)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["part", "block", "begin", "words", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        words = [_unpacked(w.as_py(), np.uint64) for w in asked["words"]]
        counts = np.concatenate([_unpacked(c.as_py(), np.int32) for c in asked["counts"]])
        distinct, places = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(places, counts).astype(np.int64)
        answers = [_packed(totals[p], np.int64) for p in np.split(places, np.cumsum([len(w) for w in words])[:-1])]
        often = np.flatnonzero(totals > frequent)
        none = [None] * (len(answers) - 1)
        columns = {
            "block": asked["block"],
            "pairs": pa.array([False] * len(answers)),
            "begin": asked["begin"],
            "answer": pa.array(answers, pa.binary()),
            "distinct": pa.array([int((totals > 0).sum()), *none], pa.int64()),
            "often": pa.array([distinct[often].view(np.int64), *none], pa.list_(pa.int64())),
            "times": pa.array([totals[often], *none], pa.list_(pa.int64())),
        }
        return pa.table(columns)

    asked = blocks.select("block", "held_out", "lengths", "words", "tokens").mapInArrow(ask, "part long, block long, begin long, words binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, f"{ANSWERS}, distinct long, often array<long>, times array<long>")


def _pairs(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens stand that have one before them, and these pairs as numbers in the order of their hashes."""
    second = np.flatnonzero(words[tokens[:-1]] != END) + 1
    return second, tokens[second - 1].astype(np.int64) * len(words) + tokens[second]


class FollowerTrie:
    """First tokens, pointers to their followers, and the followers' smoothed probabilities."""

    def __init__(self, firsts: np.ndarray, sizes: np.ndarray, followers: np.ndarray, probabilities: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        before = np.concatenate([[0], np.cumsum(followers[ends - 1].astype(np.uint64) + np.uint64(1))[:-1]]) if len(ends) else ends
        self.firsts = MonotoneSequence(firsts)
        self.pointers = MonotoneSequence(np.concatenate([[0], ends]))
        self.followers = MonotoneSequence(np.repeat(before.astype(np.uint64), sizes) + followers)
        self.codes = np.minimum(np.rint(-np.log10(probabilities) * STEPS), ABSENT - 1).astype(np.uint8)

    def find(self, firsts: np.ndarray, sizes: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The bytes of the given followers, ``sizes`` of them for each first token; ABSENT for unknown ones."""
        codes = np.full(len(followers), ABSENT, np.uint8)
        if not self.firsts.size:
            return codes
        place = np.minimum(self.firsts.successors(firsts), self.firsts.size - 1)
        known = self.firsts.values(place) == firsts
        begin, end = (self.pointers.values(place + i).astype(np.int64) for i in (0, 1))
        # Numbers go on from the last follower of the token before.
        base = np.where(begin > 0, self.followers.values(np.maximum(begin - 1, 0)) + np.uint64(1), np.uint64(0))
        wanted = np.repeat(base, sizes) + followers
        at = self.followers.successors(wanted)
        inside = np.flatnonzero(np.repeat(known, sizes) & (at < np.repeat(end, sizes)))
        inside = inside[self.followers.values(at[inside]) == wanted[inside]]
        codes[inside] = self.codes[at[inside]]
        return codes


def _pair_answers(blocks: DataFrame, parts: int, often: dict[int, int], frequent: float) -> DataFrame:
    """Every block's pairs of tokens with their smoothed probabilities, as bytes."""
    heavy = np.array(sorted(often), np.uint64)
    spread = np.array([-(-often[w] // max(int(frequent), 1)) for w in sorted(often)], np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, tokens, learned in _block_rows(batches):
            second, codes = _pairs(tokens, words)
            if not len(codes):
                continue
            distinct, places = np.unique(codes, return_inverse=True)
            counts = np.bincount(places, learned[second]).astype(np.int32)
            first, follower = words[distinct // len(words)], words[distinct % len(words)]
            part = _share(first, parts)
            if len(heavy):
                at = np.minimum(np.searchsorted(heavy, first), len(heavy) - 1)
                split = np.flatnonzero(heavy[at] == first)
                part[split] = (mix(first[split]) % np.uint64(parts)).astype(np.int64) + _share(follower[split], spread[at[split]])
                part[split] %= parts
            rows = []
            for a, b in _runs(part):
                starts = np.flatnonzero(np.diff(first[a:b], prepend=first[a] + np.uint64(1)))
                sizes = np.diff(starts, append=b - a)
                packed = [_packed(first[a:b][starts], np.uint64), _packed(sizes, np.int32), _packed(follower[a:b] >> np.uint64(32), np.uint32), _packed(counts[a:b], np.int32)]
                rows.append((int(part[a]), block, a, *packed))
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["part", "block", "begin", "firsts", "sizes", "followers", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        kinds = {"firsts": np.uint64, "sizes": np.int32, "followers": np.uint32, "counts": np.int32}
        rows = [[_unpacked(v.as_py(), kind) for v in asked[c]] for c, kind in kinds.items()]
        firsts, sizes, followers, counts = map(np.concatenate, rows)
        distinct, place = np.unique(firsts, return_inverse=True)
        pairs = np.repeat(place.astype(np.uint64), sizes) << np.uint64(32) | followers
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order[:1]]))
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        pairs, totals = pairs[order][starts][totals > 0], totals[totals > 0]
        own, begins, number = np.unique(pairs >> np.uint64(32), return_index=True, return_counts=True)
        learned = distinct[own.astype(np.int64)]
        times = np.add.reduceat(totals, begins) if len(begins) else begins
        times = np.array([often.get(w, t) for w, t in zip(learned.tolist(), times.tolist(), strict=True)], float)
        trie = FollowerTrie(learned, number, pairs & np.uint64(2**32 - 1), totals / (np.repeat(times, number) + PRIOR))
        answers = [_packed(trie.find(f, s, w), np.uint8) for f, s, w in zip(*rows[:3], strict=True)]
        return pa.table([asked["block"], pa.array([True] * len(answers)), asked["begin"], pa.array(answers, pa.binary())], ["block", "pairs", "begin", "answer"])

    schema = "part long, block long, begin long, firsts binary, sizes binary, followers binary, counts binary"
    asked = blocks.select("block", "held_out", "lengths", "words", "tokens").mapInArrow(ask, schema)
    return asked.groupBy("part").applyInArrow(answer, ANSWERS)


def _text_scores(learned: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds up the answers to a block for each of its texts."""

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens, lengths = _unpacked(row["tokens"], np.int32), np.array(row["lengths"])
        answers = sorted(answers.select(["pairs", "begin", "answer"]).to_pylist(), key=lambda a: (a["pairs"], a["begin"]))
        counts = np.concatenate([_unpacked(a["answer"], np.int64) for a in answers if not a["pairs"]])
        base = (counts + 1) / (learned + distinct + 1)
        likely = base[tokens]
        starts = np.cumsum(lengths) - lengths
        follows = np.ones(len(tokens), bool)
        follows[starts] = False
        second = np.flatnonzero(follows)
        if len(second):
            codes = np.concatenate([_unpacked(a["answer"], np.uint8) for a in answers if a["pairs"]])
            first = tokens[second - 1]
            _, places = np.unique(first.astype(np.int64) * len(counts) + tokens[second], return_inverse=True)
            code = codes[places]
            seen = np.where(code == ABSENT, 0, 10.0 ** (-code.astype(float) / STEPS))
            likely[second] = seen + PRIOR / (counts[first] + PRIOR) * likely[second]
        total = lambda values: np.add.reduceat(values, starts)
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": lengths.astype(np.int64),
            "n_known": total((counts > 0)[tokens].astype(np.int64)),
            "train_tokens": np.full(len(lengths), learned, np.int64),
            "base_score": total(np.log10(base)[tokens]),
            "score": total(np.log10(np.minimum(likely, 1))),
        }
        return pa.table(columns)

    return score


def text_likelihood(documents: DataFrame, held_out: Column) -> DataFrame:
    """The scores of every text, learned from those for which ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens`` (all that were learned), ``base_score`` and ``score``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    blocks = written(_blocks(texts), "token-blocks", compression="zstd")
    size, learned = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    parts = max(1, -(-size // PART_TOKENS))
    words = written(_word_counts(blocks, parts, learned / parts), "token-counts")
    distinct = words.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    frequent = words.where(F.size("often") > 0).select(F.inline(F.arrays_zip("often", "times"))).collect()  # fewer than parts
    often = {r["often"] % 2**64: r["times"] for r in frequent}
    answers = words.select("block", "pairs", "begin", "answer").union(_pair_answers(blocks, parts, often, learned / parts))
    asked = blocks.select("block", "doc_ids", "held_out", "lengths", "tokens")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return asked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_text_scores(learned, distinct), schema)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by the checksum of its doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_likelihood(read_table(spark, table_path(sf_dir, "documents")), held_out)
