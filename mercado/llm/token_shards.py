"""Token ids of documents as binary shards in training order.

1. Each text becomes token ids, closed by an end mark, and the ids are packed into
   sequences of ``SEQUENCE_TOKENS`` without gaps between documents.  The last sequence
   that a task packs is filled up with end marks.
2. A keyed Feistel permutation gives every sequence a slot from 0 to their number less
   one.  Numbers beyond the last slot are sent through it again (cycle-walking).
3. Sequences are dealt out by range of slots, and each range is written as one file.

A file holds its sequences in the order of slots, as little-endian 16-bit ids followed by
one line feed, so slot s starts at byte ``(s % sequences per shard) * (2 * tokens + 1)``
of shard ``s // sequences per shard``, and a training run can stop and go on anywhere.

``placed`` says where each document went.  Texts that are null or empty have no tokens
and no place.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.word_arrays import mix
from mercado.llm.work_tables import written
from mercado.runtime import new_run_dir
from mercado.sources.tables import read_table, table_path

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 64 << 20
KEY = 20
VOCABULARY = "byte_bpe_50k.tiktoken"
# Where the vocabulary's byte pairs may not cross: contractions, words, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 20
SMALL_FILES = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}


@cache
def _zstd() -> pa.Codec:
    """Ids travel compressed."""
    return pa.Codec("zstd", compression_level=9)


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks; the id after the last one marks the end of a document."""
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; very long ones are encoded in pieces that end before a space between words."""
    found, at = [], 0
    while at < len(text):
        end = at + PIECE_CHARS
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1 : end + 2].isalpha()):
            end += 1
        found.append(np.array(tokenizer.encode_ordinary(text[at:end]), dtype=np.uint16))
        at = end
    return np.concatenate(found or [np.zeros(0, np.uint16)])


def slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """A permutation of 0..total-1, applied to some of its numbers."""
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + step + 1) << 40)) & low)
        out[walking] = (left << half) | right
        walking = out >= total
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: bytes, tokens: int) -> DataFrame:
    """``part`` and ``number`` of each sequence, its ``ids``, and the ``pieces`` of documents in it."""
    end_mark = len(ranks.splitlines())
    piece = "struct<doc_id: long, first_token: long, at: int, n_tokens: int>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = encoding(ranks), TaskContext.get().partitionId(), 0
        ids, used, pieces = np.full(tokens, end_mark, dtype="<u2"), 0, []
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("at", pa.int32()), ("n_tokens", pa.int32())]))

        def full() -> pa.RecordBatch:
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([ids.tobytes()], pa.binary()), pa.array([pieces], kind)]
            return pa.record_batch(columns, ["part", "number", "ids", "pieces"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own, done = token_ids(tokenizer, text.as_py() or ""), 0
                marked = np.append(own, np.uint16(end_mark)) if len(own) else own
                while done < len(marked):
                    n = min(len(marked) - done, tokens - used)
                    ids[used : used + n] = marked[done : done + n]
                    if done < len(own):
                        pieces.append({"doc_id": doc_id, "first_token": done, "at": used, "n_tokens": min(n, len(own) - done)})
                    done, used = done + n, used + n
                    if used == tokens:
                        yield full()
                        number, used, pieces = number + 1, 0, []
                        ids[:] = end_mark
        if used:
            yield full()

    return docs.select("doc_id", "text").mapInArrow(pack, f"part int, number long, ids binary, pieces array<{piece}>")


def write_token_shards(docs: DataFrame, ranks: bytes, folder: str, tokens: int = SEQUENCE_TOKENS, key: int = KEY) -> DataFrame:
    """Write ``folder``/shard=<n>/ and return ``placed``: which tokens of which document lie where.

    Its columns are ``doc_id``, ``first_token`` and ``n_tokens`` (of the document),
    ``slot``, ``at`` (the place in the sequence), ``shard`` and ``byte_offset`` (of the sequence).
    """
    packed = written(packed_sequences(docs, ranks, tokens), "sequences", **SMALL_FILES)
    # One number per task that packed: how many sequences come before its own.
    counts = {r["part"]: r["count"] for r in packed.groupBy("part").count().collect()}
    total, before = sum(counts.values()), np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    for part in sorted(counts):
        before[part + 1 :] += counts[part]

    @F.arrow_udf("long")
    def slot(part: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(slots(before[part.to_numpy()] + number.to_numpy(), total, key))

    @F.arrow_udf("binary")
    def smaller(ids: pa.Array) -> pa.Array:
        return pa.array([_zstd().compress(x.as_buffer(), asbytes=True) for x in ids], pa.binary())

    @F.arrow_udf("binary")
    def whole(ids: pa.Array) -> pa.Array:
        return pa.array([_zstd().decompress(x.as_buffer(), 2 * tokens, asbytes=True) for x in ids], pa.binary())

    stride = 2 * tokens + 1
    per_shard = max(1, SHARD_BYTES // stride)
    placed = packed.withColumn("slot", slot("part", "number")).withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    dealt = placed.select("shard", "slot", smaller("ids").alias("ids")).repartitionById(max(1, -(-total // per_shard)), F.col("shard"))
    shards = dealt.withColumn("ids", whole("ids")).sortWithinPartitions("shard", "slot")
    shards.select("shard", F.col("ids").cast("string").alias("ids")).write.partitionBy("shard").option("lineSep", "\n").text(folder)
    where = placed.select("slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), F.explode("pieces").alias("piece"))
    return where.select("piece.doc_id", "piece.first_token", "piece.n_tokens", "slot", "piece.at", "shard", "byte_offset")


def vocabulary(folder: str | None = None) -> bytes:
    """The file of ranks, from the folder given or named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards; returns where each one lies."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    return write_token_shards(docs, vocabulary(), new_run_dir(spark, "token-shards"))
