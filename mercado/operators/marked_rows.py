"""Picking marked rows out of a large table without shuffling it.

A mark is one bit at a row's number, so the marks of a table are small enough to be sent to
every task, whatever its rows hold.

* :func:`without` leaves marked rows out.  Rows are known by ``turn`` (the batch that wrote
  them) and ``place``, a number that ``monotonically_increasing_id`` gave them when they were
  written.
* :func:`sieve` keeps the rows that an exact join by a key could match, so that the join does
  not shuffle the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of a sieve: 16 MB at most.  Keys that are so far apart share a mark.
SIEVE_MARKS = 2**27


def _address(number: Column) -> tuple[Column, Column, Column]:
    """Chunk, word and bit of a row's number: a chunk has 64 words of 64 bits."""
    return F.shiftright(number, 12), F.shiftright(number, 6).bitwiseAND(63).cast("int"), number.bitwiseAND(63).cast("int")


def _marks(marked: DataFrame, number: Column, *by: str) -> DataFrame:
    """``chunk, marks`` for each value of ``by``: the words of each chunk that has marked rows."""
    chunk, word, bit = _address(number)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    words = marked.groupBy(*by, chunk.alias("chunk"), word.alias("word")).agg(bits)
    return words.groupBy(*by, "chunk").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("marks"))


def _is_marked(number: Column) -> Column:
    _, word, bit = _address(number)
    return F.coalesce(F.getbit(F.element_at("marks", word), bit) == 1, F.lit(False))


def without(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """``rows`` less those whose ``turn`` and ``place`` are in ``marked``."""
    place = F.col("place")
    marks = F.broadcast(_marks(marked, place, "turn"))
    chunked = rows.withColumn("chunk", _address(place)[0]).join(marks, ["turn", "chunk"], "left")
    return chunked.where(~_is_marked(place)).select(*rows.columns)


def sieve(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose whole number ``key`` is in ``wanted``, and those that share a mark with them."""
    number = F.col(key).cast("long").bitwiseAND(F.lit(SIEVE_MARKS - 1))
    marks = F.broadcast(_marks(wanted, number))
    return rows.withColumn("chunk", _address(number)[0]).join(marks, "chunk").where(_is_marked(number)).select(*rows.columns)
