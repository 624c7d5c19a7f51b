"""Benchmark passages in training documents, found with a positional inverted index.

A phrase is ``PHRASE_WORDS`` consecutive words of a benchmark item; a shorter item is
one phrase.  Words are runs of letters a-z (A-Z read as a-z), digits and characters
beyond ASCII.

1. How often each benchmark word occurs in the documents is counted.
2. The ``ANCHORS`` rarest words of each phrase are its anchors.
3. The index stores every place in the documents where an anchor stands.
4. A phrase's lists, each moved back by the anchor's offset in the phrase, are
   intersected: only a start that all of them share can be an occurrence.
5. The index keeps the words around a phrase's rarest anchor; they must equal the phrase.
6. The same lists, intersected with some play, give passages that were edited: the anchors
   stand nearly as in the phrase.

Everything is DataFrame functions.  The words to look for are sent to the executors in
blocks of about ``BLOCK_WORDS``, each with a pass over the documents, so memory stays
bounded however large the benchmark is.

Documents without text have no words and no hits.  Rows that share a ``doc_id`` are
judged each by its own text.  Items without words are ignored; those without
``item_id`` give hits but are not listed.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.work_tables import written
from mercado.sources.tables import read_table, table_path

PHRASE_WORDS = 13
ANCHORS = 3
BLOCK_WORDS = 200_000
# A document is contaminated when at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20
# By how many words the anchors of an edited passage may be moved against each other.
SLACK = 2


def words(text: str) -> Column:
    """The words of a text column; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrases(items: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """Each distinct phrase once: ``phrase_id``, ``phrase`` (its words) and ``items`` that hold it."""
    texts = items.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    cut = texts.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("phrase"))
    found = cut.groupBy("phrase").agg(F.collect_set("item").alias("items"))
    return written(found.select(F.monotonically_increasing_id().alias("phrase_id"), "phrase", "items"), "phrases")


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (tells texts of one doc_id apart) and ``words``."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("words"))


def anchors(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rarest words of each phrase whose words all occur: ``term``, ``offset``, ``rank`` and the phrase."""
    terms = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    known = written(terms.select("term").distinct(), "phrase-words")
    # explode_outer reads the words once; explode would split every text again to skip empty ones.
    counts = _identified(docs).select(F.explode_outer("words").alias("term")).join(known, "term").groupBy("term").count()
    ranked = terms.join(written(counts, "word-counts"), "term").groupBy("phrase_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("all")
    )
    full = wanted.join(ranked, "phrase_id").filter(F.size("all") == F.size("phrase"))
    lists = F.slice("all", 1, ANCHORS)
    out = full.select("phrase_id", "phrase", F.size(lists).alias("n_lists"), F.posexplode(lists).alias("rank", "at"))
    return written(out.select("phrase_id", "phrase", "n_lists", "rank", "at.term", "at.offset"), "anchors")


def anchor_index(docs: DataFrame, anchored: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """Every place of every anchor: ``term``, ``doc_id``, ``text_key``, ``place``, and the words ``around`` a rarest one."""
    terms = anchored.groupBy("term").agg((F.min("rank") == 0).alias("leads"))
    blocks = -(-terms.count() // BLOCK_WORDS) or 1
    terms = written(terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))), "anchor-words")
    tokens = _identified(docs).select("*", F.posexplode_outer("words").alias("place", "term"))
    first = F.greatest(F.col("place") - width + 1, F.lit(0))
    around = F.when(F.col("leads"), F.slice("words", first + 1, 2 * width - 1))
    parts = [
        tokens.join(F.broadcast(terms.filter(F.col("block") == block)), "term").select("term", "doc_id", "text_key", "place", around.alias("around"))
        for block in range(blocks)
    ]
    return written(reduce(DataFrame.union, parts), "anchor-index")


def phrase_matches(index: DataFrame, anchored: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """Exact occurrences: ``doc_id``, ``text_key``, ``phrase_id``, ``start`` and ``end`` (word numbers, end exclusive)."""
    moved = index.join(anchored, "term").withColumn("start", F.col("place") - F.col("offset")).filter("start >= 0")
    before = F.least(F.col("place"), F.lit(width - 1))  # words that `around` holds before the anchor
    same = F.slice("around", before - F.col("offset") + 1, F.size("phrase")) == F.col("phrase")
    shared = moved.groupBy("doc_id", "text_key", "phrase_id", "start").agg(
        F.bit_or(F.expr("shiftleft(1, rank)")).alias("lists"), F.first("n_lists").alias("n_lists"), F.max(F.when(F.col("rank") == 0, same)).alias("same"),
        F.first(F.size("phrase")).alias("length"),
    )
    return shared.filter("lists = shiftleft(1, n_lists) - 1 and same").select("doc_id", "text_key", "phrase_id", "start", (F.col("start") + F.col("length")).alias("end"))


def proximity_matches(index: DataFrame, anchored: DataFrame, slack: int) -> DataFrame:
    """Documents and phrases whose anchors stand nearly as in the phrase: ``doc_id``, ``text_key``, ``phrase_id``.

    Found for certain when the anchors are moved against each other by up to ``slack``
    words, never when by more than twice that.
    """
    start = F.col("place") - F.col("offset")
    cell = F.floor(start / (slack + 1))
    moved = index.join(anchored, "term").select(
        "doc_id", "text_key", "phrase_id", "n_lists", F.expr("shiftleft(1, rank)").alias("list"), F.explode(F.array(cell, cell + 1)).alias("cell")
    )
    near = moved.groupBy("doc_id", "text_key", "phrase_id", "cell").agg(F.bit_or("list").alias("lists"), F.first("n_lists").alias("n_lists"))
    return near.filter("lists = shiftleft(1, n_lists) - 1").select("doc_id", "text_key", "phrase_id").distinct()


def _covered(spans: str) -> Column:
    """How many words lie in at least one of the sorted spans."""
    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    add = lambda done, s: F.struct(
        F.greatest(done["upto"], s["end"]).alias("upto"),
        (done["n"] + F.greatest(s["end"] - F.greatest(done["upto"], s["start"]), F.lit(0))).cast("long").alias("n"),
    )
    return F.aggregate(spans, nothing, add, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame, slack: int | None = None) -> DataFrame:
    """The benchmark passages of each document, one row per row of ``docs``.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside a phrase), ``items`` (sorted),
    ``contaminated``, ``text_key`` and ``near_items``: the items with a phrase that stands in
    the document exactly or, with ``slack`` given, nearly (:func:`proximity_matches`).  Near
    matches have no part in the other columns.
    """
    docs = docs.select("doc_id", "text")
    wanted = phrases(items)
    anchored = anchors(docs, wanted)
    index = anchor_index(docs, anchored)
    found = phrase_matches(index, anchored)
    if slack is not None:
        found = found.unionByName(proximity_matches(index, anchored, slack), allowMissingColumns=True)
    exact = F.col("start").isNotNull()
    listed = lambda held: F.sort_array(F.array_distinct(F.flatten(F.collect_set(held))))
    hits = found.join(wanted.select("phrase_id", "items"), "phrase_id").groupBy("doc_id", "text_key").agg(
        _covered(F.sort_array(F.collect_set(F.when(exact, F.struct("start", "end"))))).alias("n_hit"),
        listed(F.when(exact, F.col("items"))).alias("items"), listed("items").alias("near_items"),
    ).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items", "near_items")
    sizes = _identified(docs).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    filled = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return sizes.join(written(hits, "hits"), same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), filled("items"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"), "text_key", filled("near_items"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words that stand in benchmark passages, and the items it nearly holds."""
    found = contamination(read_table(spark, table_path(sf_dir, "documents")), read_table(spark, table_path(sf_dir, "benchmark")), SLACK)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items",
    )
