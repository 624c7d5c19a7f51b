"""From raw documents to training data.

Each stage takes the documents that the one before kept, and its result is written as a
table before the next one reads it.  Rows without ``doc_id`` or text are treated like any
other row, as far as a stage's own rules say nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.contamination import contamination
from mercado.llm.mixing import mix_sources
from mercado.llm.near_duplicates import near_duplicate_groups
from mercado.llm.quality import fit_quality, good_documents
from mercado.llm.token_shards import vocabulary, write_token_shards
from mercado.llm.work_tables import written
from mercado.runtime import new_run_dir
from mercado.sources.tables import read_table, table_path


def _same_row(docs: DataFrame, judged: DataFrame):
    """Rows that share a doc_id are told apart by their text."""
    return docs["doc_id"].eqNullSafe(judged["doc_id"]) & (F.xxhash64(docs["text"]) == judged["text_key"])


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out what a classifier, learned from the labels, takes for bad."""
    return good_documents(docs, fit_quality(docs, read_table(spark, table_path(sf_dir, "labels"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that are repeated whole."""
    groups = written(near_duplicate_groups(docs), "near-duplicates")
    left = docs.join(groups.filter("not kept"), _same_row(docs, groups), "left_anti")
    repeated = written(groups.filter("kept").groupBy("doc_id", "text_key").count().filter("count > 1"), "repeated-rows")
    once = left.join(repeated, _same_row(left, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, _same_row(left, repeated), "left_anti").union(once)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that benchmark passages make up too much of."""
    found = contamination(docs, read_table(spark, table_path(sf_dir, "benchmark"))).filter("contaminated")
    found = written(found.select("doc_id", "text_key").distinct(), "contaminated")
    return docs.join(found, _same_row(docs, found), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources says: not at all, or up to three times."""
    mixed = mix_sources(docs).groupBy("doc_id", "text_key").agg(F.avg("copies").alias("copies"))
    mixed = written(mixed.filter("copies > 0"), "mix")
    # Rows repeated whole have one average, which chance makes whole numbers of.
    copies = F.floor(mixed["copies"] + F.rand(4)).cast("int")
    # The document travels as one column, so that none of its own can clash.
    document = F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("document")
    taken = docs.join(mixed, _same_row(docs, mixed)).select(document, copies.alias("copies"))
    return taken.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids in training order; returns where each document lies."""
    return write_token_shards(docs, vocabulary(), new_run_dir(spark, "token-shards"))


STAGES = [
    ("quality classifier", good_texts),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token ids", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
