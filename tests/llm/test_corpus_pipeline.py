"""The stages of the corpus pipeline, on the sample tables and on odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline


def test_each_stage_keeps_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.written(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    placed = pipeline.STAGES[-1][1](spark, docs, odd_dir)
    with_text = docs.filter("text <> ''").select("doc_id").distinct().count()
    assert placed.select("doc_id").distinct().count() == with_text


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, "something else"), (4, "something else"), (4, text), (5, None), (5, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, component_id string")
    left = Counter((r.doc_id, r.text) for r in pipeline.without_near_duplicates(spark, docs, "").collect())
    assert left == {(1, text): 1, (4, "something else"): 1, (5, None): 1, (None, "no id"): 1}


def test_mix_repeats_and_drops_documents(spark):
    rows = [(i, "word " * 10, "a" if i < 900 else "c" if i < 1000 else "b") for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r.source for r in pipeline.mixed_sources(spark, docs, "").collect())
    assert taken == {"a": 500, "b": 300, "c": 300}


def test_stages_take_clashing_columns_and_empty_tables(spark, odd_dir):
    extra = {"taken": 1, "copy": 2, "copies": 3, "text_key": 4, "document": 5}
    schema = ", ".join(["doc_id long, text string, source string", *(f"{name} int" for name in extra)])
    docs = spark.createDataFrame([(i, f"{i} " + "word " * 10, "a", *extra.values()) for i in range(50)], schema)
    mixed = pipeline.mixed_sources(spark, docs, odd_dir)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(extra.values())}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).collect() == []
