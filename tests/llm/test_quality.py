"""The quality score on held-out texts, and on odd ones."""

from __future__ import annotations

import random

from mercado.llm import quality


def test_separates_held_out_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "el"]) for _ in range(rng.randint(1, 4)))
    good = lambda: " ".join(word() for _ in range(rng.randint(1, 200))) + "."
    # Made-up junk: one word repeated, or shouting with marks.
    junk = lambda: rng.choice([lambda: f"{word()} " * rng.randint(20, 90), lambda: "!! ".join(word().upper() for _ in range(50))])()
    texts = [(i, good() if i % 3 else junk(), "") for i in range(1200)]
    odd = [(5000, None, ""), (5001, "", ""), (5002, "x" * 300_000, ""), (5003, "?", ""), (None, "ta ri", ""), (1, texts[1][1], ""), (5004, "a b", "")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string, quality string").repartition(4)
    labels = [(i, int(i % 3 > 0), 0) for i in range(1200)] + [(9999, 1, 0), (5000, 0, 0), (3, None, 0), (None, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text int")
    model = quality.fit_quality(docs, labels)
    found = quality.score_quality(docs, model).withColumn("held_out", quality.held_out()).collect()
    assert len(found) == len(texts) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 1200]
    assert len(unseen) > 300 and sum(r.predicted == (r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)
    again = {r.doc_id: r.score for r in quality.score_quality(docs.repartition(2), quality.fit_quality(docs, labels)).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-9 for r in found)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert quality.score_quality(one, quality.fit_quality(one, labels)).first().score == 0.5
