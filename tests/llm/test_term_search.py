"""Ranked documents against plain whole-number scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from mercado.llm import term_search
from mercado.sources.tables import read_table, table_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(documents, items, best=50):
    terms = [(i, Counter(TERM.findall((text or "").translate(UPPER)))) for i, text in documents]
    terms = [(i, t) for i, t in terms if t]
    count, length = len(terms), sum(t.total() for _, t in terms)
    out = []
    for item, text in items:
        wanted = set(TERM.findall((text or "").translate(UPPER)))
        weight = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(w in t for _, t in terms) + 1))) for w in wanted}
        scores = []
        for i, t in terms:
            m = 50 + 50 * t.total() * count // length
            score = sum(weight[w] * (10**9 * t[w] // (1000 * t[w] + 20 * m)) for w in wanted if w in t)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, n, i, -s) for n, (s, _, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def key(rows):
    return sorted(rows, key=lambda r: (str(r[0]), r[3], r[1]))


@pytest.mark.parametrize("slice_documents, terms_at_once", [(8192, 200_000), (40, 60)])
def test_matches_plain_scores(spark, monkeypatch, slice_documents, terms_at_once):
    monkeypatch.setattr(term_search, "SLICE_DOCUMENTS", slice_documents)
    monkeypatch.setattr(term_search, "TERMS_AT_ONCE", terms_at_once)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["Año", "ÑU", "x_y", "İstanbul", "the"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([5, 40, 305])]) for _ in range(n))
    documents = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, " .,- "), (1003, documents[0][1]), (1004, documents[0][1]), (1005, "The-THE the"), (1006, text(30_000))]
    items = [(i, text(20)) for i in range(12)] + [(20, None), (21, "..."), (22, "absent"), (23, "the"), (24, documents[0][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    got = term_search.search(docs, spark.createDataFrame([*items, items[0]], "item_id int, text string"))
    assert key(map(tuple, got.collect())) == key(plain_search(documents, items))


def test_rows_without_ids(spark):
    documents = [(None, "one two"), (5, "one two"), (None, "three")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    got = term_search.search(docs, spark.createDataFrame([(None, "two"), (None, "three")], "item_id string, text string"))
    assert sorted((r.rank, r.doc_id or 0) for r in got.collect()) == [(1, 0), (1, 5), (2, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert term_search.search(docs, items).collect() == []
    assert term_search.search(docs, items.limit(0)).collect() == []


def test_given_tables(spark, sf_dir):
    documents, items = (read_table(spark, table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    want = plain_search([tuple(r) for r in documents.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert key(map(tuple, term_search.documents_for_benchmark(spark, sf_dir).collect())) == key(want)
