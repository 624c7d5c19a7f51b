"""Benchmark passages in documents against a search of every phrase at every place."""

from __future__ import annotations

import hashlib
import random
import re

from mercado.llm import contamination as c

DOCS = "note string, doc_id long, text string, items string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for i in range(max(1, len(theirs) - 12) if theirs else 0):
            phrase = theirs[i : i + 13]
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_every_phrase_at_every_place(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["a", "b", "The", "é9", "x-y", "Über", "i̇"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(12)] + [(90, None), (91, ""), (92, "?!"), (None, "rare words alone"), (93, "b " * 20)]
    docs = [(i, some(rng.choice([0, 5, 40, 300]))) for i in range(40)]
    docs += [(100 + i, f"{some(30)}, {text} {some(9)}") for i, (_, text) in enumerate(items)]
    docs += [(7, None), (7, ""), (None, items[3][1]), (None, None), (8, "B," * 500), (9, "rare words alone"), (9, "rare words alone")]
    table = spark.createDataFrame([("", i, t, "") for i, t in docs], DOCS).repartition(4)
    got = c.contamination(table, spark.createDataFrame(items, "item_id long, text string"), slack=c.SLACK).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:]))
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted([(i, *brute_force(t, items)) for i, t in docs], key=key)


def test_proximity(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    texts = ["one two three four five six", "one two so three four and five six", "six one far far far far two five far far far far three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    anchored = c.anchors(docs, c.phrases(items))
    near = c.proximity_matches(c.anchor_index(docs, anchored), anchored, slack=2)
    assert {r.doc_id for r in near.collect()} == {0, 1}
    found = {r.doc_id: (r.n_hit, r.items, r.near_items) for r in c.contamination(docs, items, slack=2).collect()}
    assert found == {0: (6, ["1"], ["1"]), 1: (0, [], ["1"]), 2: (0, [], [])}


def test_query_lists_items_by_their_digest(spark, tmp_path):
    items = [(9, "nine little words"), (10, "ten other words"), (11, "never found")]
    docs = [(1, "here are nine little words, and TEN other words"), (2, "nothing here"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {tuple(r[:6]) for r in c.contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == {(1, 9, 6, 2, digest("10,9"), True), (2, 2, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert c.contamination(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert c.contamination(one, items).first()[:3] == (1, 2, 0)
