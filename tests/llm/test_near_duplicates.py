"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random

import numpy as np

from mercado.llm.components import connected_components
from mercado.llm.near_duplicates import near_duplicate_groups, registers


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def corpus():
    """Texts made up for the test: chains of near copies around the threshold, one large group, odd rows."""
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(4000)}"
    rows, number = [], 500
    for _ in range(25):
        words = [word() for _ in range(rng.choice([8, 30, 120, 300]))]
        for _ in range(8):
            rows.append((number := number - 1, " ".join(words)))
            for _ in range(max(1, len(words) // 45)):
                words[rng.randrange(len(words))] = word()
    base = [word() for _ in range(150)]
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(150)] = word()
        rows.append((1000 + i, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, "\n "), (4, "A B c"), (5, "a b C"), (6, "a b c d"), (7, "É b c"), (8, "é b c")]
    return rows


def test_matches_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, band string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs.repartition(4)).collect()}
    assert got == brute_force(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (2, "a B")]
    out = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in out) == [("2", 2, True), ("3", 2, False), ("3", 2, False), ("None", 2, False)]


def test_different_texts_without_an_id_of_their_own(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (7, f"{a} more"), (7, b), (None, c), (None, f"{c} more"), (None, f"{b} more"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs).join(docs.selectExpr("xxhash64(text) text_key", "text"), "text_key").collect()
    got = {r.text: (r.component_id, r.kept) for r in found}
    assert got.pop(c)[0] is got[f"{c} more"][0] is None
    assert sum(r.kept for r in found if r.text.startswith("c")) == 1
    del got[f"{c} more"]
    assert got == {a: (1, True), f"{a} more": (1, False), b: (7, True), f"{b} more": (7, False), "alone": (None, True)}


def test_registers_of_a_union_are_maxima():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (900, 5000))
    assert (registers(np.concatenate([a, b])) == np.maximum(registers(a), registers(b))).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200) if i != 100] + [(7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 if i <= 100 else 101 for i in range(201) if i not in (0, 101)}
