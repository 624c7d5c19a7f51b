"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random

import pytest

from mercado.llm.repeated_passages import DifferenceCover, SparseSuffixes, remove_repeated_passages


def brute_force(rows, width):
    """Removed word positions and kept text per document, from every window of every text."""
    split = {i: (text or "").encode().split() for i, text in rows}
    earliest = {}
    for i in sorted(split):
        for at in range(len(split[i]) - width + 1):
            earliest.setdefault(tuple(split[i][at : at + width]), (i, at))
    out = {}
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - width + 1):
            if earliest[tuple(words[at : at + width])] != (i, at):
                gone.update(range(at, at + width))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    """Texts made up for the test: shared passages at odd offsets, copies, loops, short and empty rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["der", "the", "ñu", "a", "b-c"]) + str(rng.randrange(60))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 49, 50, 51, 75, 140)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(40))]
            if rng.random() < 0.6:
                words += rng.choice(passages)
        rows.append((1000 - i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(2, None), (3, ""), (4, " \n "), (5, "x " * 300), (6, "y " * 49), (7, "A b " * 30), (8, "a b " * 30)]
    rows += [(9, rows[0][1]), (10, rows[0][1]), (11, "word joined " * 25)]
    return rows


@pytest.mark.parametrize("rule", [DifferenceCover(width=20), SparseSuffixes(width=50)])
def test_matches_brute_force(spark, rule):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, places string, doc int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs.repartition(5), rule).collect()}
    want = brute_force(rows, rule.width)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    empty = remove_repeated_passages(spark.createDataFrame([], schema), DifferenceCover(width=20))
    assert empty.collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, "é " + text)]
    out = remove_repeated_passages(spark.createDataFrame(rows, schema), DifferenceCover(width=20)).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.removed) for r in out) == [
        ("1", 0, []), ("1", 0, []), ("2", 30, [[1, 31]]), ("None", 30, [[0, 30]])
    ]
    assert {r.kept_text for r in out} == {text, "é", ""}


@pytest.mark.parametrize("rule", [DifferenceCover(width=20), SparseSuffixes(width=50)])
@pytest.mark.parametrize("shared_id", [None, 7, 2**63 - 1])
def test_different_texts_without_an_id_of_their_own(spark, rule, shared_id):
    some = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage, tail = some("p", 60), some("t", 60)
    # The passage stands at the same place in two texts and at another in the third; a text's tail lies beyond the end of the others.
    texts = [passage + some("a", 300) + tail, passage + some("b", 5), some("c", 30) + passage]
    rows = [(shared_id, " ".join(words)) for words in texts] + [(5, " ".join(tail))]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), rule).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(i) for i, _ in rows)
    assert sorted(w for r in out for w in r.kept_text.split()) == sorted({w for words in texts for w in words})
    assert sum(r.n_removed for r in out) == 60 + 2 * 60
