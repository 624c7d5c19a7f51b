"""Text scores against counts kept in plain dictionaries."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercado.llm import language_model
from mercado.llm.monotone import MonotoneSequence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_scores(rows):
    texts = [(i, held, [*WORD.findall((text or "").translate(UPPER)), "\n"]) for i, text, held in rows]
    learned = [t for _, held, t in texts if not held]
    one, two = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    base = lambda w: (one[w] + 1) / (one.total() + len(one) + 1)
    after = lambda v, w: (two[v, w] + language_model.PRIOR * base(w)) / (one[v] + language_model.PRIOR)
    out = []
    for i, held, t in texts:
        score = math.log10(base(t[0])) + sum(math.log10(after(v, w)) for v, w in zip(t, t[1:]))
        out.append((i, bool(held), len(t), sum(one[w] > 0 for w in t), one.total(), sum(math.log10(base(w)) for w in t), score))
    return out


@pytest.mark.parametrize("block_tokens, part_tokens", [(1_000_000, 4_000_000), (2000, 1500)])
def test_matches_plain_counts(spark, monkeypatch, block_tokens, part_tokens):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(language_model, "PRIOR", 2.0)
    rng = random.Random(8)
    words = ["The", "the", "of", "Ñandú", "x.y", *(f"w{i}" for i in range(200))]
    text = lambda n: " ".join("the" if rng.random() < 0.3 else rng.choice(words[: rng.choice([4, 205])]) for _ in range(n))
    rows = [(i, text(rng.choice([1, 2, 20, 60])), rng.random() < 0.2) for i in range(300)]
    rows += [(400, None, False), (401, "", True), (402, " \n", False), (403, text(30_000), False), (404, "never seen", True), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, held boolean, score double").repartition(3)
    got = sorted(map(tuple, language_model.text_likelihood(table, F.col("held")).collect()))
    want = sorted(plain_scores(rows))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5] == pytest.approx(w[5], rel=1e-9)
        assert abs(g[6] - w[6]) <= 0.5 / language_model.STEPS * w[2] + 1e-9


def test_nothing_to_learn_from_and_empty_table(spark):
    table = spark.createDataFrame([(None, "one two"), (2, None)], "doc_id long, text string")
    got = language_model.text_likelihood(table, F.lit(True)).collect()
    assert sorted(r[2:] for r in got) == [(1, 0, 0, 0.0, 0.0), (3, 0, 0, 0.0, 0.0)]
    assert language_model.text_likelihood(table.limit(0), F.lit(False)).collect() == []


def test_held_out_documents_are_likelier_after_their_neighbours(spark, sf_dir):
    rows = language_model.document_likelihood(spark, sf_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("most", [3, 1000, 2**40, 2**63])
def test_monotone_sequence(most):
    rng = np.random.default_rng(9)
    for size in (0, 1, 5, 3000):
        values = np.sort(rng.integers(0, most, size, dtype=np.uint64))
        sequence = MonotoneSequence(values)
        assert (sequence.values(np.arange(size)) == values).all()
        wanted = np.concatenate([values, values + np.uint64(1), rng.integers(0, most, 50, dtype=np.uint64), np.array([0, most], np.uint64)])
        assert (sequence.successors(wanted) == np.searchsorted(values, wanted)).all()
