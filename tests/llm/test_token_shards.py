"""Token shards: exact round trip of every document, and the order of slots."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from mercado.llm import token_shards as t


@pytest.mark.parametrize("total", [1, 2, 3, 100, 1000, 4097])
def test_slots_are_a_permutation(total):
    numbers = np.arange(total)
    assert sorted(t.slots(numbers, total)) == numbers.tolist()
    assert total < 100 or (t.slots(numbers, total) != t.slots(numbers, total, key=1)).any()


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(t, "SHARD_BYTES", 3000)
    monkeypatch.setattr(t, "PIECE_CHARS", 500)
    texts = {i: f"Straße {i}, naïve\n\n  números {'más ' * (i % 40)}<|endoftext|>\x00" for i in range(200)}
    texts |= {500: None, 501: "", 502: "long words " * 3000, 503: "x" * 3000, 504: " \n" * 900}
    rows = [(0, i, text, "") for i, text in texts.items()] + [(0, 7, texts[7], "")]
    docs = spark.createDataFrame(rows, "slot int, doc_id long, text string, ids string").repartition(3)
    ranks, folder = t.vocabulary(), str(tmp_path / "shards")
    placed = t.write_token_shards(docs, ranks, folder, tokens=64).collect()

    tokenizer, pieces, seen = t.encoding(ranks), defaultdict(list), set()
    files = {int(p.parent.name.split("=")[1]): p.read_bytes() for p in Path(folder).glob("shard=*/part-*")}
    assert len(files) == len(list(Path(folder).glob("shard=*/part-*"))) > 3
    for r in placed:
        record = files[r.shard][r.byte_offset : r.byte_offset + 129]
        assert record[-1:] == b"\n"
        pieces[r.doc_id].append((r.first_token, np.frombuffer(record[:128], "<u2")[r.at : r.at + r.n_tokens].tolist()))
        seen.add(r.slot)
    assert seen == set(range(sum(map(len, files.values())) // 129))
    for i, text in texts.items():
        found = sorted(pieces[i])
        if i == 7:
            assert found[::2] == found[1::2]
            found = found[::2]
        assert tokenizer.decode([x for _, ids in found for x in ids]) == (text or "")


@pytest.mark.parametrize("tokens", [2, 4, 5])
def test_every_text_is_closed_by_an_end_mark(spark, tokens):
    texts = ["one two three four", "one", "", "one two three", "one two three four five six seven eight"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)
    ranks = t.vocabulary()
    tokenizer, end = t.encoding(ranks), len(ranks.splitlines())
    want = [x for text in texts if text for x in [*t.token_ids(tokenizer, text).tolist(), end]]
    packed = sorted(t.packed_sequences(docs, ranks, tokens).collect(), key=lambda r: r.number)
    assert np.concatenate([np.frombuffer(r.ids, "<u2") for r in packed]).tolist() == want + [end] * (-len(want) % tokens)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert t.write_token_shards(docs, t.vocabulary(), str(tmp_path / "none")).collect() == []
