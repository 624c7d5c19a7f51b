"""Spellings of one value meet, whatever their white space, accents' form or case."""

from __future__ import annotations

import unicodedata

from mercado.functions.text import clean_spelling, spelling_key
from mercado.plans.spellings import standard_spellings


def test_the_most_frequent_form_is_the_standard(spark):
    decomposed = unicodedata.normalize("NFD", "Bogotá")
    rows = ["Bogotá"] * 2 + [decomposed] * 2 + ["BOGOTÁ"] * 3 + [" bogotá "] + ["Bogota", "", " ", None] + ["b", "B"]
    got = standard_spellings(spark.createDataFrame([("city", r) for r in rows], "field string, spelling string"))
    assert sorted((r.spelling, r.standard, r.row_count) for r in got.collect()) == sorted([
        ("Bogotá", "Bogotá", 2), (decomposed, "Bogotá", 2), ("BOGOTÁ", "Bogotá", 3), (" bogotá ", "Bogotá", 1),
        ("Bogota", "Bogota", 1), ("", "", 1), (" ", "", 1), ("b", "B", 1), ("B", "B", 1),
    ])


def test_changes_that_never_leave_the_group():
    for text in ("São  Tomé", "İstanbul", "J̌x", "ΟΔΟΣ", "Straße", "a\x1cb"):
        key = spelling_key(clean_spelling(text))
        variants = [f"\t{text}　", unicodedata.normalize("NFD", text), unicodedata.normalize("NFC", text), text.lower()]
        assert {spelling_key(clean_spelling(v)) for v in variants} == {key}
