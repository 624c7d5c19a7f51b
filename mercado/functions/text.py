"""Money text, fixed-width report lines, and spellings."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(x: Column) -> Column:
    """'$' then two decimals with a comma every three integer digits: '$1,234.50', '$-3.10'."""
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, 2)))


def pad_right(s: Column, width: int) -> Column:
    """Pad with spaces on the right to ``width`` code points; never cuts longer text."""
    return F.concat(s, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(s))))


def pad_left(s: Column, width: int) -> Column:
    """Pad with spaces on the left to ``width`` code points; never cuts longer text."""
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(s))), s)


# All characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def clean_spelling(text: str) -> str:
    """Text with composed accents, no outer white space, and single spaces inside."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text)).strip(" ")


def spelling_key(clean: str) -> str:
    """What clean spellings of the same value share, whatever their case."""
    return unicodedata.normalize("NFC", clean.lower())
