"""Reproducible synthetic columns drawn from a seed, a column name and a row key.

Each draw is a uniform number ``u`` in [0, 1): the first 13 hex digits (52
bits) of ``md5('<seed>:<column>:<key>')`` read as an integer and divided by
2**52.  A draw depends only on its inputs, never on partitioning or row order,
so a row gets the same values on every run and every cluster, and rows with
the same key get the same values.  Everything runs as native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercado.functions.rounding import round_half_even_exact

_TWO_POW_52 = float(2**52)


def unit_draw(seed: int, column_name: str, key: Column) -> Column:
    """The uniform draw ``u`` in [0, 1) for one output column of one row."""
    text = F.concat(F.lit(f"{seed}:{column_name}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 13)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(_TWO_POW_52)


def choice(u: Column, values: Sequence[object]) -> Column:
    """Uniform pick ``values[floor(n * u)]``."""
    n = len(values)
    index = (F.floor(u * F.lit(float(n))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def weighted_choice(u: Column, thresholds: Sequence[tuple[float, object]], last: object) -> Column:
    """Pick by cumulative weights: the first value whose threshold exceeds ``u``."""
    expr = None
    for bound, value in thresholds:
        expr = (F.when if expr is None else expr.when)(u < F.lit(bound), F.lit(value))
    return expr.otherwise(F.lit(last)) if expr is not None else F.lit(last)


def seeded_int(u: Column, lo: int, hi: int) -> Column:
    """An integer in ``lo..hi``, both ends included."""
    return (F.lit(lo) + F.floor(u * F.lit(float(hi - lo + 1)))).cast("long")


def seeded_uniform(u: Column, lo: float, hi: float) -> Column:
    """``lo + (hi - lo) * u`` rounded to two decimals on its exact binary value."""
    return round_half_even_exact(F.lit(float(lo)) + F.lit(float(hi - lo)) * u)
