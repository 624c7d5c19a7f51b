"""The three rounding rules of the sales jobs, and exact money arithmetic.

The jobs round totals in three different ways, and the published numbers only
reconcile when each rule is reproduced exactly:

* ``round_half_even_scaled``: scale by 100 in double arithmetic, round to the
  nearest integer with ties to even, scale back (the relational total).
* ``round_half_even_exact``: the two-decimal number nearest the exact binary
  value of the double, exact ties to even (the feed totals and prices).
* ``round_half_away``: the shortest decimal text that reads back as the
  double, rounded to two decimals with ties away from zero (the report).

Totals are whole cents, so sums and means are done on integer cents: the
result is exact and does not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITIES = [float("inf"), float("-inf")]


def _not_finite(x: Column) -> Column:
    return F.isnan(x) | x.isin(_INFINITIES)


def round_half_even_scaled(x: Column) -> Column:
    """``rint(x * 100) / 100`` in double arithmetic."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def round_half_even_exact(x: Column) -> Column:
    """Nearest two-decimal number to the exact binary value of ``x``, ties to even.

    Java's decimal formatter rounds on the exact binary expansion with
    half-even ties, which is the rule wanted; its text is read back as a double.
    Infinities and NaN pass through unchanged.
    """
    formatted = F.call_function("format_number", x, F.lit("0.00")).cast("double")
    return F.when(_not_finite(x), x).otherwise(formatted)


def round_half_away(x: Column) -> Column:
    """Two-decimal rounding of the shortest decimal text of ``x``, ties away from zero.

    A double casts to decimal through its shortest text (``2.675`` stays
    ``2.675``), and decimal rounding is half away from zero.
    """
    as_decimal = x.cast("decimal(38,18)")
    return F.when(_not_finite(x) | (F.abs(x) >= F.lit(1e19)), x).otherwise(
        F.round(as_decimal, 2).cast("double")
    )


def to_cents(x: Column) -> Column:
    """A whole-cent double as an exact count of cents."""
    return F.rint(x * F.lit(100.0)).cast("long")


def cents_to_money(cents: Column) -> Column:
    """Integer cents back to the double nearest the two-decimal amount."""
    return cents.cast("double") / F.lit(100.0)


def sum_cents(x: Column) -> Column:
    """Aggregate: exact sum of whole-cent amounts, in cents (NULL when no values)."""
    return F.sum(to_cents(x))


def _floor_quotient(num: Column, den: Column) -> tuple[Column, Column]:
    remainder = F.pmod(num, den)
    quotient = ((num - remainder).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    return quotient, remainder


def div_round_half_even(num: Column, den: Column) -> Column:
    """Integer ``num / den`` (``den > 0``) rounded to the nearest integer, ties to even."""
    q, r = _floor_quotient(num, den)
    twice = r * F.lit(2)
    return (
        F.when(twice > den, q + 1)
        .when((twice == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def div_round_half_away(num: Column, den: Column) -> Column:
    """Integer ``num / den`` (``den > 0``) rounded to the nearest integer, ties away from zero."""
    q, r = _floor_quotient(num, den)
    twice = r * F.lit(2)
    # floor quotient: a positive tie rounds up; a negative tie rounds down (away from zero)
    return F.when(twice > den, q + 1).when((twice == den) & (num >= 0), q + 1).otherwise(q)


def mean_cents_half_even(cents_sum: Column, count: Column) -> Column:
    """Mean of whole-cent amounts rounded half to even to a cent, as money; NULL on no values."""
    return F.when(count > 0, cents_to_money(div_round_half_even(cents_sum, count)))


def mean_cents_half_away(cents_sum: Column, count: Column) -> Column:
    """Mean of whole-cent amounts rounded half away from zero to a cent, as money."""
    return F.when(count > 0, cents_to_money(div_round_half_away(cents_sum, count)))


def exact_mean_from_cents(cents_sum: Column, count: Column) -> Column:
    """Unrounded mean: the double nearest ``cents_sum / (100 * count)``."""
    return F.when(count > 0, cents_sum.cast("double") / (count * F.lit(100)).cast("double"))
