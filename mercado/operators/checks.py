"""Load checks.  Each check is a row ``(check, observed, passed)``.

Checks are computed in one aggregate over the table, so several checks cost
one scan.  :func:`enforce` collects the (tiny) result and raises when any row
failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A load check did not pass."""


NOT_EMPTY = "not_empty"
NO_NEGATIVE_TOTAL = "no_negative_total"


def _row(name: str, observed: Column, passed: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), observed.alias("observed"), passed.alias("passed"))


def run_checks(table: DataFrame, names: list[str], column: str = "total") -> DataFrame:
    """Evaluate the named checks over ``table`` in a single pass."""
    aggs = {
        NOT_EMPTY: F.count(F.lit(1)).alias(NOT_EMPTY),
        NO_NEGATIVE_TOTAL: F.coalesce(F.count_if(F.col(column) < 0), F.lit(0)).cast("long").alias(
            NO_NEGATIVE_TOTAL
        ),
    }
    counts = table.agg(*[aggs[n] for n in names])
    rows = []
    for n in names:
        obs = F.col(n).cast("long")
        passed = obs > 0 if n == NOT_EMPTY else obs == 0
        rows.append(_row(n, obs, passed))
    return counts.select(F.inline(F.array(*rows)))


def enforce(results: DataFrame, where: str) -> list[tuple[str, int, bool]]:
    """Collect check rows and raise :class:`CheckFailed` when any failed."""
    rows = [(r["check"], r["observed"], r["passed"]) for r in results.collect()]
    failed = [r for r in rows if not r[2]]
    if failed:
        detail = ", ".join(f"{c} (observed {o})" for c, o, _ in failed)
        raise CheckFailed(f"{where}: check failed: {detail}")
    return rows


def count_reconciliation(name: str, expected: DataFrame, observed: DataFrame, col: str) -> DataFrame:
    """One row ``(check, expected, observed, passed)``: rows of ``expected`` against the sum of ``observed[col]``.

    Both sides are reduced in a single aggregate, so the check costs one pass
    over the fact table and the (small) summary.
    """
    facts = expected.select(F.lit(1).cast("long").alias("e"), F.lit(0).cast("long").alias("o"))
    groups = observed.select(F.lit(0).cast("long").alias("e"), F.col(col).cast("long").alias("o"))
    both = facts.unionByName(groups).agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("observed"),
    )
    return both.select(
        F.lit(name).alias("check"),
        "expected",
        "observed",
        (F.col("expected") == F.col("observed")).alias("passed"),
    )
