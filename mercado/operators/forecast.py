"""Forecast of monthly revenue from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado import functions as mf

YEAR = 12


def _month_number(day: Column) -> Column:
    return F.year(day) * YEAR + F.month(day) - 1


def monthly_sales(bought: DataFrame) -> DataFrame:
    """``category, month, cents``: exact revenue by month number, null totals adding nothing."""
    dated = bought.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    cents = F.coalesce(mf.sum_cents(F.col("total")), F.lit(0))
    return dated.groupBy("category", _month_number(F.col("order_date")).alias("month")).agg(cents.alias("cents"))


def _year_from(month: int) -> Column:
    """The cents of 12 months from a month number on, 0 without orders."""
    return F.transform(F.sequence(F.lit(month), F.lit(month + YEAR - 1)), lambda m: F.coalesce(F.element_at("months", m), F.lit(0)).cast("double"))


def _candidates(last_year: Column) -> dict[str, Column]:
    """Ways to forecast a year from the one before it."""
    ordered = F.sort_array(last_year)
    median = (ordered[YEAR // 2 - 1] + ordered[YEAR // 2]) / 2
    return {
        "level": F.transform(last_year, lambda _: median),
        "between": F.transform(last_year, lambda cents: (cents + median) / 2),
        "season": last_year,
    }


def sales_forecast(sales: DataFrame, first_month: dt.date) -> DataFrame:
    """Each category's revenue in the 12 months from ``first_month`` on, forecast and actual.

    ``sales`` comes from :func:`monthly_sales` and is read twice.  A month is forecast by
    the category's median month of the year before, by the same month of that year, or by
    the mean of both: whichever would have had the least error over all categories one year
    earlier.  The median ignores single large orders; the same month wins where seasons
    outweigh chance.  Nothing dated from ``first_month`` on has a part in the forecast.

    Categories without any order before ``first_month`` have no rows.
    """
    first = first_month.year * YEAR + first_month.month - 1
    months = sales.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias("months"))
    known = months.where(F.exists(F.map_keys("months"), lambda m: m < first))

    happened = _year_from(first - YEAR)
    error = lambda forecast: F.aggregate(F.zip_with(forecast, happened, lambda f, a: F.abs(f - a)), F.lit(0.0), lambda total, e: total + e)
    tried = _candidates(_year_from(first - 2 * YEAR))
    errors = known.agg(*[F.coalesce(F.sum(error(forecast)), F.lit(0.0)).alias(name) for name, forecast in tried.items()]).first()
    best = min(tried, key=lambda name: errors[name])

    rows = known.select("category", F.posexplode(F.arrays_zip(
        _candidates(happened)[best].alias("forecast"), happened.alias("year_before"), _year_from(first).alias("actual")
    )).alias("place", "cents"))
    money = [mf.cents_to_money(F.col(f"cents.{name}")).alias(name) for name in ("forecast", "year_before", "actual")]
    return rows.select("category", F.add_months(F.lit(first_month.replace(day=1)), F.col("place")).alias("month"), *money)
