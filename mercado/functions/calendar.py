"""Calendar fields of order dates and processing timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_text(d: Column) -> Column:
    """A date as 'YYYY-MM-DD' text with a four-digit year."""
    return F.date_format(d, "yyyy-MM-dd")


def parse_date_text(s: Column) -> Column:
    """'YYYY-MM-DD' text to a midnight timestamp without zone; NULL passes, junk raises."""
    return F.to_date(s, "yyyy-MM-dd").cast("timestamp_ntz")


def midnight(d: Column) -> Column:
    """A date at 00:00:00 without time zone."""
    return d.cast("timestamp_ntz")


def month_of(ts: Column) -> Column:
    """Month 1..12 without the year."""
    return F.month(ts).cast("long")


def quarter_of(ts: Column) -> Column:
    """Calendar quarter 1..4 without the year."""
    return F.quarter(ts).cast("long")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("long")


def iso_text(ts: Column) -> Column:
    """ISO 8601 text with microseconds, the fraction left out when it is zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def now_literal(now: dt.datetime) -> Column:
    """One clock reading as a timestamp literal, the same on every row."""
    return F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz")


def iso_text_of(now: dt.datetime) -> str:
    """The ISO text of one clock reading, as Python's isoformat writes it."""
    return now.replace(tzinfo=None).isoformat()


def read_clock() -> dt.datetime:
    """The current local time, read once per run."""
    return dt.datetime.now()
