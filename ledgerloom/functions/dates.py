"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
