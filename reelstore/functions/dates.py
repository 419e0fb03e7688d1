"""Calendar buckets used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_c(col)), "month")


def week_start_sunday(col: str | Column) -> Column:
    """The Sunday that starts the Sunday-to-Saturday week of a date.

    ``date_trunc('week')`` starts weeks on Monday, so it is not used.
    """
    d = F.to_date(_c(col))
    return F.date_sub(d, F.dayofweek(d) - 1)


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; times of day are ignored."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))
