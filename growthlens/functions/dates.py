"""Calendar helpers. The session clock is UTC (see ``growthlens.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def month_start(ts_or_date: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(ts_or_date), "month")


def month_label(ts_or_date: Column) -> Column:
    """``yyyy-MM``."""
    return F.date_format(ts_or_date, "yyyy-MM")


def month_offset(cohort_month: Column, month: Column) -> Column:
    """Calendar months from one month start to another."""
    return F.months_between(month, cohort_month).cast("int")


def week_start(ts_or_date: Column) -> Column:
    """The Sunday that starts the week of the date."""
    day = F.to_date(ts_or_date)
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_label(ts_or_date: Column) -> Column:
    """``yyyy-MM-dd to yyyy-MM-dd`` for the Sunday-to-Saturday week."""
    start = week_start(ts_or_date)
    return F.concat(
        F.date_format(start, "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.date_add(start, 6), "yyyy-MM-dd")
    )
