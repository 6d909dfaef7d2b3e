"""Date expressions, independent of the current time and the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_start(date: Column | str) -> Column:
    """Truncate a date to its month. Grouping by this is cheaper than formatting every date."""
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def date_from_key(key: str) -> Column:
    """Convert an integer ``yyyyMMdd`` key to a date."""
    return F.expr(
        f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"
    )


def days_of_year(year: Column | str) -> Column:
    """Return an array of all dates in a year."""
    return F.sequence(
        F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def days_beyond_whole_months(start: Column, end: Column) -> Column:
    """Return the days in an interval after removing whole months; negative if ``end < start``.

    The legacy warehouse reported this value as an age, so its ages never exceeded 30 days.
    """
    earlier = F.least(start, end)
    later = F.greatest(start, end)
    days = F.dayofmonth(later) - F.dayofmonth(earlier)
    days = F.when(days < 0, days + F.dayofmonth(F.last_day(earlier))).otherwise(days)
    return F.when(end < start, -days).otherwise(days)
