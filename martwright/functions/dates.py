"""Date keys, calendar fields and sentinel timestamps for SCD Type 2 validity ranges."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel bounds for validity ranges with no start (always valid) or no end (still current).
OPEN_START = datetime(1900, 1, 1, tzinfo=UTC)
OPEN_END = datetime(9999, 12, 31, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def date_to_month_key(day: date) -> int:
    """Convert a Python date to a yyyyMM integer key."""
    return day.year * 100 + day.month


def date_to_day_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key."""
    return date_to_month_key(day) * 100 + day.day


def month_key(day: Column | str) -> Column:
    """Convert a date column to a yyyyMM integer key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def date_of_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def time_text(timestamp: Column | str) -> Column:
    """Format a timestamp as a string with second precision. Some clients cannot handle timestamps in year 9999."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")
