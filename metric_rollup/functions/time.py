"""Calendar functions on timestamp columns, all built-in Spark expressions.

Buckets are UTC (see `metric_rollup.session.use_utc`). A bucket is labelled by its start, and
weeks start on Monday, which is what `date_trunc('week', ...)` gives.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("minute", "hour", "day", "week", "month", "year")


def bucket_start(col: Column | str, unit: str) -> Column:
    """Floor a timestamp to the start of its minute, hour, day, week (Monday), month or year."""
    if unit not in UNITS:
        raise ValueError(f"unknown calendar unit {unit!r}")
    return F.date_trunc(unit, F.col(col) if isinstance(col, str) else col)


def iso_day_of_week(col: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7 (`dayofweek` counts from Sunday, `weekday` from 0)."""
    return F.weekday(col) + 1


def calendar_fields(col: Column | str) -> list[Column]:
    """Hour, day of year, ISO day of week, month and year of a timestamp."""
    return [
        F.hour(col).alias("hour"),
        F.dayofyear(col).alias("day_of_year"),
        iso_day_of_week(col).alias("day_of_week"),
        F.month(col).alias("month"),
        F.year(col).alias("year"),
    ]


def week_of_month(date_col: Column | str) -> Column:
    """Week number within the month; weeks start on Monday and the 1st is always in week 1.

    floor((day_of_month - 1 + k) / 7) + 1, where k is the ISO weekday of the 1st minus one.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    first = F.trunc(d, "month")
    k = F.weekday(first)
    return (F.floor((F.dayofmonth(d) - 1 + k) / 7) + 1).cast("int")


def days_in_month(col: Column | str) -> Column:
    """Length of the month holding the time, leap years counted."""
    return F.dayofmonth(F.last_day(col)).cast("int")


def epoch_millis(col: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 00:00 UTC; sub-millisecond parts are dropped."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def lookback_cutoff_col(as_of: Column | str, unit: str, n: int) -> Column:
    """Column form of `lookback_cutoff`: start of the bucket holding as_of minus n units."""
    c = F.col(as_of) if isinstance(as_of, str) else as_of
    if unit == "week":
        back = F.timestamp_add("DAY", F.lit(-7 * n), c)
    else:
        back = F.timestamp_add(unit.upper(), F.lit(-n), c)
    return bucket_start(back, unit)


def as_utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO string; naive values are UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def floor_to(ts: datetime, unit: str) -> datetime:
    """Start of the UTC bucket holding a driver-side datetime (parameters, never data)."""
    ts = as_utc(ts)
    if unit == "minute":
        return ts.replace(second=0, microsecond=0)
    if unit == "hour":
        return ts.replace(minute=0, second=0, microsecond=0)
    day = ts.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "day":
        return day
    if unit == "week":
        return day - timedelta(days=day.weekday())
    if unit == "month":
        return day.replace(day=1)
    if unit == "year":
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown calendar unit {unit!r}")


def minus_units(ts: datetime, unit: str, n: int) -> datetime:
    """Calendar arithmetic: go back n units (months and years keep the day where possible)."""
    ts = as_utc(ts)
    if unit == "minute":
        return ts - timedelta(minutes=n)
    if unit == "hour":
        return ts - timedelta(hours=n)
    if unit == "day":
        return ts - timedelta(days=n)
    if unit == "week":
        return ts - timedelta(weeks=n)
    if unit in ("month", "year"):
        months = n if unit == "month" else 12 * n
        index = ts.year * 12 + (ts.month - 1) - months
        year, month = divmod(index, 12)
        month += 1
        last = _month_length(year, month)
        return ts.replace(year=year, month=month, day=min(ts.day, last))
    raise ValueError(f"unknown calendar unit {unit!r}")


def lookback_cutoff(as_of: datetime | str, unit: str, n: int) -> datetime:
    """Start of the bucket holding `as_of` minus n units; the lower bound of a refresh."""
    return floor_to(minus_units(as_of, unit, n), unit)


def _month_length(year: int, month: int) -> int:
    if month == 12:
        nxt = datetime(year + 1, 1, 1)
    else:
        nxt = datetime(year, month + 1, 1)
    return (nxt - datetime(year, month, 1)).days
