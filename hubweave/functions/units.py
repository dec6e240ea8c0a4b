"""Date, time and size expressions. Timestamps are naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 2**30


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a wall-clock time as a `timestamp_ntz` literal."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether `timestamp` is in an inclusive date range, allowing predicate pushdown."""
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.min) + timedelta(days=1)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour days from `start` to `end`."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def format_day(timestamp: Column | str) -> Column:
    """Format `timestamp` as MM/dd/yyyy, such as '01/30/2024'."""
    parts = (F.month(timestamp), F.dayofmonth(timestamp), F.year(timestamp))
    return F.when(F.isnotnull(timestamp), F.format_string("%02d/%02d/%04d", *parts))


def bytes_to_gib(size_bytes: Column) -> Column:
    return size_bytes / GIB
