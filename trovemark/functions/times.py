"""UTC timestamp arithmetic.

Timestamps are stored in UTC as ``timestamp_ntz``. These helpers never cast to a zoned timestamp,
so the session time zone and daylight saving time cannot affect the results.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime | None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal for comparison with stored timestamps."""
    return F.lit(timestamp and as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(time_col).cast("date")


def tumbling_window_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` that contains each timestamp."""
    return F.window(time_col, f"{duration.total_seconds()} seconds").start


def truncate_to_week(time_col: str) -> Column:
    """Truncate a timestamp column to the Monday that starts its UTC week."""
    return F.trunc(to_utc_date(time_col), "week")


def truncate_to_month(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of its UTC month."""
    return F.trunc(to_utc_date(time_col), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
