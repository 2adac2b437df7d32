"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

import time
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utime(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )


def from_utime(utime: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime; the inverse of ``to_utime``."""
    return _EPOCH + timedelta(microseconds=utime)


def now_utime() -> int:
    """Return the current time in epoch microseconds."""
    return time.time_ns() // 1_000


def utime_to_date(utime: int) -> date:
    """Convert epoch microseconds to a UTC date."""
    return _EPOCH.date() + timedelta(days=utime // DAY)


def floor_to(utime: Column, interval: int) -> Column:
    """Round down to a multiple of ``interval`` microseconds."""
    return utime - F.pmod(utime, F.lit(interval))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def utc_date(utime: Column) -> Column:
    """Convert a column of epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(utime, DAY).cast("int"))


def timestamp_to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to a UTC date."""
    return utc_date(F.unix_micros(timestamp_col))


def event_utime() -> Column:
    """Return a stored event's start time in epoch microseconds."""
    return F.unix_micros("event_time")


def event_date() -> Column:
    """Return a stored event's start date in UTC."""
    return timestamp_to_utc_date("event_time").alias("event_date")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week").alias("week_start")


def seconds_to_micros(seconds_col: str = "query_time_secs") -> Column:
    """Convert a duration column from seconds to integer microseconds so that sums are exact."""
    return F.rint(F.col(seconds_col) * SECOND).cast("bigint")
