"""UTC date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from trustgauge.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def validate_date_range(start_date: date, end_date: date) -> None:
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} holds no day")


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return `dt` as a timestamp literal, or the query's current timestamp if it is None."""
    return current_timestamp() if dt is None else lit(to_utc(dt))


def utc_start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_or_now(datetime.combine(day, time()))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Interval arithmetic would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + duration // MICROSECOND)


def _floor_div_micros(micros: Column, interval: timedelta) -> Column:
    interval_micros = lit(interval // MICROSECOND)
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return the number of intervals from `start` to `end`, rounded toward negative infinity."""
    return _floor_div_micros(unix_micros(end) - unix_micros(start), interval)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / (HOUR / MICROSECOND)


def time_bucket(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the Unix epoch."""
    return _floor_div_micros(unix_micros(timestamp), bucket_width)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def parse_utc_second(text: ColumnOrName) -> Column:
    """An instant written like 2024-01-05T13:22:10Z; null for any other form."""
    text = as_column(text)
    return when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )
