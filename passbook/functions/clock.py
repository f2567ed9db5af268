"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_micros(dt)))


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    ts_micros = unix_micros(ts)
    return call_function(
        "div", ts_micros - pmod(ts_micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_index(ts, HOUR) * HOUR)


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(ts) + round(seconds * SECOND))
