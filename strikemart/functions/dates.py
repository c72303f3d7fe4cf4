"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(instant: str | Column, interval_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(interval_micros))


def utc_date(instant: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_micros(instant, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, _MICROS_PER_HOUR))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Return the hours from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def daily_window(*partition_cols: str, date: str = "pull_date") -> WindowSpec:
    """Build a date-ordered window per key, on which `rangeBetween` counts calendar days.

    Expects one row per key and day, so partition size is bounded by the date range rather than
    the raw row count. This keeps the window safe for even the highest-volume ticker.
    """
    return Window.partitionBy(*partition_cols).orderBy(unix_date(date))
