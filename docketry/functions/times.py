"""UTC time arithmetic in integer microseconds, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

from docketry.functions.columns import ColumnOrName, column, or_default

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime (UTC if naive) to epoch microseconds."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH
    return value // timedelta(microseconds=1)


def to_date(value: datetime) -> date:
    """Return the UTC date of a datetime."""
    return _EPOCH.date() + timedelta(days=to_micros(value) // DAY)


def timestamp_literal(value: datetime) -> Column:
    return timestamp_micros(lit(to_micros(value)))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide integers, with exact results over the full 64-bit range."""
    value, divisor = column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def floor_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned interval of ``interval_micros``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_week_start(timestamp: ColumnOrName) -> Column:
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def format_display_date(timestamp: ColumnOrName) -> Column:
    """Format the UTC date for display, such as ``Jan 5, 2024``. Null becomes an em dash."""
    return or_default(date_format(utc_date(timestamp), "MMM d, yyyy"), "\N{EM DASH}")


def wide(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(28,0)`` so that large sums stay exact without overflowing."""
    return column(value).cast("decimal(28,0)")
