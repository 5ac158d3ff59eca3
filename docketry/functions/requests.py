"""Column expressions for a single request or downstream call."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from docketry.functions.columns import ColumnOrName, is_true, or_default
from docketry.functions.times import MILLISECOND, to_micros

# Cap end times so that extreme durations don't overflow the timestamp type.
_MAX_TIMESTAMP_MICROS = to_micros(datetime(9999, 12, 31))


def is_ok() -> Column:
    """Return whether the response status is 2xx. A null status (no response) returns false."""
    return is_true(col("status").between(200, 299))


def is_server_error() -> Column:
    """Return whether the status is 500 or above, or null (no response). Excludes client errors."""
    return or_default(col("status") >= 500, True)


def measured_duration() -> Column:
    """Return the duration in milliseconds, or null if it is missing or negative."""
    return when(col("duration_ms") >= 0, col("duration_ms"))


def end_time(start: ColumnOrName = "ts") -> Column:
    """Return the request's completion time, or its start time if it has no valid duration."""
    start = unix_micros(start)
    duration_micros = try_multiply(or_default(measured_duration(), 0), lit(MILLISECOND))
    end = least(try_add(start, duration_micros), lit(_MAX_TIMESTAMP_MICROS))
    return timestamp_micros(greatest(start, end))
