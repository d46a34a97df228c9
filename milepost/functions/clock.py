"""Conversions between UTC timestamps and epoch values, independent of the session time zone.

Timestamps are `timestamp_ntz` columns in UTC. Spark's built-in conversions use the session time zone,
which would shift the values and corrupt those in the hour skipped when daylight saving time begins.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from milepost.functions.columns import ColumnOrName, column, floor_div

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return call_function(
        "div", column(timestamp) - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(epoch_us: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", column(epoch_us), expr(_EPOCH))


def floor_millis(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to epoch milliseconds, rounding down."""
    return floor_div(epoch_micros(timestamp), 1000)


def ceil_millis(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to epoch milliseconds, rounding up."""
    return floor_div(epoch_micros(timestamp) + 999, 1000)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type Spark supports for watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    """Return the wall-clock time in UTC. In a streaming query, this is the micro-batch start time."""
    return from_instant(current_timestamp())
