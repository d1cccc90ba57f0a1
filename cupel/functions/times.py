"""Timestamp arithmetic that is independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    make_dt_interval,
    pmod,
    to_date,
    try_add,
    try_subtract,
)

SECONDS_PER_DAY = 24 * 60 * 60


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the fractional minutes between two timestamps, at whole-second precision."""
    return (col(end_col) - col(start_col)).cast("bigint") / 60


def start_of_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def epoch_seconds(time_col: str) -> Column:
    """Convert a UTC timestamp to whole seconds since the Unix epoch."""
    return (col(time_col) - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def floor_seconds(epoch_col: str, window_seconds: int) -> Column:
    """Floor epoch seconds to the start of their tumbling window, including times before 1970."""
    return try_subtract(epoch_col, pmod(epoch_col, lit(window_seconds)))


def shift_seconds(seconds: Column, offset: int) -> Column:
    """Add ``offset`` seconds to an epoch time, clamping to the bigint range on overflow."""
    limit = 2**63 - 1 if offset > 0 else -(2**63)
    return coalesce(try_add(seconds, lit(offset)), lit(limit))
