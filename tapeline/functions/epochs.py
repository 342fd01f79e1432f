"""Helpers for epoch integers and UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_add,
    try_multiply,
    try_subtract,
)

# Durations in microseconds, the time unit used by the stored tables.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {"us": 1, "ms": MILLISECOND}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def with_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given columns from epoch microseconds to timestamps."""
    return df.withColumns({name: from_micros(name) for name in columns})


def from_epoch(value: Column | str, unit: str) -> Column:
    """Convert an epoch integer in 'us' or 'ms' to a timestamp, returning null on overflow."""
    if unit not in _UNITS:
        raise ValueError(f"time unit must be one of {sorted(_UNITS)}, not {unit!r}")
    return from_micros(try_multiply(value, lit(_UNITS[unit]).cast("bigint")))


def to_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def period_start(micros: Column, period_micros: int) -> Column:
    """Floor ``micros`` to the start of its epoch-aligned period."""
    return try_subtract(micros, pmod(micros, lit(period_micros)))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    return from_micros(period_start(to_micros(timestamp), HOUR))


def utc_date(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return from_micros(micros).cast("date")
