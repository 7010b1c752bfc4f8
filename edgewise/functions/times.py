"""Expressions on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    rpad,
    split_part,
    substring_index,
    translate,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp_col: str) -> Column:
    """Convert the named timestamp column to microseconds since the Unix epoch."""
    return expr(f"({timestamp_col} - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros_sql: str) -> Column:
    """Convert a SQL expression in microseconds since the Unix epoch to a timestamp."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * ({micros_sql})")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def bucket(micros_sql: str, width: int) -> Column:
    """Return the bucket index of a SQL expression, using buckets of ``width`` microseconds."""
    return expr(f"(({micros_sql}) - pmod({micros_sql}, {width}L)) div {width}L")


def format_iso_timestamp(timestamp: Column, digits: int = 3) -> Column:
    """Format a timestamp like ``2025-01-31T08:05:09.120Z``, truncated to ``digits`` decimals."""
    timestamp_str = timestamp.cast("string")
    seconds = translate(substring_index(timestamp_str, ".", 1), " ", "T")
    fraction = rpad(split_part(timestamp_str, lit("."), lit(2)), digits, "0")
    return concat(seconds, lit("."), fraction, lit("Z"))
