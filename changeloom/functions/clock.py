"""UTC date and time functions. All use epoch time, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Supported range in epoch microseconds: the start of year 1 to the end of year 9999.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return lit(aware_dt.isoformat()).cast("timestamp")


def from_micros(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the supported range."""
    in_range = col(micros_col).between(_MIN_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS)
    return when(in_range, timestamp_micros(micros_col))


def utc_date(timestamp_col: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp_col), "month")


def epoch_hour(timestamp_col: str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return expr(f"floor(unix_seconds({timestamp_col}) / 3600)")


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, e.g. `2026-01-02T03:04:05.000000Z`."""
    truncated_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp_col}), TIMESTAMP_NTZ '1970-01-01')"
    micros = f"lpad(string(pmod(unix_micros({timestamp_col}), 1000000)), 6, '0')"
    return expr(
        f"concat(replace(string({truncated_timestamp}), ' ', 'T'), '.', {micros}, 'Z')"
    )


def micros_between(start_col: str, end_col: str) -> Column:
    return unix_micros(end_col) - unix_micros(start_col)
