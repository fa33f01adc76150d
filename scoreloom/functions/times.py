"""Timestamp helpers. Values are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV and JSON options that preserve microsecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_utc(datetime.now(timezone.utc))


def to_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt if dt.tzinfo is None else dt.astimezone(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp_ntz")


def timestamp_ltz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ltz`` literal for comparison with timezone-aware ``timestamp`` columns."""
    return F.lit(f"{to_utc(dt).isoformat()}Z").cast("timestamp_ltz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp_ltz`` to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.lit(
        timedelta(microseconds=1)
    ) * F.unix_micros(timestamp)


def within(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the inclusive range. The predicate is pushed down to the file scan."""
    return F.col(timestamp_col).between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def period_start(timestamp_col: str, unit: str) -> Column:
    """Truncate a timestamp to the first date of its ``day``, ``week`` (Monday), ``month`` or ``quarter``."""
    day = F.col(timestamp_col).cast("date")
    return day if unit == "day" else F.trunc(day, unit)
