"""Time expressions. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp_literal(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. A naive datetime is assumed to be in UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_whole_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 00:00:00."""
    return (timestamp - utc_timestamp_literal(datetime.min)).cast("bigint")


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))
