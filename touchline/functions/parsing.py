"""Parse source strings into typed values. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer written in plain ASCII digits."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean written exactly as ``true`` or ``false``."""
    return F.when(text.isin("true", "false"), text == "true")


def parse_minute(text: Column) -> Column:
    """Parse a goal's minute, excluding stoppage time: 45 for both ``45`` and ``45+3``."""
    return _extract_int(text, r"\A([0-9]+)")


def parse_stoppage(text: Column) -> Column:
    """Parse the minutes into stoppage time: 3 for ``45+3``, null for ``45``."""
    return _extract_int(text, r"\+([0-9]+)\z")


def _extract_int(text: Column, pattern: str) -> Column:
    # A non-match yields an empty string. Null it first, as a failed cast costs a JVM exception.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("int")
