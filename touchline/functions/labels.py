"""Expressions for keys, rounding and display formatting. Null inputs propagate to the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.rules import EXTRA_TIME, PENALTIES


def join_with_dashes(*parts: Column | str) -> Column:
    """Join values with dashes, as in the key ``2026-73`` or the score ``2-1``."""
    cols = [
        (F.col(part) if isinstance(part, str) else part).cast("string")
        for part in parts
    ]
    return F.concat(cols[0], *[expr for col in cols[1:] for expr in (F.lit("-"), col)])


def match_key() -> Column:
    """Build the string key that identifies a match within its competition."""
    return join_with_dashes("year", "match_id")


def goal_key() -> Column:
    """Build the string key that identifies a goal within its competition."""
    return join_with_dashes("year", "match_id", "side", "goal_index")


def round_scaled(value: Column, decimals: int) -> Column:
    """Round a double by scaling it first, as most SQL engines do.

    Spark's built-in ``round`` uses the shortest decimal representation instead, so it rounds
    23/40, which is stored as just below 0.575, to 0.58.
    """
    return F.round(value * 10**decimals) / 10**decimals


def format_signed(number: Column) -> Column:
    """Format a number with its sign, such as ``+3``, ``0`` or ``-2``."""
    return F.concat(F.when(number > 0, "+").otherwise(""), number.cast("string"))


def format_percent(rate: Column) -> Column:
    """Format a rate as a whole percentage, such as ``43%``."""
    return F.concat(F.round(rate * 100).cast("bigint").cast("string"), F.lit("%"))


def format_two_decimals(value: Column) -> Column:
    """Format a number with a decimal point and exactly two decimals, regardless of locale."""
    return value.cast("decimal(20, 2)").cast("string")


def format_score(score: Column, decided_by: Column) -> Column:
    """Suffix a score with ``(p)`` after a shoot-out or ``(aet)`` after extra time."""
    suffix = F.when(decided_by == PENALTIES, " (p)").when(
        decided_by == EXTRA_TIME, " (aet)"
    )
    return F.concat(score, suffix.otherwise(""))
