"""Football rules as expressions over the score columns of a match row.

A result has two definitions. Group standings use the full-time score only. Match outcomes also
include extra time and the shoot-out, so one match can be a draw in the standings and a win in a
team's record.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_TIME = "full time"
EXTRA_TIME = "extra time"
PENALTIES = "penalties"


@dataclass(frozen=True)
class PointsRule:
    """Standings points awarded for a result. A win went from two points to three in 1994."""

    win_before: int = 2
    win_since: int = 3
    change_year: int = 1994
    draw: int = 1

    def for_win(self, year: Column) -> Column:
        """Return the points awarded for a win in ``year``."""
        return F.when(year < self.change_year, self.win_before).otherwise(
            self.win_since
        )

    def for_score(self, year: Column, scored: Column, conceded: Column) -> Column:
        """Return the points for one side's score; a missing score counts as a draw."""
        return choose_by_result(
            scored, conceded, win=self.for_win(year), draw=self.draw, loss=0
        )


ERA_POINTS = PointsRule()


def choose_by_result(
    scored: Column, conceded: Column, win: object, draw: object, loss: object
) -> Column:
    """Return ``win``, ``draw`` or ``loss`` for one side; a missing score counts as a draw."""
    return F.when(scored > conceded, win).when(scored < conceded, loss).otherwise(draw)


def match_goals(side: int) -> Column:
    """Return a side's goals, including extra time but excluding the shoot-out."""
    return F.coalesce(f"score{side}_et", f"score{side}_ft")


def total_goals() -> Column:
    """Return the sum of both sides' goals; null if either is missing."""
    return match_goals(1).cast("bigint") + match_goals(2)


def is_decided_by_shootout() -> Column:
    """Check whether both shoot-out scores are present and differ."""
    return F.coalesce(F.col("score1_p") != F.col("score2_p"), F.lit(False))


def winning_side() -> Column:
    """Return the side, 1 or 2, that won the shoot-out or else scored more; null if neither did."""

    def higher_scoring_side(score1: Column, score2: Column) -> Column:
        return F.when(score1 > score2, 1).when(score1 < score2, 2)

    return F.coalesce(
        higher_scoring_side(F.col("score1_p"), F.col("score2_p")),
        higher_scoring_side(match_goals(1), match_goals(2)),
    )


def choose_by_side(side: Column, side1_value: Column, side2_value: Column) -> Column:
    """Return ``side1_value`` for side 1, ``side2_value`` for side 2, otherwise null."""
    return F.when(side == 1, side1_value).when(side == 2, side2_value)


def decided_by() -> Column:
    """Return the last phase the match reached, whether or not it produced a winner."""
    return (
        F.when(F.col("score1_p").isNotNull(), PENALTIES)
        .when(F.col("score1_et").isNotNull(), EXTRA_TIME)
        .otherwise(FULL_TIME)
    )


def has_two_teams() -> Column:
    """Check whether the match has two distinct teams."""
    return F.col("team1") != F.col("team2")


def has_full_time_score() -> Column:
    """Check whether the match was played and both full-time scores are present."""
    return (
        F.col("played")
        & F.col("score1_ft").isNotNull()
        & F.col("score2_ft").isNotNull()
    )
