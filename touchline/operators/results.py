"""Derive per-match and per-side results from match rows.

The functions accept both staged matches and match feed rows.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.labels import match_key
from touchline.functions.rules import ERA_POINTS, PointsRule
from touchline.schemas import MATCH_KEY


def explode_sides(
    matches: DataFrame, **columns: tuple[Column | str, Column | str]
) -> DataFrame:
    """Explode each match into two rows with ``side``, ``team`` and ``opponent``, in a single scan.

    ``columns`` maps each additional output column to a (side 1 value, side 2 value) pair.
    """
    teams = ("team1", "team2")
    column_pairs = {
        "side": (F.lit(1), F.lit(2)),
        "team": teams,
        "opponent": teams[::-1],
        **columns,
    }

    def build_side_struct(index: int) -> Column:
        fields = [(F.lit(name), pair[index]) for name, pair in column_pairs.items()]
        return F.named_struct(*chain.from_iterable(fields))

    return matches.select(
        "*", F.inline(F.array(build_side_struct(0), build_side_struct(1)))
    )


def explode_full_time_sides(
    matches: DataFrame, rule: PointsRule = ERA_POINTS
) -> DataFrame:
    """Explode each played match into one row per team, with its full-time result and points."""
    sides = explode_sides(
        matches.filter("played"),
        goals_for=("score1_ft", "score2_ft"),
        goals_against=("score2_ft", "score1_ft"),
    )
    scored = F.col("goals_for")
    conceded = F.col("goals_against")
    return sides.withColumns(
        {
            "margin": scored.cast("bigint") - conceded,
            "result": rules.choose_by_result(
                scored, conceded, win="win", draw="draw", loss="loss"
            ),
            "points": rule.for_score(F.col("year"), scored, conceded),
        }
    )


def with_outcome(matches: DataFrame) -> DataFrame:
    """Return played matches with their goals, winner and loser after any extra time or shoot-out."""
    winning_side = F.col("winning_side")
    team1 = F.col("team1")
    team2 = F.col("team2")
    played_matches = matches.filter("played").withColumn(
        "winning_side", rules.winning_side()
    )
    return played_matches.withColumns(
        {
            "goals1": rules.match_goals(1),
            "goals2": rules.match_goals(2),
            "winner": rules.choose_by_side(winning_side, team1, team2),
            "loser": rules.choose_by_side(winning_side, team2, team1),
            "decided_by": rules.decided_by(),
        }
    )


def get_knockout_wins(matches: DataFrame) -> DataFrame:
    """Return knockout matches with a non-null winner, including their outcome columns."""
    return with_outcome(matches).filter(
        (F.col("stage") == "knockout") & F.col("winner").isNotNull()
    )


def filter_group_stage(matches: DataFrame) -> DataFrame:
    """Filter to group-stage matches."""
    return matches.filter(F.col("stage") == "group")


def team_match_results(matches: DataFrame, rule: PointsRule = ERA_POINTS) -> DataFrame:
    """Build the intermediate model with one row per team and played match."""
    return explode_full_time_sides(matches, rule).select(
        *MATCH_KEY,
        match_key().alias("match_key"),
        "stage",
        "match_group",
        "match_date",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        "result",
        "points",
    )


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Build the intermediate model with one row per played match."""
    return with_outcome(matches).select(
        *MATCH_KEY,
        match_key().alias("match_key"),
        "stage",
        "match_group",
        "round",
        "match_date",
        "team1",
        "team2",
        "goals1",
        "goals2",
        "winner",
        "loser",
        "decided_by",
    )
