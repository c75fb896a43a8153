"""The five marts: standings, top scorers, scoring trends, knockout upsets and team records.

Input rows are not deduplicated, so pass a feed with corrections through ``operators.feeds`` first
to use only its current state. Names are compared exactly, and null is treated as a distinct name.

Rows staged from documents may be marked ``bounded``: an edition that fits in one document is
small enough to rank in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.labels import join_with_dashes, round_scaled
from touchline.functions.rules import ERA_POINTS, PointsRule
from touchline.operators import results
from touchline.operators.feeds import exclude_own_goals
from touchline.operators.ordered import (
    Order,
    prefix_bucket,
    with_row_number,
    top_per_group,
)
from touchline.schemas import COMPETITION_KEY, EDITION_KEY, GROUP

RECORD_METRICS = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]
STANDINGS_METRICS = [*RECORD_METRICS, "goal_difference", "points"]
RANKING_CRITERIA = ["points", "goal_difference", "goals_for"]


def standings_order(criteria: Sequence[str] = tuple(RANKING_CRITERIA)) -> Order:
    """Return the standings sort order: ``criteria`` descending, then team name ascending."""
    sort_columns = [*map(F.desc_nulls_last, criteria), F.asc_nulls_last("team")]
    return Order(sort_columns, slices=[*criteria, prefix_bucket("team", 1)])


def group_totals(
    matches: DataFrame, rule: PointsRule = ERA_POINTS, tags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate full-time results per group and team, without ranking."""
    result = F.col("result")
    sides = results.explode_full_time_sides(results.filter_group_stage(matches), rule)
    return sides.groupBy(*GROUP, "team", *tags).agg(
        F.count("*").alias("played"),
        F.count_if(result == "win").alias("won"),
        F.count_if(result == "draw").alias("drawn"),
        F.count_if(result == "loss").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        (F.sum("goals_for") - F.sum("goals_against")).alias("goal_difference"),
        F.sum("points").alias("points"),
    )


def standings(
    matches: DataFrame,
    rule: PointsRule = ERA_POINTS,
    tags: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Build each edition's group standings. ``tags`` are edition-level columns to pass through."""
    totals = group_totals(matches, rule, tags)
    ranked = with_row_number(totals, GROUP, standings_order(), "position", bounded)
    return ranked.select(*GROUP, "team", *STANDINGS_METRICS, "position", *tags)


def top_scorers(
    goals: DataFrame, limit: int | None = None, bounded: bool = False
) -> DataFrame:
    """Build each edition's scorer leaderboard, optionally keeping only the top ``limit`` rows."""
    goal_counts = (
        exclude_own_goals(goals)
        .groupBy(*EDITION_KEY, F.col("scorer").alias("player"), "team")
        .agg(F.count("*").alias("goals"))
    )
    return rank_scorers(goal_counts, limit, bounded)


def rank_scorers(
    goal_counts: DataFrame, limit: int | None = None, bounded: bool = False
) -> DataFrame:
    """Rank rows of ``player``, ``team`` and ``goals`` within their editions."""
    order = Order(
        [F.desc("goals"), F.asc_nulls_last("player"), F.asc_nulls_last("team")],
        slices=["goals", prefix_bucket("player")],
    )
    if limit is None:
        return with_row_number(goal_counts, EDITION_KEY, order, "scorer_rank", bounded)
    return top_per_group(goal_counts, EDITION_KEY, order, limit, "scorer_rank")


def scoring_trends(matches: DataFrame) -> DataFrame:
    """Compute scoring metrics per edition from match scores, since goal events are incomplete."""
    goals = rules.total_goals()
    decided_by = F.col("decided_by")
    draws = F.count_if(F.col("winner").isNull())
    return (
        results.with_outcome(matches)
        .groupBy(EDITION_KEY)
        .agg(
            F.count("*").alias("matches"),
            F.sum(goals).alias("total_goals"),
            round_scaled(F.avg(goals), 2).alias("goals_per_match"),
            draws.alias("draws"),
            round_scaled(draws / F.count("*"), 3).alias("draw_rate"),
            F.count_if(decided_by == rules.EXTRA_TIME).alias("decided_in_extra_time"),
            F.count_if(decided_by == rules.PENALTIES).alias("decided_on_penalties"),
        )
    )


def count_upset_pairings(matches: DataFrame) -> DataFrame:
    """Return knockout upsets, with each team's identical group records deduplicated and counted.

    A team may appear in any number of groups but has few distinct records, so pre-aggregating
    them limits join fan-out even for a very frequent team.
    """
    record_counts = (
        group_totals(matches)
        .groupBy(*EDITION_KEY, "team", "points", "goal_difference")
        .agg(F.count("*").alias("copies"))
    )

    def alias_records(role: str) -> DataFrame:
        return record_counts.toDF(
            *EDITION_KEY,
            role,
            f"{role}_group_points",
            f"{role}_group_gd",
            f"{role}_copies",
        )

    first_side_won = F.col("winner") == F.col("team1")
    score = F.when(first_side_won, join_with_dashes("goals1", "goals2")).otherwise(
        join_with_dashes("goals2", "goals1")
    )
    points_gap = F.col("loser_group_points") - F.col("winner_group_points")
    return (
        results.get_knockout_wins(matches)
        .withColumn("score", score)
        .join(alias_records("winner"), [*EDITION_KEY, "winner"])
        .join(alias_records("loser"), [*EDITION_KEY, "loser"])
        .filter(
            (points_gap > 0)
            | ((points_gap == 0) & (F.col("loser_group_gd") > F.col("winner_group_gd")))
        )
        .select(
            *EDITION_KEY,
            "round",
            "match_date",
            "winner",
            "loser",
            "score",
            "decided_by",
            "winner_group_points",
            "loser_group_points",
            "winner_group_gd",
            "loser_group_gd",
            points_gap.alias("points_gap"),
            "winner_copies",
            "loser_copies",
        )
    )


def explode_pairings(pairings: DataFrame, enough: int | None = None) -> DataFrame:
    """Explode the output of ``count_upset_pairings`` into one row per pair of group records.

    ``enough`` caps the winner and loser copy counts. A top-n report can set it to n, since it
    cannot show more than n copies of a row.
    """
    for count_col in ("winner_copies", "loser_copies"):
        num_copies = (
            F.col(count_col) if enough is None else F.least(count_col, F.lit(enough))
        )
        pairings = pairings.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), num_copies))
        )
    return pairings.drop("winner_copies", "loser_copies")


def knockout_upsets(matches: DataFrame) -> DataFrame:
    """Return knockout wins by the team with the worse group record in the same edition.

    Each of the winner's group records is compared with each of the loser's, so a match appears
    more than once if a team played in two groups.
    """
    return explode_pairings(count_upset_pairings(matches))


def team_editions(matches: DataFrame) -> DataFrame:
    """Aggregate each team's record per edition, counting a shoot-out as a win or loss."""
    sides = results.explode_sides(
        results.with_outcome(matches),
        goals_for=("goals1", "goals2"),
        goals_against=("goals2", "goals1"),
    )
    winner, team = F.col("winner"), F.col("team")
    return sides.groupBy(*EDITION_KEY, "team").agg(
        F.count("*").alias("played"),
        F.count_if(winner == team).alias("won"),
        F.count_if(winner.isNull()).alias("drawn"),
        F.count_if(winner != team).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )


def sum_team_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate team records that cover different editions into one record per key."""
    return records.groupBy(*keys).agg(
        F.sum("tournaments").alias("tournaments"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        *[F.sum(metric).alias(metric) for metric in RECORD_METRICS],
        round_scaled(F.sum("won") / F.sum("played"), 3).alias("win_rate"),
    )


def aggregate_all_time_records(edition_records: DataFrame) -> DataFrame:
    """Aggregate the output of ``team_editions`` by competition and team."""
    year = F.col("year")
    records = edition_records.withColumns(
        {"tournaments": F.lit(1), "first_year": year, "last_year": year}
    )
    return sum_team_records(records, [*COMPETITION_KEY, "team"])


def team_records(matches: DataFrame) -> DataFrame:
    """Build the all-time record of each team in each competition."""
    return aggregate_all_time_records(team_editions(matches))
