"""Group standings variants: tie-breaks, daily standings, points rules and qualification outlook."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.rules import ERA_POINTS
from touchline.operators.combine import join_null_safe, with_group_totals
from touchline.operators.marts import RANKING_CRITERIA, group_totals, standings_order
from touchline.operators.ordered import Order, with_row_number, top_per_group
from touchline.operators.results import (
    explode_full_time_sides,
    filter_group_stage,
    explode_sides,
)
from touchline.schemas import COMPETITION_KEY, GROUP
from touchline.sources.scratch import materialize

_GROUP_TEAM_KEYS = [*GROUP, "team"]


def _ranking_aggregates(prefix: str = "") -> list[Column]:
    """Return aggregates that compute the ranking criteria from per-team full-time results."""
    source_columns = ["points", "margin", "goals_for"]
    return [
        F.sum(column).alias(prefix + name)
        for column, name in zip(source_columns, RANKING_CRITERIA)
    ]


def standings_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute group standings from settled matches, with a head-to-head tie-break.

    The tie-break is applied once, to teams tied on all criteria. Remaining ties sort by team name.
    """
    sides = materialize(
        explode_full_time_sides(filter_group_stage(matches)).select(
            *_GROUP_TEAM_KEYS, "opponent", "points", "margin", "goals_for"
        )
    )
    totals = materialize(sides.groupBy(_GROUP_TEAM_KEYS).agg(*_ranking_aggregates()))
    tie_keys = [*GROUP, *RANKING_CRITERIA]
    totals = materialize(with_group_totals(totals, tie_keys, tied_teams=F.count("*")))
    ties = totals.filter(F.col("tied_teams") > 1).select(
        *_GROUP_TEAM_KEYS, F.struct(*RANKING_CRITERIA)
    )
    matchups = sides
    for role in ("team", "opponent"):
        matchups = join_null_safe(
            matchups, ties.toDF(*GROUP, role, f"{role}_tie"), [*GROUP, role]
        )
    head_to_head = matchups.filter(F.col("team_tie") == F.col("opponent_tie"))

    tiebreak_columns = [f"mutual_{name}" for name in RANKING_CRITERIA]
    standings = join_null_safe(
        totals,
        head_to_head.groupBy(_GROUP_TEAM_KEYS).agg(*_ranking_aggregates("mutual_")),
        _GROUP_TEAM_KEYS,
        "left",
    ).fillna(0, tiebreak_columns)
    order = standings_order([*RANKING_CRITERIA, *tiebreak_columns])
    return with_row_number(standings, GROUP, order, "position").drop(*tiebreak_columns)


def standings_by_date(matches: DataFrame) -> DataFrame:
    """Compute each group's full standings after each of its match dates, from settled matches."""
    sides = explode_full_time_sides(
        filter_group_stage(matches).filter(F.col("match_date").isNotNull())
    )
    daily_totals = materialize(
        sides.groupBy(*_GROUP_TEAM_KEYS, "match_date").agg(
            F.count("*").alias("played"), *_ranking_aggregates()
        )
    )
    metrics = ["played", *RANKING_CRITERIA]

    # Both collections have at most one element per calendar day, regardless of group size.
    metrics_by_date = F.map_from_entries(
        F.collect_list(F.struct("match_date", F.struct(*metrics)))
    )
    team_metrics = daily_totals.groupBy(_GROUP_TEAM_KEYS).agg(
        metrics_by_date.alias("by_day")
    )
    group_dates = daily_totals.groupBy(GROUP).agg(
        F.collect_set("match_date").alias("days")
    )

    # Repartition by team before exploding the dates so that a large group does not skew one task.
    running_window = Window.partitionBy(_GROUP_TEAM_KEYS).orderBy("match_date")
    daily_metrics = F.try_element_at("by_day", "match_date")
    standings = (
        join_null_safe(team_metrics, group_dates, GROUP)
        .repartition(*_GROUP_TEAM_KEYS)
        .withColumn("match_date", F.explode("days"))
        .select(
            *GROUP,
            "match_date",
            "team",
            *[
                F.sum(F.zeroifnull(daily_metrics[name]))
                .over(running_window)
                .alias(name)
                for name in metrics
            ],
        )
    )
    return with_row_number(
        standings, [*GROUP, "match_date"], standings_order(), "position"
    )


def points_rule_comparison(matches: DataFrame) -> DataFrame:
    """Compare group standings under two and three points for a win."""
    standings = group_totals(matches)
    for suffix, win_points in (("two", 2), ("three", 3)):
        standings = standings.withColumn(
            f"points_{suffix}", win_points * F.col("won") + F.col("drawn")
        )
        order = standings_order([f"points_{suffix}", "goal_difference", "goals_for"])
        standings = with_row_number(standings, GROUP, order, f"position_{suffix}")
    position_changed = (F.col("position_two") != F.col("position_three")).alias("moved")
    return standings.select(
        *_GROUP_TEAM_KEYS,
        "points_two",
        "points_three",
        "position_two",
        "position_three",
        position_changed,
    )


def qualification_outlook(matches: DataFrame, year: int, cutoff: int) -> DataFrame:
    """Classify teams in unfinished groups by whether they will finish in the top ``cutoff``.

    Takes current matches, played or not, and considers points only. Two thresholds per group
    replace a pairwise comparison of teams. A team is "through" if its points exceed the
    ``max_points`` of the team ranked ``cutoff + 1`` by that metric. It is "out" if it cannot
    reach the points of the team currently ranked ``cutoff``. Otherwise it is "open".
    """
    group_keys = [*COMPETITION_KEY, "match_group"]
    fixtures = filter_group_stage(matches).filter(
        (F.col("year") == year)
        & F.col("match_group").isNotNull()
        & rules.has_two_teams()
    )
    score_columns = ("score1_ft", "score2_ft")
    sides = explode_sides(fixtures, scored=score_columns, conceded=score_columns[::-1])
    match_points = ERA_POINTS.for_score(F.lit(year), F.col("scored"), F.col("conceded"))
    points = F.sum(F.when(F.col("played"), match_points).otherwise(0))
    remaining = F.count_if(~F.col("played"))
    teams = materialize(
        sides.groupBy(*group_keys, "team").agg(
            points.alias("points"),
            remaining.alias("remaining"),
            (points + ERA_POINTS.for_win(F.lit(year)) * remaining).alias("max_points"),
        )
    )

    def get_threshold(metric: str, rank: int, alias: str) -> DataFrame:
        top_teams = top_per_group(
            teams, group_keys, Order([F.desc(metric)], [metric]), rank, "place"
        )
        return top_teams.filter(F.col("place") == rank).select(
            *group_keys, F.col(metric).alias(alias)
        )

    outlook = (
        F.when(
            F.col("to_beat").isNull() | (F.col("points") > F.col("to_beat")), "through"
        )
        .when(F.col("max_points") < F.col("to_reach"), "out")
        .otherwise("open")
    )
    unfinished_groups = materialize(
        teams.filter(F.col("remaining") > 0)
        .select(group_keys)
        .distinct()
        .join(get_threshold("max_points", cutoff + 1, "to_beat"), group_keys, "left")
        .join(get_threshold("points", cutoff, "to_reach"), group_keys, "left")
    )
    return teams.join(unfinished_groups, group_keys).select(
        *teams.columns, outlook.alias("outlook")
    )
