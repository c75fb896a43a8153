"""Analytical queries on teams, groups, brackets and goals that supplement the five marts."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import goals, groups, knockouts, players, scoring, teams
from touchline.operators.feeds import (
    current_goals,
    current_matches,
    get_settled_matches,
)
from touchline.operators.serving import CURRENT_YEAR, QUALIFYING_PLACES
from touchline.sources.tables import read_table, read_tables


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and rest days before every match."""
    return teams.team_form(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks."""
    return teams.team_streaks(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def team_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finals, titles and successful title defences per team."""
    return teams.team_titles(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def standings_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group standings with ties broken by head-to-head results."""
    return groups.standings_head_to_head(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def standings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative group standings after each match date."""
    return groups.standings_by_date(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def points_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group positions under two points and three points for a win."""
    return groups.points_rule_comparison(read_table(spark, data_dir, "match_rows"))


def qualification_outlook(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    cut: int = QUALIFYING_PLACES,
) -> DataFrame:
    """Classify teams in a year's unfinished groups as qualified, eliminated or undecided."""
    matches = current_matches(read_table(spark, data_dir, "match_rows"))
    return groups.qualification_outlook(matches, year, cut)


def upset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return knockout win rates for teams with the worse group record, by points gap and era."""
    return knockouts.upset_rates(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def resolve_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve placeholders such as W25 in unplayed matches to teams, where results are known."""
    return knockouts.resolve_fixtures(
        current_matches(read_table(spark, data_dir, "match_rows"))
    )


def resolve_group_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve placeholders such as 1A in unplayed matches to teams, for completed groups."""
    matches = current_matches(read_table(spark, data_dir, "match_rows"))
    return knockouts.resolve_group_places(matches)


def elimination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each knockout defeat through each winner's next defeat to the chain's last winner."""
    return knockouts.elimination_chains(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def era_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals, draws and shoot-outs by decade and stage, with subtotals."""
    return scoring.era_scoring(read_table(spark, data_dir, "match_rows"))


def scoring_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag editions whose goals per match are outliers for their year."""
    return scoring.scoring_outliers(read_table(spark, data_dir, "match_rows"))


def scoring_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each competition's linear trend in goals per match and project it to the next edition."""
    return scoring.scoring_trend_lines(read_table(spark, data_dir, "match_rows"))


def goal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of goals by year and 15-minute interval."""
    return goals.goal_timing(read_table(spark, data_dir, "goal_rows"))


def score_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal with the running score and its effect on the lead."""
    return goals.score_progression(
        current_goals(read_table(spark, data_dir, "goal_rows"))
    )


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches won by a team that had been behind."""
    match_rows, goal_rows = read_tables(spark, data_dir, "match_rows", "goal_rows")
    return goals.comeback_wins(current_matches(match_rows), current_goals(goal_rows))


def career_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all-time scorers, matched by exact name, with penalty and hat-trick counts."""
    return goals.career_scorers(current_goals(read_table(spark, data_dir, "goal_rows")))


def resolve_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals per player, merging name variants and disambiguating shared names."""
    return players.resolve_players(
        current_goals(read_table(spark, data_dir, "goal_rows"))
    )
