"""Queries for the serving-layer reports.

Single-year reports filter their input first, so the predicate is pushed down to the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marts, serving, staging
from touchline.operators.serving import (
    CURRENT_YEAR,
    QUALIFYING_PLACES,
    TOP_SCORERS_LIMIT,
    TOP_TEAMS_LIMIT,
    TOP_UPSETS_LIMIT,
    in_year,
)
from touchline.sources.tables import read_table


def list_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored editions with their names, ordered by year."""
    raw = read_table(spark, data_dir, "raw_payloads")
    return serving.list_tournaments(staging.stage_tournaments(raw))


def standings_for_year(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each competition's group standings for ``year``, in display order."""
    matches = in_year(read_table(spark, data_dir, "match_rows"), year)
    return serving.standings_for_year(marts.standings(matches), year)


def scorers_for_year(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    limit: int = TOP_SCORERS_LIMIT,
) -> DataFrame:
    """Return each competition's top scorers for ``year``."""
    goals = in_year(read_table(spark, data_dir, "goal_rows"), year)
    return serving.scorers_for_year(marts.top_scorers(goals, limit), year, limit)


def trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's yearly scoring trends, with normalised bar heights for a chart."""
    return serving.trends_by_year(
        marts.scoring_trends(read_table(spark, data_dir, "match_rows"))
    )


def top_upsets(
    spark: SparkSession, data_dir: str, limit: int = TOP_UPSETS_LIMIT
) -> DataFrame:
    """Return the biggest knockout upsets across all editions."""
    pairings = marts.count_upset_pairings(read_table(spark, data_dir, "match_rows"))
    # Each pairing yields at least one upset, so it is safe to apply the limit before exploding.
    top_pairings = pairings.orderBy(serving.upset_order()).limit(limit)
    return serving.top_upsets(marts.explode_pairings(top_pairings, enough=limit), limit)


def top_teams(
    spark: SparkSession, data_dir: str, limit: int = TOP_TEAMS_LIMIT
) -> DataFrame:
    """Return the teams with the most wins across all competitions."""
    return serving.top_teams(
        marts.team_records(read_table(spark, data_dir, "match_rows")), limit
    )


def year_summary(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each competition's summary metrics for ``year``, formatted for display."""
    trends = marts.scoring_trends(read_table(spark, data_dir, "match_rows"))
    return serving.year_summary(trends, year)


def qualification_tables(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    cut: int = QUALIFYING_PLACES,
) -> DataFrame:
    """Return all standings with signed goal differences and qualification flags for ``year``."""
    standings = marts.standings(read_table(spark, data_dir, "match_rows"))
    return serving.qualification_tables(standings, year, cut)


def edition_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an overview of each stored edition directly from its raw document."""
    raw = read_table(spark, data_dir, "raw_payloads")
    matches, goals = staging.stage_for_reuse(raw)
    return serving.edition_pages(
        staging.stage_tournaments(raw),
        marts.scoring_trends(matches),
        marts.standings(matches, bounded=True),
        marts.top_scorers(goals, TOP_SCORERS_LIMIT),
        marts.knockout_upsets(matches),
    )
