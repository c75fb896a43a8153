"""Queries for the five marts, computed from the flat match and goal feeds."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marts
from touchline.sources.tables import read_table


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group standings, with two points for a win before 1994 and three from 1994 on."""
    return marts.standings(read_table(spark, data_dir, "match_rows"))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each edition's scorers by goal count, excluding own goals."""
    return marts.top_scorers(read_table(spark, data_dir, "goal_rows"))


def scoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goal, draw, extra-time and shoot-out metrics per edition."""
    return marts.scoring_trends(read_table(spark, data_dir, "match_rows"))


def knockout_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return knockout matches won by the team with the worse group-stage record."""
    return marts.knockout_upsets(read_table(spark, data_dir, "match_rows"))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's wins, draws, losses and goals across all editions of a competition."""
    return marts.team_records(read_table(spark, data_dir, "match_rows"))
