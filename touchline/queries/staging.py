"""Queries for the staging and intermediate models."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import results, staging
from touchline.sources.tables import read_table


def stg_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored edition with its name, or a default name if the document has none."""
    return staging.stage_tournaments(read_table(spark, data_dir, "raw_payloads"))


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw documents into typed, keyed match rows."""
    return staging.stage_matches(read_table(spark, data_dir, "raw_payloads"))


def stg_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw documents into typed, keyed goal rows with minute and stoppage offset."""
    return staging.stage_goals(read_table(spark, data_dir, "raw_payloads"))


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per played match, with the full-time result and points."""
    return results.team_match_results(read_table(spark, data_dir, "match_rows"))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played match's winner and whether it went to extra time or a shoot-out."""
    return results.match_outcomes(read_table(spark, data_dir, "match_rows"))
