"""Data quality checks for the feeds and source documents."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import document_audits, feed_audits, names
from touchline.plans.cleaning import clean_match_feed
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table, read_tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match records with a null team or stage, and goals with a null match ID or scorer."""
    return feed_audits.find_incomplete_records(
        *read_tables(spark, data_dir, "match_rows", "goal_rows")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match and goal keys within each competition."""
    return feed_audits.find_duplicate_keys(
        *read_tables(spark, data_dir, "match_rows", "goal_rows")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage values other than group and knockout."""
    return feed_audits.find_unknown_stages(read_table(spark, data_dir, "match_rows"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan goals that reference a match missing from the match feed."""
    return feed_audits.find_orphan_goals(
        *read_tables(spark, data_dir, "goal_rows", "match_rows")
    )


def clean_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the match feed into clean and quarantine tables; return each record's disposition."""
    return clean_match_feed(
        read_table(spark, data_dir, "match_rows"), create_scratch_folder(spark)
    )


def goal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile goal events against match scores for each edition."""
    return feed_audits.goal_coverage(
        *read_tables(spark, data_dir, "match_rows", "goal_rows")
    )


def impossible_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match records with inconsistent scores."""
    return feed_audits.impossible_scores(read_table(spark, data_dir, "match_rows"))


def fixture_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with multiple matches on one day, suggesting a wrong date or a shared name."""
    return feed_audits.fixture_clashes(read_table(spark, data_dir, "match_rows"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the source payloads for each year."""
    return document_audits.schema_drift(read_table(spark, data_dir, "source_snapshots"))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers, dates, minutes and flags in stored documents that staging cannot parse."""
    return document_audits.unreadable_values(
        read_table(spark, data_dir, "raw_payloads")
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate team names within a competition, which can split a team's statistics."""
    return names.team_name_variants(read_table(spark, data_dir, "match_rows"))
