"""Queries over the download log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import history
from touchline.sources.tables import read_table, read_tables

DEFAULT_MOMENT = datetime(2026, 7, 10)


def missing_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected editions with those stored and downloaded."""
    tables = read_tables(
        spark, data_dir, "expected_editions", "raw_payloads", "source_snapshots"
    )
    return history.edition_status(*tables)


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected downloads and the resulting raw table size per daily load."""
    return history.daily_load_audit(read_table(spark, data_dir, "source_snapshots"))


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the matches that a refresh would insert, delete or update."""
    return history.match_changes(
        *read_tables(spark, data_dir, "raw_payloads", "source_snapshots")
    )


def edition_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each edition's document, with validity intervals."""
    return history.edition_versions(read_table(spark, data_dir, "source_snapshots"))


def standings_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return point-in-time group standings from the source snapshots as of ``moment``."""
    return history.standings_as_of(
        read_table(spark, data_dir, "source_snapshots"), moment
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed downloads for each edition."""
    return history.source_outages(read_table(spark, data_dir, "source_snapshots"))
