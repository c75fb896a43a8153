"""Queries that run a streaming job over an input table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.snapshots import describe_payloads
from touchline.plans import update
from touchline.schemas import EDITION_KEY, MATCH_KEY
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table, stream_table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import downloads, feeds, goal_matching


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream downloads into the raw table and summarize each edition's latest valid document."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    downloads.sync_raw_table(
        stream_table(spark, data_dir, "source_snapshots"), warehouse
    )
    return describe_payloads(warehouse.raw.read()).select(
        *EDITION_KEY, "snapshot_id", "fetched_at", "payload_bytes", "matches"
    )


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the raw table and all marts; return the final scoring trends."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    update.initialise(warehouse, read_table(spark, data_dir, "raw_payloads"))
    downloads.sync_marts(stream_table(spark, data_dir, "source_snapshots"), warehouse)
    return warehouse.mart("scoring_trends")


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return download counts and failure rates over three-day sliding windows."""
    stream = stream_table(spark, data_dir, "source_snapshots")
    return downloads.sync_source_health(stream, create_scratch_folder(spark)).read()


def stream_current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each match in the match report stream."""
    stream = stream_table(spark, data_dir, "match_rows")
    current = feeds.sync_current_matches(stream, create_scratch_folder(spark)).read()
    return current.select(*MATCH_KEY, *current.drop(*MATCH_KEY).columns)


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group standings from the match report stream, retracting superseded results."""
    stream = stream_table(spark, data_dir, "match_rows")
    return feeds.sync_standings(stream, create_scratch_folder(spark)).read()


def stream_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's top ten scorers from the deduplicated goal stream."""
    stream = stream_table(spark, data_dir, "goal_rows")
    top_scorers = feeds.sync_top_scorers(stream, create_scratch_folder(spark)).read()
    return top_scorers.select(*EDITION_KEY, "scorer_rank", "player", "team", "goals")


def stream_goal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each streamed goal to the match reports issued within an hour of it."""
    goals, matches = (
        stream_table(spark, data_dir, name) for name in ("goal_rows", "match_rows")
    )
    return goal_matching.sync_goal_pairs(
        goals, matches, create_scratch_folder(spark)
    ).read()
