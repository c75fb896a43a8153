"""Streaming jobs that process the match and goal feeds, including corrections.

Corrections can arrive arbitrarily late, so the latest record for each match or goal is kept in a
persisted table rather than in streaming state that a watermark would expire.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import marts
from touchline.operators.combine import join_null_safe, union_all
from touchline.operators.feeds import exclude_own_goals, current_goals, current_matches
from touchline.operators.serving import TOP_SCORERS_LIMIT
from touchline.schemas import (
    EDITION_KEY,
    GOAL_KEY,
    GROUP,
    INPUT_SCHEMAS,
    MART_SCHEMAS,
    MATCH_KEY,
)
from touchline.sources.keyed_table import KeyedTable, build_edition_partitions
from touchline.sources.scratch import materialize
from touchline.streaming.runner import process_available_batches


class FeedSpec(NamedTuple):
    """A feed's schema, entity key columns and function for selecting the latest record per key."""

    schema: str
    keys: list[str]
    latest: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return a table for the latest records, partitioned so batch reads can prune by edition."""
        return KeyedTable(
            spark, path, self.schema, self.keys, build_edition_partitions()
        )


MATCH_FEED = FeedSpec(INPUT_SCHEMAS["match_rows"], MATCH_KEY, current_matches)
GOAL_FEED = FeedSpec(INPUT_SCHEMAS["goal_rows"], GOAL_KEY, current_goals)

_PLAYER_KEY = [*EDITION_KEY, "player", "team"]
# last_change is the highest record ID in the most recent update to a player's goal count.
_GOAL_COUNTS_SCHEMA = """
    competition_id bigint, year int, player string, team string, goals bigint,
    last_change bigint"""


def sync_current_matches(match_rows: DataFrame, root: str) -> KeyedTable:
    """Maintain a table with the latest record for each match."""
    table = MATCH_FEED.table(match_rows.sparkSession, f"{root}/current_matches")

    def process_batch(batch_df: DataFrame) -> None:
        table.replace(
            _get_newer_records(
                MATCH_FEED, batch_df, table.read(only=batch_df.select(EDITION_KEY))
            )
        )

    process_available_batches(
        match_rows, process_batch, f"{root}/_checkpoints/current_matches"
    )
    return table


def sync_standings(match_rows: DataFrame, root: str) -> KeyedTable:
    """Maintain group standings from the current results, re-ranking only the affected groups.

    Standings are written before the match records. If the job stops between the two writes, the
    replayed batch detects the same updates and produces the same standings.
    """
    spark = match_rows.sparkSession
    records_table = MATCH_FEED.table(spark, f"{root}/live_standings_records")
    standings_table = KeyedTable(
        spark, f"{root}/live_standings", MART_SCHEMAS["standings"], GROUP
    )

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = records_table.read(only=batch_df.select(EDITION_KEY))
        updates_df = materialize(_get_newer_records(MATCH_FEED, batch_df, stored_df))
        superseded_df = stored_df.join(updates_df, MATCH_KEY, "left_semi")
        current_df = stored_df.join(updates_df, MATCH_KEY, "left_anti").unionByName(
            updates_df
        )
        affected_groups = materialize(
            updates_df.unionByName(superseded_df).select(GROUP).distinct()
        )
        standings_table.replace(
            marts.standings(
                join_null_safe(current_df, affected_groups, GROUP, "left_semi")
            ),
            affected_groups,
        )
        records_table.replace(updates_df)

    process_available_batches(
        match_rows, process_batch, f"{root}/_checkpoints/live_standings"
    )
    return standings_table


def sync_top_scorers(
    goal_rows: DataFrame, root: str, limit: int = TOP_SCORERS_LIMIT
) -> KeyedTable:
    """Maintain each edition's top scorers, counting redelivered goals only once.

    Each new record increments its scorer's running goal count and decrements the count for the
    scorer of the record it supersedes. Goal records are written last, so an interrupted batch detects
    the same updates on replay, and ``last_change`` prevents a delta from being applied twice.
    """
    spark = goal_rows.sparkSession
    records_table = GOAL_FEED.table(spark, f"{root}/live_top_scorers_records")
    counts_table = KeyedTable(
        spark,
        f"{root}/live_top_scorers_tallies",
        _GOAL_COUNTS_SCHEMA,
        _PLAYER_KEY,
        build_edition_partitions(),
    )
    top_scorers_table = KeyedTable(
        spark, f"{root}/live_top_scorers", MART_SCHEMAS["top_scorers"], EDITION_KEY
    )

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = records_table.read(only=batch_df.select(EDITION_KEY))
        updates_df = materialize(_get_newer_records(GOAL_FEED, batch_df, stored_df))
        goal_deltas = materialize(_compute_goal_deltas(updates_df, stored_df))
        affected_editions = goal_deltas.select(EDITION_KEY).distinct()
        stored_counts = counts_table.read(only=affected_editions).toDF(
            *_PLAYER_KEY, "goals", "applied"
        )
        pending_deltas = join_null_safe(goal_deltas, stored_counts, _PLAYER_KEY, "left")
        pending_deltas = pending_deltas.filter(
            ~F.col("last_change").eqNullSafe(F.col("applied"))
        )
        counts_table.replace(
            pending_deltas.withColumn("goals", F.zeroifnull("goals") + F.col("change"))
        )
        scorers_df = counts_table.read(only=affected_editions).filter("goals > 0")
        top_scorers_table.replace(
            marts.rank_scorers(scorers_df, limit), affected_editions
        )
        records_table.replace(updates_df)

    process_available_batches(
        goal_rows, process_batch, f"{root}/_checkpoints/live_top_scorers"
    )
    return top_scorers_table


def _compute_goal_deltas(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute each player's net goal ``change`` and the highest new record ID contributing to it."""
    superseded_df = stored_df.drop("record_id").join(
        updates_df.select(*GOAL_KEY, "record_id"), GOAL_KEY
    )
    delta_dfs = [
        updates_df.withColumn("step", F.lit(1)),
        superseded_df.withColumn("step", F.lit(-1)),
    ]
    return (
        exclude_own_goals(union_all(delta_dfs))
        .groupBy(*EDITION_KEY, F.col("scorer").alias("player"), "team")
        .agg(F.sum("step").alias("change"), F.max("record_id").alias("last_change"))
    )


def _get_newer_records(
    feed: FeedSpec, batch_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the batch's latest record per key, if the key is new or the stored record is older."""
    stored_ids = stored_df.select(*feed.keys, F.col("record_id").alias("stored_id"))
    is_newer = F.coalesce(F.col("record_id") > F.col("stored_id"), F.lit(True))
    return (
        feed.latest(batch_df)
        .join(stored_ids, feed.keys, "left")
        .filter(is_newer)
        .drop("stored_id")
    )
