"""Confirm streamed goals by joining them to match reports within a time tolerance.

Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the
latest unmatched goals. Both feeds are persisted to tables instead, and each batch rejoins only
the goals it can affect.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import to_whole_seconds
from touchline.operators.combine import union_all
from touchline.schemas import MATCH_KEY
from touchline.session import run_concurrently
from touchline.sources.keyed_table import KeyedTable, by_day
from touchline.sources.scratch import materialize
from touchline.streaming.runner import process_available_batches

DEFAULT_JOIN_TOLERANCE = timedelta(minutes=60)

_MATCH_KEY_FIELDS = "competition_id bigint, year int, match_id bigint"
_GOALS_SCHEMA = (
    f"goal_record_id bigint, {_MATCH_KEY_FIELDS}, side int, reported_at timestamp_ntz"
)
_REPORTS_SCHEMA = f"""
    match_record_id bigint, {_MATCH_KEY_FIELDS}, team1 string, team2 string,
    reported_at timestamp_ntz"""
_GOAL_PAIRS_SCHEMA = f"""
    goal_record_id bigint, match_record_id bigint, {_MATCH_KEY_FIELDS}, opponent string,
    lag_seconds bigint"""


def sync_goal_pairs(
    goal_rows: DataFrame,
    match_rows: DataFrame,
    root: str,
    tolerance: timedelta = DEFAULT_JOIN_TOLERANCE,
) -> KeyedTable:
    """Maintain a table with one row per matching goal-report pair and one per unmatched goal."""
    spark = goal_rows.sparkSession
    daily_partitions = by_day("reported_at")
    goals_table = KeyedTable(
        spark,
        f"{root}/goal_pairs_goals",
        _GOALS_SCHEMA,
        ["goal_record_id"],
        daily_partitions,
    )
    reports_table = KeyedTable(
        spark,
        f"{root}/goal_pairs_reports",
        _REPORTS_SCHEMA,
        ["match_record_id"],
        daily_partitions,
    )
    pairs_table = KeyedTable(
        spark, f"{root}/goal_pairs", _GOAL_PAIRS_SCHEMA, ["goal_record_id"]
    )
    streams_by_table = {
        goals_table: goal_rows,
        reports_table: match_rows.filter("played"),
    }

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        updates_by_table = {
            table: deduplicated_df.dropna(subset=table.keys).select(table.schema.names)
            for table in streams_by_table
        }
        stored_goals = goals_table.read(
            near=_expand_to_nearby_days(updates_by_table[reports_table], tolerance)
        )
        stored_goals = stored_goals.join(
            updates_by_table[goals_table], goals_table.keys, "left_anti"
        )
        goals_to_rejoin = _join_within_tolerance(
            stored_goals, updates_by_table[reports_table], tolerance, "left_semi"
        )
        run_concurrently(
            spark,
            lambda table: table.replace(updates_by_table[table]),
            streams_by_table,
        )
        affected_goals = updates_by_table[goals_table].unionByName(goals_to_rejoin)
        # A rejoined goal needs all its reports, which can be up to twice the tolerance from the new one.
        candidate_reports = reports_table.read(
            near=_expand_to_nearby_days(deduplicated_df, 2 * tolerance)
        )
        pairs_table.replace(
            match_goals_to_reports(affected_goals, candidate_reports, tolerance)
        )

    combined_stream = union_all(
        stream_df.withColumnRenamed("record_id", *table.keys).select(table.schema.names)
        for table, stream_df in streams_by_table.items()
    )
    process_available_batches(
        combined_stream, process_batch, f"{root}/_checkpoints/goal_pairs"
    )
    return pairs_table


def match_goals_to_reports(
    goals: DataFrame, reports: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join each goal to all reports for the same match within the time tolerance."""
    lag_seconds = to_whole_seconds(F.col("reported_at")) - to_whole_seconds(
        F.col("report.reported_at")
    )
    opponent = F.when(F.col("side") == 1, F.col("report.team2")).otherwise(
        F.col("report.team1")
    )
    return _join_within_tolerance(goals, reports, tolerance, "left").select(
        "goal_record_id",
        "report.match_record_id",
        *MATCH_KEY,
        opponent.alias("opponent"),
        lag_seconds.alias("lag_seconds"),
    )


def _expand_to_nearby_days(df: DataFrame, max_offset: timedelta) -> DataFrame:
    """Generate ``reported_at`` timestamps covering every day within ``max_offset`` of each record."""
    one_day = timedelta(days=1)
    offsets = [
        *(
            day_index * one_day - max_offset
            for day_index in range(ceil(2 * max_offset / one_day))
        ),
        max_offset,
    ]
    timestamps = F.array(*[F.col("reported_at") + F.lit(offset) for offset in offsets])
    return df.select(F.explode(timestamps).alias("reported_at"))


def _join_within_tolerance(
    goals: DataFrame, reports: DataFrame, tolerance: timedelta, how: str
) -> DataFrame:
    """Join goals to reports for the same match within the time tolerance.

    The range join uses time buckets twice as wide as the tolerance, replicating each report to the
    two buckets its range overlaps. This avoids comparing all pairs for a match with many records.
    """
    tolerance_seconds = max(ceil(tolerance.total_seconds()), 1)
    reported_seconds = to_whole_seconds(F.col("reported_at"))
    buckets = F.array(
        *[
            F.floor((reported_seconds + offset) / (2 * tolerance_seconds))
            for offset in (-tolerance_seconds, tolerance_seconds)
        ]
    )
    bucketed_reports = reports.select(
        F.struct("*").alias("report"), F.explode(buckets).alias("slot")
    )
    join_conditions = [
        *[F.col(key) == F.col(f"report.{key}") for key in MATCH_KEY],
        F.floor(reported_seconds / (2 * tolerance_seconds)) == F.col("slot"),
        F.abs(F.col("reported_at") - F.col("report.reported_at")) <= F.lit(tolerance),
    ]
    return goals.join(bucketed_reports, join_conditions, how)
