"""Streaming jobs for downloads. Watermarks are not used because late rows must not be dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import INVALID_JSON, NO_MATCHES, UNREACHABLE
from touchline.operators.snapshots import is_accepted, verdicts
from touchline.plans import load, update
from touchline.sources.keyed_table import KeyedTable, by_day
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import process_available_batches

HEALTH_WINDOW_DAYS = 3

_DOWNLOAD_HISTORY_SCHEMA = (
    "snapshot_id bigint, fetched_at timestamp_ntz, verdict string"
)
_SOURCE_HEALTH_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, downloads bigint, unreachable bigint,
    invalid_json bigint, no_matches bigint, failure_rate double"""


def sync_raw_table(downloads: DataFrame, warehouse: Warehouse) -> KeyedTable:
    """Upsert each edition's latest valid download into the raw table and quarantine rejects."""
    checkpoint_path = f"{warehouse.root}/_checkpoints/raw"
    process_available_batches(
        downloads,
        lambda batch_df: load.merge_downloads(warehouse, batch_df),
        checkpoint_path,
    )
    return warehouse.raw


def sync_marts(downloads: DataFrame, warehouse: Warehouse) -> None:
    """Update the raw table and refresh all five marts for changed editions.

    The warehouse must be empty or created by ``update.initialise``, so that the marts start in sync
    with the raw table. Updates are not blocked by data quality checks.
    """
    checkpoint_path = f"{warehouse.root}/_checkpoints/marts"
    process_available_batches(
        downloads,
        lambda batch_df: update.apply_downloads(warehouse, batch_df),
        checkpoint_path,
    )


def source_health(
    verdicts_df: DataFrame, window_days: int = HEALTH_WINDOW_DAYS
) -> DataFrame:
    """Count downloads and failures in ``verdicts`` output over sliding windows starting each midnight."""
    verdict = F.col("verdict")
    metrics = {
        "downloads": F.count("*"),
        "unreachable": F.count_if(verdict == UNREACHABLE),
        "invalid_json": F.count_if(verdict == INVALID_JSON),
        "no_matches": F.count_if(verdict == NO_MATCHES),
        "failure_rate": F.count_if(~is_accepted()) / F.count("*"),
    }
    window_end = (F.col("window_start") + F.make_dt_interval(F.lit(window_days))).alias(
        "window_end"
    )
    windowed_df = verdicts_df.select(
        "verdict", _explode_day_starts(1 - window_days, 0).alias("window_start")
    )
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return windowed_df.groupBy("window_start", window_end).agg(*agg_exprs)


def sync_source_health(
    downloads: DataFrame, root: str, window_days: int = HEALTH_WINDOW_DAYS
) -> KeyedTable:
    """Maintain the ``source_health`` table, recomputing only the windows affected by each batch.

    Verdict history is stored in a table partitioned by day, so executors hold no state.
    """
    spark = downloads.sparkSession
    daily_partitions = by_day("fetched_at")
    history_table = KeyedTable(
        spark,
        f"{root}/source_verdicts",
        _DOWNLOAD_HISTORY_SCHEMA,
        ["snapshot_id"],
        daily_partitions,
    )
    health_table = KeyedTable(
        spark, f"{root}/source_health", _SOURCE_HEALTH_SCHEMA, ["window_start"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        verdicts_df = materialize(verdicts(batch_df))
        history_table.replace(verdicts_df)
        affected_windows = verdicts_df.select(
            _explode_day_starts(1 - window_days, 0).alias("window_start")
        ).distinct()
        history_df = history_table.read(
            near=verdicts_df.select(
                _explode_day_starts(1 - window_days, window_days - 1).alias(
                    "fetched_at"
                )
            )
        )
        health_table.replace(
            source_health(history_df, window_days).join(
                affected_windows, "window_start", "left_semi"
            )
        )

    process_available_batches(
        downloads, process_batch, f"{root}/_checkpoints/source_health"
    )
    return health_table


def _explode_day_starts(start_offset: int, end_offset: int) -> Column:
    """Generate a midnight timestamp for each day offset from ``fetched_at``, bounds inclusive."""
    fetch_date = F.col("fetched_at").cast("date")
    offsets = range(start_offset, end_offset + 1)
    return F.explode(
        F.array(
            *[
                F.date_add(fetch_date, offset).cast("timestamp_ntz")
                for offset in offsets
            ]
        )
    )
