"""Retention policy that prunes the download log to the snapshots needed to refresh and rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import utc_timestamp_literal
from touchline.operators import snapshots
from touchline.operators.ordered import first_per_group
from touchline.schemas import EDITION_KEY
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import materialize, scratch_scope


def prune_downloads(download_log: KeyedTable, cutoff: datetime) -> DataFrame:
    """Delete downloads before ``cutoff``, except each edition's latest and latest accepted ones.

    Retained rows are written once, as a new generation, before anything is deleted. Expired
    generations written by ``download_log`` itself are then purged; older ones stay marked as
    expired. Returns row counts and byte sizes per edition, before and after pruning.
    """
    downloads = download_log.read()
    with scratch_scope() as materialize_result:
        size_before = materialize_result(
            _compute_size_metrics(downloads, "before").drop("oldest_kept")
        )
        retained_ids = materialize(_get_retained_ids(downloads, cutoff))
        if retained_ids.count() < downloads.count():
            retained = downloads.join(retained_ids, "snapshot_id", "left_semi")
            download_log.overwrite(
                first_per_group(retained, ["snapshot_id"], ["fetched_at"])
            )
    download_log.generations.free_own_expired()
    return size_before.join(
        _compute_size_metrics(download_log.read(), "after"), EDITION_KEY
    )


def _get_retained_ids(downloads: DataFrame, cutoff: datetime) -> DataFrame:
    is_recent = F.col("fetched_at") >= utc_timestamp_literal(cutoff)
    version = F.struct("fetched_at", "snapshot_id")
    latest_versions = F.array(
        F.max(version), F.max(F.when(snapshots.is_accepted(), version))
    )
    older_by_edition = snapshots.with_verdict(downloads.filter(~is_recent)).groupBy(
        EDITION_KEY
    )
    retained_older = older_by_edition.agg(
        F.array_compact(latest_versions).alias("chosen")
    ).select(F.inline("chosen"))
    recent_ids = downloads.filter(is_recent).select("snapshot_id")
    return retained_older.select("snapshot_id").union(recent_ids).distinct()


def _compute_size_metrics(downloads: DataFrame, suffix: str) -> DataFrame:
    return downloads.groupBy(EDITION_KEY).agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.zeroifnull(F.sum(F.octet_length("body"))).alias(f"bytes_{suffix}"),
        F.min("fetched_at").alias("oldest_kept"),
    )
