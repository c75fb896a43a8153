"""End-to-end daily pipeline: validate, load, build, test and publish."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import snapshots
from touchline.plans.build import BuildResult, build_marts, compute_control_totals
from touchline.schemas import COMPETITION_KEY, EDITION_KEY
from touchline.sources.publishing import PublishTarget, publish
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
PUBLISH_SKIPPED = "publish skipped"
EXTRACT_FAILED = "extract failed"
TESTS_FAILED = "tests failed"


def full_refresh(
    warehouse: Warehouse,
    expected: DataFrame,
    downloads: DataFrame,
    target: PublishTarget | None,
) -> DataFrame:
    """Refresh every expected competition and return a status row for each, with any failure ``cause``.

    Competitions succeed or fail independently. A failed competition keeps its existing mart rows
    and, since the target mirrors the marts, its published rows. Every stage replaces rather than
    appends, so an interrupted run is safe to retry and a run with no new data uses no extra
    storage. Without a target, passing competitions get the status ``publish skipped``.
    """
    with scratch_scope() as retain:
        load_results = _load_expected(warehouse, expected, downloads)
        successful_loads = load_results.filter(F.col("failed_year").isNull())
        log.info("documents loaded; building and testing the marts")
        raw = warehouse.raw.read().join(successful_loads, COMPETITION_KEY, "left_semi")
        build = build_marts(raw, warehouse, with_views=False)
        was_skipped = publish(warehouse.marts(), target) is None
        return retain(
            _build_refresh_report(
                load_results, build, PUBLISH_SKIPPED if was_skipped else PUBLISHED
            )
        )


def _get_latest_downloads(editions: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the latest download per edition, ranking on keys first to avoid sorting older bodies."""
    versions = downloads.drop("body").join(editions, EDITION_KEY, "left_semi")
    latest_ids = materialize(
        snapshots.get_latest_snapshots(versions).select("snapshot_id")
    )
    return snapshots.get_latest_snapshots(
        downloads.join(latest_ids, "snapshot_id", "left_semi")
    )


def _load_expected(
    warehouse: Warehouse, expected: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Load each competition's years, stopping at the first whose latest download is missing or invalid."""
    latest_downloads = snapshots.with_verdict(
        _get_latest_downloads(expected, downloads)
    )
    attempts = (
        expected.select(EDITION_KEY)
        .distinct()
        .join(latest_downloads, EDITION_KEY, "left")
    )
    attempts = materialize(attempts.fillna("missing", "verdict"))
    first_failures = materialize(
        attempts.filter(~snapshots.is_accepted())
        .groupBy(COMPETITION_KEY)
        .agg(
            F.min("year").alias("failed_year"),
            F.min_by("verdict", "year").alias("rejection"),
        )
    )
    attempts = attempts.join(first_failures, COMPETITION_KEY, "left")
    should_load = F.coalesce(F.col("year") < F.col("failed_year"), F.lit(True))

    version_key = [*EDITION_KEY, "snapshot_id"]
    documents = snapshots.to_raw_schema(attempts.filter(should_load))
    documents = documents.join(warehouse.raw.read(), version_key, "left_anti")
    if not (warehouse.raw.exists() and documents.isEmpty()):
        warehouse.raw.replace(documents)
    return materialize(
        attempts.groupBy(*COMPETITION_KEY, "failed_year", "rejection").agg(
            F.count_if(should_load).alias("editions_loaded"),
            F.sum(F.when(should_load, F.col("matches")).otherwise(0)).alias(
                "matches_loaded"
            ),
        )
    )


def _build_refresh_report(
    load_results: DataFrame, build: BuildResult, success_status: str
) -> DataFrame:
    row_counts = (
        compute_control_totals(build.models)
        .groupBy(COMPETITION_KEY)
        .agg(F.sum("rows").alias("rows"))
    )
    status = (
        F.when(F.col("failed_year").isNotNull(), EXTRACT_FAILED)
        .when(F.col("failures") > 0, TESTS_FAILED)
        .otherwise(success_status)
    )
    return (
        load_results.join(build.verdicts, COMPETITION_KEY, "left")
        .join(row_counts, COMPETITION_KEY, "left")
        .select(
            *COMPETITION_KEY,
            status.alias("status"),
            "failed_year",
            "editions_loaded",
            "matches_loaded",
            "failures",
            F.zeroifnull(F.when(status == PUBLISHED, F.col("rows"))).alias(
                "rows_published"
            ),
            F.zeroifnull("rows").alias("rows_built"),
            F.when(
                status != success_status, F.coalesce("rejection", "failed_checks")
            ).alias("cause"),
        )
    )
