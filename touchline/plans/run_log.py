"""Persistent log of daily runs, recording the outcome of each stage per competition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.combine import union_all
from touchline.plans import refresh
from touchline.schemas import COMPETITION_KEY
from touchline.sources.publishing import PublishTarget
from touchline.sources.warehouse import Warehouse

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"
NOT_RUN = "not run"


def run_daily_refresh(
    warehouse: Warehouse,
    expected: DataFrame,
    downloads: DataFrame,
    target: PublishTarget | None,
) -> DataFrame:
    """Run a full refresh, log it under the next run number, and return the refresh report."""
    report = refresh.full_refresh(warehouse, expected, downloads, target)
    (last_run_no,) = warehouse.run_log.read().agg(F.max("run_no")).first()
    log_entries = _with_target_row_counts(report, warehouse, target).select(
        *COMPETITION_KEY, F.inline(_stage_log_entries())
    )
    warehouse.run_log.replace(
        log_entries.withColumn("run_no", F.lit((last_run_no or 0) + 1))
    )
    return report


def _with_target_row_counts(
    report: DataFrame, warehouse: Warehouse, target: PublishTarget | None
) -> DataFrame:
    """Add row counts per competition, read back from the target to confirm what was published."""
    if target is None:
        return report.withColumn("delivered", F.lit(None).cast("bigint"))
    published_marts = target.read_copies(warehouse.marts())
    published_rows = union_all(
        mart.select(COMPETITION_KEY) for mart in published_marts.values()
    )
    row_counts = published_rows.groupBy(COMPETITION_KEY).agg(
        F.count("*").alias("delivered")
    )
    return report.join(row_counts, COMPETITION_KEY, "left").fillna(0, "delivered")


def _stage_log_entries() -> Column:
    def build_entry(stage: str, outcome: Column, row_count: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            outcome.otherwise(DONE).alias("outcome"),
            row_count.alias("row_count"),
            F.when(F.lit(stage == "load"), F.col("failed_year")).alias("failed_year"),
            F.when(F.lit(stage == "transform"), F.col("failures")).alias("failures"),
        )

    status = F.col("status")
    extract_failed = status == refresh.EXTRACT_FAILED
    tests_failed = status == refresh.TESTS_FAILED
    aborted = extract_failed | tests_failed
    return F.array(
        build_entry("load", F.when(extract_failed, FAILED), F.col("matches_loaded")),
        build_entry(
            "transform",
            F.when(extract_failed, NOT_RUN).when(tests_failed, FAILED),
            F.when(~aborted, F.col("rows_built")),
        ),
        build_entry(
            "publish",
            F.when(aborted, NOT_RUN).when(status == refresh.PUBLISH_SKIPPED, SKIPPED),
            F.when(~aborted, F.col("delivered")),
        ),
    )
