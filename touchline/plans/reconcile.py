"""Detect missing or stale rows in the target after a failed or skipped publish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.combine import compare_row_counts, union_all
from touchline.schemas import COMPETITION_KEY
from touchline.sources.publishing import PublishTarget, format_iso_dates
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.warehouse import Warehouse


def reconcile(warehouse: Warehouse, target: PublishTarget) -> DataFrame:
    """Compare each mart with its published copy on all columns and report per competition.

    Unmatched rows are written as JSON to the warehouse's ``discrepancies`` table, with the side
    that has extra copies and how many. Neither the marts nor the target are modified.
    """
    marts = warehouse.marts()
    published_marts = target.read_copies(marts)
    local_count = F.col("n_left")
    target_count = F.col("n_right")

    def compare_mart(name: str) -> DataFrame:
        counts = compare_row_counts(
            format_iso_dates(marts[name]), published_marts[name]
        )
        row_json = F.to_json(
            F.struct(*marts[name].columns), {"ignoreNullFields": "false"}
        )
        unmatched = F.when(local_count != target_count, row_json).alias("row")
        return counts.select(
            *COMPETITION_KEY,
            F.lit(name).alias("mart"),
            local_count,
            target_count,
            unmatched
        )

    with scratch_scope() as retain:
        compared = materialize(union_all(map(compare_mart, marts)))
        side = F.when(local_count > target_count, "local").otherwise("target")
        diff_cols = {"side": side, "copies": F.abs(local_count - target_count)}
        warehouse.discrepancies.overwrite(
            compared.filter(local_count != target_count).withColumns(diff_cols)
        )
        totals = retain(
            compared.groupBy(*COMPETITION_KEY, "mart").agg(
                F.sum(local_count).alias("rows_local"),
                F.sum(target_count).alias("rows_target"),
                F.sum(local_count - F.least(local_count, target_count)).alias(
                    "only_local"
                ),
                F.sum(target_count - F.least(local_count, target_count)).alias(
                    "only_target"
                ),
            )
        )
    status = (
        F.when(F.col("rows_target") == 0, "missing")
        .when(F.col("rows_local") == 0, "orphaned")
        .when(F.col("only_local") + F.col("only_target") == 0, "in sync")
        .otherwise("stale")
    )
    return totals.withColumn("status", status)
