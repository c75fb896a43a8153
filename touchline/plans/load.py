"""Load documents into the raw table, validating them before they are written."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import utc_timestamp_literal
from touchline.operators import snapshots
from touchline.operators.snapshots import is_accepted
from touchline.schemas import EDITION_KEY
from touchline.sources.document_files import read_document_files
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse


def import_raw(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the warehouse's raw table with an existing table of documents."""
    warehouse.raw.overwrite(snapshots.ensure_snapshot_id(raw))


def quarantine_rejects(warehouse: Warehouse, validated: DataFrame) -> None:
    """Write newly rejected snapshots, with their bodies and verdicts, to the rejects table for review."""
    new_rejects = validated.filter(~is_accepted()).join(
        warehouse.rejects.read(), "snapshot_id", "left_anti"
    )
    if not new_rejects.isEmpty():
        warehouse.rejects.replace(new_rejects)


def validate_downloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Return each download's verdict and quarantine the rejects, without loading the raw table."""
    validated = snapshots.with_verdict(downloads)
    rejected_body = F.when(~is_accepted(), F.col("body"))
    validated = materialize(validated.withColumn("body", rejected_body).distinct())
    quarantine_rejects(warehouse, validated)
    return validated.select("snapshot_id", *EDITION_KEY, "verdict", "matches")


def prepare_pending_documents(
    warehouse: Warehouse, downloads: DataFrame
) -> DataFrame | None:
    """Quarantine the rejects and return the raw rows to upsert, or None if there are none."""
    candidates = snapshots.with_upsert_flags(
        snapshots.get_latest_accepted_and_rejects(downloads), warehouse.raw.read()
    )
    newer_or_rejected = materialize(
        candidates.filter(F.col("is_newer") | ~is_accepted())
    )
    quarantine_rejects(warehouse, newer_or_rejected)
    documents = snapshots.to_raw_schema(newer_or_rejected.filter(is_accepted()))
    return None if documents.isEmpty() else documents


def merge_downloads(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Upsert each edition that has a newer valid download, leaving the others unchanged."""
    documents = prepare_pending_documents(warehouse, downloads)
    if documents is not None:
        warehouse.raw.replace(documents)


def merge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each edition's payload statistics and whether the merge inserted, replaced or kept it."""
    editions = snapshots.with_upsert_flags(snapshots.describe_payloads(after), before)
    action = F.when(~F.col("is_stored"), "inserted").when(F.col("is_newer"), "replaced")
    return editions.select(
        *EDITION_KEY,
        action.otherwise("kept").alias("action"),
        F.when(F.col("is_newer"), F.col("snapshot_id")).alias("snapshot_id"),
        "fetched_at",
        "payload_bytes",
        "matches",
    )


def load_document_files(
    warehouse: Warehouse, source_dir: str, expected: DataFrame
) -> DataFrame:
    """Load the valid files for the expected editions and return each expected edition's load status.

    A missing or invalid file leaves its edition unchanged and does not affect other editions.
    """
    spark = warehouse.spark
    expected = expected.select(EDITION_KEY).distinct()
    loaded_at = utc_timestamp_literal(datetime.now(UTC))
    files = read_document_files(spark, source_dir).join(
        expected, EDITION_KEY, "left_semi"
    )
    downloads = snapshots.ensure_snapshot_id(files.withColumn("fetched_at", loaded_at))
    warehouse.raw.replace(
        snapshots.to_raw_schema(snapshots.with_verdict(downloads).filter(is_accepted()))
    )

    loaded = warehouse.raw.read().filter(F.col("fetched_at") == loaded_at)
    return expected.join(
        snapshots.describe_payloads(loaded), EDITION_KEY, "left"
    ).select(
        *EDITION_KEY,
        F.col("fetched_at").isNotNull().alias("loaded"),
        "matches",
        "payload_bytes",
    )
