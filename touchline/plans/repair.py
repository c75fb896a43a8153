"""Recover from a bad load by rolling each edition back to its latest valid document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import snapshots
from touchline.operators.ordered import first_per_group
from touchline.plans import build
from touchline.schemas import EDITION_KEY
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.warehouse import Warehouse


def roll_back(
    warehouse: Warehouse, previous_raw: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Replace each invalid stored document with the latest valid version of its edition.

    A document is valid if its verdict is accepted and it passes every quality check in isolation.
    Candidates come from ``previous_raw`` and the accepted ``downloads``, and are parsed only for
    editions that need repair. Replaced documents are first backed up to the warehouse's
    ``displaced`` table, so an interrupted run loses no data. Returns one row per edition.
    """
    with scratch_scope() as retain:
        stored = _with_check_results(warehouse.raw.read())
        invalid_editions = materialize(stored.filter("NOT sound").select(EDITION_KEY))
        versions = _with_check_results(
            _get_document_versions(previous_raw, downloads, invalid_editions)
        )
        versions = versions.withColumn("recency", _version_sort_key())
        valid_versions = versions.filter("sound")
        restored = materialize(
            first_per_group(valid_versions, EDITION_KEY, [F.desc("recency")])
        )
        if not restored.isEmpty():
            warehouse.displaced.replace(stored.join(restored, EDITION_KEY, "left_semi"))
            warehouse.raw.replace(restored)

        restored_keys = restored.select(*EDITION_KEY, F.col("recency").alias("chosen"))
        newer_count = F.count_if(F.col("recency") > F.col("chosen")).alias(
            "passed_over"
        )
        skipped = (
            versions.join(restored_keys, EDITION_KEY)
            .groupBy(EDITION_KEY)
            .agg(newer_count)
        )
        outcomes = retain(
            stored.select(*EDITION_KEY, "sound", "failures").join(
                skipped, EDITION_KEY, "left"
            )
        )

    action = F.when(F.col("sound"), "kept").when(
        F.col("passed_over").isNull(), "unrepairable"
    )
    return outcomes.join(warehouse.raw.read(), EDITION_KEY).select(
        *EDITION_KEY,
        action.otherwise("rolled back").alias("action"),
        "failures",
        "snapshot_id",
        "fetched_at",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.zeroifnull("passed_over").alias("passed_over"),
    )


def _get_document_versions(
    previous_raw: DataFrame, downloads: DataFrame, editions: DataFrame
) -> DataFrame:
    """Union the editions' deduplicated accepted downloads and previous raw rows, in the raw schema."""
    deduplicated = first_per_group(
        downloads.join(editions, EDITION_KEY), ["snapshot_id"], ["fetched_at"]
    )
    accepted = snapshots.to_raw_schema(
        snapshots.with_verdict(deduplicated).filter(snapshots.is_accepted())
    )
    return accepted.unionByName(
        snapshots.ensure_snapshot_id(previous_raw).join(editions, EDITION_KEY)
    )


def _version_sort_key() -> Column:
    """Return a sort key matching upsert precedence: a null ``snapshot_id`` wins timestamp ties."""
    return F.struct("fetched_at", F.col("snapshot_id").isNull(), "snapshot_id")


def _with_check_results(documents: DataFrame) -> DataFrame:
    """Add each document's ``failures``, ``failed_checks`` and validity flag (``sound``)."""
    validated = snapshots.with_verdict(
        documents.withColumn("body", F.col("payload"))
    ).drop("body")
    with_ids = materialize(
        validated.withColumn("document", F.monotonically_increasing_id())
    )
    # Checks run per competition, so use the document id as competition_id to check each in isolation.
    isolated_raw = with_ids.select(
        F.col("document").alias("competition_id"), "year", "payload"
    )
    verdicts = build.run_checks(build.derive_models(isolated_raw)).verdicts
    checked = with_ids.join(
        verdicts.withColumnRenamed("competition_id", "document"), "document"
    )
    return checked.withColumn("sound", F.col("passed") & snapshots.is_accepted())
