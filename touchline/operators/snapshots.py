"""Validate downloaded edition snapshots and select the ones to upsert into the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import ACCEPTED, allow_duplicate_keys, verdict_fields
from touchline.operators.ordered import first_per_group
from touchline.schemas import EDITION_KEY


def is_accepted() -> Column:
    """Return a predicate for rows that passed validation and can be loaded."""
    return F.col("verdict") == ACCEPTED


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order for snapshots, with ``snapshot_id`` as the tiebreaker."""
    return [F.desc("fetched_at"), F.desc("snapshot_id")]


def with_verdict(snapshots: DataFrame) -> DataFrame:
    """Validate each ``body``, adding its ``verdict`` and, if accepted, its ``matches`` count."""
    validated = allow_duplicate_keys(snapshots).select(
        "*", verdict_fields(F.col("body"))
    )
    return validated.withColumn("matches", F.when(is_accepted(), F.col("matches")))


def verdicts(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated snapshots with their verdicts, dropping ``body`` before the shuffle."""
    return with_verdict(snapshots).drop("body").distinct()


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per edition, whether or not it is valid."""
    return first_per_group(snapshots, EDITION_KEY, latest_first_order())


def get_latest_accepted(snapshots: DataFrame) -> DataFrame:
    """Return the latest accepted snapshot per edition, in the raw table schema."""
    return to_raw_schema(
        get_latest_snapshots(with_verdict(snapshots).filter(is_accepted()))
    )


def get_latest_accepted_and_rejects(snapshots: DataFrame) -> DataFrame:
    """Return the latest accepted snapshot per edition, plus the deduplicated rejects."""
    validated = with_verdict(snapshots)
    validated = validated.withColumn(
        "_reject", F.when(~is_accepted(), F.col("snapshot_id"))
    )
    return first_per_group(
        validated, [*EDITION_KEY, "_reject"], latest_first_order()
    ).drop("_reject")


def to_raw_schema(snapshots: DataFrame) -> DataFrame:
    """Project snapshots onto the raw table schema."""
    return snapshots.select(
        *EDITION_KEY, "fetched_at", F.col("body").alias("payload"), "snapshot_id"
    )


def ensure_snapshot_id(raw: DataFrame) -> DataFrame:
    """Add a null ``snapshot_id`` column if it is missing."""
    if "snapshot_id" in raw.columns:
        return raw
    return raw.withColumn("snapshot_id", F.lit(None).cast("bigint"))


def with_upsert_flags(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``is_stored`` (the edition exists) and ``is_newer`` (the candidate should be upserted).

    Timestamp ties go to the higher snapshot id, so the result is independent of arrival order. A
    stored row with a null snapshot id is replaced only by a strictly later document.
    """
    stored_versions = stored.select(
        *EDITION_KEY, F.struct("fetched_at", "snapshot_id").alias("_stored")
    )
    candidate_time = F.col("fetched_at")
    stored_time = F.col("_stored.fetched_at")
    wins_tie = (candidate_time == stored_time) & (
        F.col("snapshot_id") > F.col("_stored.snapshot_id")
    )
    is_newer = (
        stored_time.isNull()
        | (candidate_time > stored_time)
        | wins_tie.eqNullSafe(True)
    )
    return (
        candidates.join(stored_versions, EDITION_KEY, "left")
        .withColumns({"is_stored": stored_time.isNotNull(), "is_newer": is_newer})
        .drop("_stored")
    )


def get_rows_to_upsert(raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows to upsert from ``snapshots`` into a raw table that may lack snapshot ids."""
    candidates = get_latest_accepted(snapshots)
    upserts = with_upsert_flags(candidates, ensure_snapshot_id(raw)).filter("is_newer")
    return upserts.select(candidates.columns)


def describe_payloads(raw: DataFrame) -> DataFrame:
    """Replace each payload with its size in bytes and the length of its matches array."""
    payload_bytes = F.octet_length("payload").cast("bigint")
    with_size = allow_duplicate_keys(raw).withColumn("payload_bytes", payload_bytes)
    return with_size.select("*", verdict_fields(F.col("payload"))).drop(
        "payload", "verdict"
    )
