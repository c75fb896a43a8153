"""Source history from the download log: freshness, loads, versions, outages and changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.documents import UNREACHABLE
from touchline.functions.labels import join_with_dashes
from touchline.functions.times import utc_timestamp_literal
from touchline.operators import marts
from touchline.operators.combine import union_all
from touchline.operators.ordered import (
    Order,
    with_running_aggregates,
    magnitude_bucket,
    with_row_number,
    running_count,
    with_bounded_window_columns,
)
from touchline.operators.snapshots import (
    is_accepted,
    get_latest_accepted,
    get_rows_to_upsert,
    verdicts,
)
from touchline.operators.staging import stage_matches
from touchline.schemas import EDITION_KEY, MATCH_KEY, SCORE_COLUMNS

_FETCH_ORDER = ["fetched_at", "snapshot_id"]
_RESULT_COLUMNS = ["played", *SCORE_COLUMNS]
_DETAIL_COLUMNS = ["round", "stage", "match_group", "match_date", "team1", "team2"]


def edition_status(
    expected: DataFrame, raw: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Classify each known edition as current, stale, not loaded, missing or unexpected."""
    accepted_at = F.when(is_accepted(), F.col("fetched_at")).alias("accepted_at")
    edition_records = union_all(
        [
            expected.select(*EDITION_KEY, F.lit(True).alias("expected")),
            raw.select(*EDITION_KEY, F.col("fetched_at").alias("stored_at")),
            verdicts(snapshots).select(*EDITION_KEY, "snapshot_id", accepted_at),
        ]
    )
    stored_at = F.max("stored_at")
    newest_at = F.max("accepted_at")
    status = (
        F.when(F.count("expected") == 0, "unexpected")
        .when(stored_at.isNull() & newest_at.isNull(), "missing")
        .when(stored_at.isNull(), "not loaded")
        .when(newest_at > stored_at, "stale")
        .otherwise("current")
    )
    return edition_records.groupBy(EDITION_KEY).agg(
        stored_at.alias("stored_at"),
        newest_at.alias("newest_at"),
        F.count("snapshot_id").alias("attempts"),
        status.alias("status"),
    )


def daily_load_audit(snapshots: DataFrame) -> DataFrame:
    """Return daily download and load counts, with the resulting size of the raw table."""
    loaded = F.col("loaded")
    previous = F.col("previous")
    accepted_sort_key = F.when(is_accepted(), F.struct(*_FETCH_ORDER))
    edition_days = (
        verdicts(snapshots)
        .groupBy(*EDITION_KEY, F.col("fetched_at").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("downloads"),
            F.count_if(~is_accepted()).alias("rejected"),
            F.max_by("matches", accepted_sort_key).alias("loaded"),
        )
    )
    # Both windows have one row per calendar day, regardless of the number of downloads.
    preceding_window = Window.partitionBy(EDITION_KEY).orderBy("run_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = Window.orderBy("run_date")
    daily_totals = (
        edition_days.withColumn(
            "previous", F.last(loaded, ignorenulls=True).over(preceding_window)
        )
        .groupBy("run_date")
        .agg(
            F.sum("downloads").alias("downloads"),
            F.sum("rejected").alias("rejected"),
            F.count(loaded).alias("editions_loaded"),
            F.sum(F.zeroifnull(loaded)).alias("matches_loaded"),
            F.count_if(loaded.isNotNull() & previous.isNull()).alias("editions_gained"),
            F.sum(F.zeroifnull(loaded - F.zeroifnull(previous))).alias(
                "matches_gained"
            ),
        )
    )
    running_totals = {
        "editions_stored": F.sum("editions_gained").over(running_window),
        "matches_stored": F.sum("matches_gained").over(running_window),
    }
    return daily_totals.withColumns(running_totals).drop(
        "editions_gained", "matches_gained"
    )


def edition_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive accepted snapshots with the same body into SCD Type 2 versions."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_new": ~F.lag("digest").over(window).eqNullSafe(F.col("digest")),
            "next_at": F.lead("fetched_at").over(window),
        }

    # Compare digests to avoid shuffling the document bodies.
    accepted = verdicts(snapshots.withColumn("digest", F.sha2("body", 256))).filter(
        is_accepted()
    )
    flagged = with_bounded_window_columns(
        accepted, EDITION_KEY, _fetch_order(), build_window_columns
    )
    versioned = with_running_aggregates(
        flagged, EDITION_KEY, _fetch_order(), version=running_count(F.col("is_new"))
    )
    sort_key = F.struct(*_FETCH_ORDER)
    return versioned.groupBy(*EDITION_KEY, "version").agg(
        F.min_by("snapshot_id", sort_key).alias("snapshot_id"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", sort_key).alias("valid_to"),
        F.count("*").alias("snapshots"),
        F.max("matches").alias("matches"),
    )


def source_outages(snapshots: DataFrame) -> DataFrame:
    """Group each edition's consecutive failed downloads into outages, with their recovery times."""
    with_success_counts = with_running_aggregates(
        verdicts(snapshots),
        EDITION_KEY,
        _fetch_order(),
        successes=running_count(is_accepted()),
    )
    # Gaps and islands: an outage's failures and its recovery share a count of prior successes.
    island_id = (F.col("successes") - is_accepted().cast("int")).alias("stretch")
    failed_at = F.when(~is_accepted(), F.col("fetched_at"))
    metrics = {
        "started_at": F.min(failed_at),
        "last_failed_at": F.max(failed_at),
        "recovered_at": F.max(F.when(is_accepted(), F.col("fetched_at"))),
        "failures": F.count(failed_at),
        "unreachable": F.count_if(F.col("verdict") == UNREACHABLE),
    }
    outages = (
        with_success_counts.groupBy(*EDITION_KEY, island_id)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter(F.col("failures") > 0)
    )
    outage_order = Order(["stretch"], slices=[magnitude_bucket("stretch")])
    numbered_outages = with_row_number(outages, EDITION_KEY, outage_order, "outage_no")
    return numbered_outages.select(*EDITION_KEY, "outage_no", *metrics)


def standings_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time group standings at ``as_of``, tagged with their source snapshot id."""
    available_snapshots = snapshots.filter(
        F.col("fetched_at") <= utc_timestamp_literal(as_of)
    )
    tags = ["snapshot_id"]
    return marts.standings(
        stage_matches(get_latest_accepted(available_snapshots), tags),
        tags=tags,
        bounded=True,
    )


def match_changes(raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the matches that upserting ``snapshots`` into ``raw`` would add, remove or change."""
    incoming = get_rows_to_upsert(raw, snapshots).select(
        *EDITION_KEY, F.col("payload").alias("new")
    )
    documents = (
        incoming.join(
            raw.select(*EDITION_KEY, F.col("payload").alias("old")), EDITION_KEY, "left"
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .unpivot(EDITION_KEY, ["old", "new"], "version", "payload")
    )
    content = F.struct(
        F.struct(*_RESULT_COLUMNS).alias("result"),
        F.struct(*_DETAIL_COLUMNS).alias("details"),
    )

    def get_first_record(version: str) -> Column:
        return F.min_by(
            content, F.when(F.col("version") == version, F.col("place"))
        ).alias(version)

    def format_score(version: str) -> Column:
        score_columns = f"{version}.result.score1_ft", f"{version}.result.score2_ft"
        return join_with_dashes(*score_columns).alias(f"{version}_score")

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.result") != F.col("new.result"), "result")
        .when(F.col("old.details") != F.col("new.details"), "details")
    )
    return (
        stage_matches(documents, ["version", "place"])
        .groupBy(MATCH_KEY)
        .agg(get_first_record("old"), get_first_record("new"))
        .select(
            *MATCH_KEY,
            change_type.alias("change"),
            format_score("old"),
            format_score("new"),
        )
        .filter(F.col("change").isNotNull())
    )


def _fetch_order() -> Order:
    return Order(_FETCH_ORDER, slices=[F.to_date("fetched_at"), F.hour("fetched_at")])
