"""Tests for warehouse maintenance: run log, catalog, reconciliation, repair and retention."""

import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.support import (
    START,
    document,
    make_match,
    make_dataframe,
    payload,
    collect_sorted_rows,
    make_snapshot,
)
from tests.test_jobs import (
    CORRECTED_DOCUMENT,
    INVALID_DOCUMENT,
    VALID_DOCUMENT,
    UPSET_DOCUMENT,
    make_expected_editions,
    make_raw_payloads,
)
from touchline.plans import build, catalog, load
from touchline.plans.reconcile import reconcile
from touchline.plans.refresh import full_refresh
from touchline.plans.repair import roll_back
from touchline.plans.retention import prune_downloads
from touchline.sources.publishing import PublishTarget, publish
from touchline.sources.scratch import create_scratch_folder, scratch_scope


def test_reruns_without_new_data_add_no_files(spark, warehouse, tmp_path):
    scratch_root = Path(urlparse(create_scratch_folder(spark)).path).parent
    snapshots_df = make_dataframe(
        spark, "source_snapshots", [make_snapshot(UPSET_DOCUMENT)]
    )

    def refresh_and_list_files(target):
        with scratch_scope():
            report_df = full_refresh(
                warehouse,
                make_expected_editions(spark, (1, 2026)),
                snapshots_df,
                target,
            )
            actual = collect_sorted_rows(report_df, "status", "rows_published")
        assert actual == ([("published", 6)] if target else [("publish skipped", 0)])
        return sorted([*tmp_path.rglob("*"), *scratch_root.iterdir()])

    target = PublishTarget(str(tmp_path / "target"))
    assert (
        refresh_and_list_files(target)
        == refresh_and_list_files(target)
        == refresh_and_list_files(None)
    )


def test_run_log_distinguishes_done_skipped_failed_and_not_run(answer):
    bodies = {1: VALID_DOCUMENT, 2: INVALID_DOCUMENT, 3: None}
    tables = {
        "expected_editions": [
            {"competition_id": competition_id, "year": 2026}
            for competition_id in bodies
        ],
        "source_snapshots": [
            make_snapshot(body, 0, competition_id)
            for competition_id, body in bodies.items()
        ],
    }
    common_rows = [
        (1, "load", "done", 1, None, None),
        (1, "transform", "done", 5, None, 0),
        (2, "load", "done", 1, None, None),
        (2, "transform", "failed", None, None, 3),
        (2, "publish", "not run", None, None, None),
        (3, "load", "failed", 0, 2026, None),
        (3, "transform", "not run", None, None, None),
        (3, "publish", "not run", None, None, None),
    ]
    publish_rows = [(1, 1, "publish", "skipped", None), (2, 1, "publish", "done", 5)]
    expected = [(run_id, *row) for run_id in (1, 2) for row in common_rows]
    expected += [(*row, None, None) for row in publish_rows]
    assert answer("refresh_run_log", **tables) == sorted(expected)


def test_catalog_tables_reflect_rebuild_and_support_external_readers(spark, warehouse):
    for body in (UPSET_DOCUMENT, CORRECTED_DOCUMENT):
        build.build_marts(make_raw_payloads(spark, c1=body), warehouse)
        catalog.register_marts(warehouse, "cups")

    expected_teams = [("Cole",), ("Dale",)]
    assert (
        collect_sorted_rows(spark.sql("SELECT team FROM cups.standings"))
        == expected_teams
    )
    assert (
        collect_sorted_rows(pq.read_table(f"{warehouse.root}/tables/standings"), "team")
        == expected_teams
    )
    column_profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(catalog.data_dictionary(spark, "cups"))
    }
    assert len(column_profiles) == sum(
        len(mart_df.columns) for mart_df in warehouse.marts().values()
    )
    assert column_profiles["standings", "goal_difference"] == (
        "bigint",
        2,
        0,
        2,
        "-1",
        "1",
    )
    assert column_profiles["team_records", "win_rate"] == (
        "double",
        2,
        0,
        2,
        "0.000",
        "1.000",
    )
    assert column_profiles["knockout_upsets", "match_date"] == (
        "date",
        0,
        0,
        0,
        None,
        None,
    )


def test_reconcile_counts_unmatched_rows(spark, warehouse, tmp_path):
    build.build_marts(make_raw_payloads(spark, c1=UPSET_DOCUMENT), warehouse)
    marts = warehouse.marts()
    target = PublishTarget(str(tmp_path / "target"), "csv")
    trends_df = marts["scoring_trends"]
    modified_marts = {
        "standings": marts["standings"].union(
            marts["standings"].filter("position = 1")
        ),
        "scoring_trends": trends_df.withColumn(
            "competition_id", trends_df.competition_id + 1
        ),
    }
    publish({**marts, **modified_marts}, target)
    assert collect_sorted_rows(reconcile(warehouse, target)) == [
        (1, "knockout_upsets", 1, 1, 0, 0, "in sync"),
        (1, "scoring_trends", 1, 0, 1, 0, "missing"),
        (1, "standings", 2, 3, 0, 1, "stale"),
        (1, "team_records", 2, 2, 0, 0, "in sync"),
        (2, "scoring_trends", 0, 1, 0, 1, "orphaned"),
    ]
    [extra_row] = warehouse.discrepancies.read().filter("mart = 'standings'").collect()
    assert (extra_row.side, extra_row.copies, json.loads(extra_row.row)["team"]) == (
        "target",
        1,
        "Avon",
    )


def test_invalid_load_is_rolled_back_to_latest_valid_document(spark, warehouse):
    initial_payloads = [
        payload(VALID_DOCUMENT, 1, competition_id) for competition_id in (1, 2, 3)
    ] + [payload(document(), 1, 4)]
    responses = [
        (1, CORRECTED_DOCUMENT, 2),
        (2, CORRECTED_DOCUMENT, 2),
        (2, INVALID_DOCUMENT, 3),
        (2, INVALID_DOCUMENT, 4),
        (2, "{", 5),
    ]
    responses += [
        (3, CORRECTED_DOCUMENT, 1),
        (3, INVALID_DOCUMENT, 2),
        (5, INVALID_DOCUMENT, 2),
    ]
    snapshots = [
        make_snapshot(body, day, competition_id, snapshot_id=n)
        for n, (competition_id, body, day) in enumerate(responses)
    ]
    raw_df = make_dataframe(spark, "raw_payloads", initial_payloads)
    snapshots_df = make_dataframe(spark, "source_snapshots", snapshots * 2)
    load.import_raw(warehouse, raw_df)
    load.merge_downloads(warehouse, snapshots_df)

    report_df = roll_back(warehouse, raw_df, snapshots_df)
    assert collect_sorted_rows(
        report_df.drop("year", "fetched_at", "payload_bytes")
    ) == [
        (1, "kept", 0, 0, 0),
        (2, "rolled back", 3, 1, 2),
        (3, "rolled back", 3, None, 1),
        (4, "unrepairable", 0, None, 0),
        (5, "unrepairable", 3, 7, 0),
    ]
    displaced_rows = collect_sorted_rows(
        warehouse.displaced.read(), "snapshot_id", "failed_checks"
    )
    assert [
        (snapshot_id, "team2" in checks) for snapshot_id, checks in displaced_rows
    ] == [(3, True), (6, True)]
    generations_before_rerun = warehouse.raw.generations.live()
    roll_back(warehouse, raw_df, snapshots_df)
    assert warehouse.raw.generations.live() == generations_before_rerun


def test_prune_deletes_expired_downloads_not_needed_for_refresh(
    spark, warehouse, tmp_path
):
    responses = [
        (VALID_DOCUMENT, 0),
        (CORRECTED_DOCUMENT, 1),
        ("{", 2),
        (None, 3),
        ("[", 10),
        ("[", 11),
    ]
    snapshots = [make_snapshot(*response) for response in responses]
    warehouse.downloads.overwrite(
        make_dataframe(spark, "source_snapshots", snapshots * 2)
    )
    cutoff = START + timedelta(days=10)
    payload_size = len(VALID_DOCUMENT)

    report_df = prune_downloads(warehouse.downloads, cutoff)
    assert collect_sorted_rows(report_df) == [
        (
            1,
            2026,
            12,
            4 * payload_size + 6,
            4,
            payload_size + 2,
            snapshots[1]["fetched_at"],
        )
    ]
    files = sorted(tmp_path.rglob("*.parquet"))
    retained_rows = [
        row
        for file in files
        for row in collect_sorted_rows(pq.ParquetFile(file).read(), "body")
    ]
    assert retained_rows == [(CORRECTED_DOCUMENT,), (None,), ("[",), ("[",)]
    prune_downloads(warehouse.downloads, cutoff)
    assert sorted(tmp_path.rglob("*.parquet")) == files
