"""Tests for the load, build, update and daily refresh jobs, including reruns and crash recovery."""

from tests.support import (
    assert_same_rows,
    document,
    make_match,
    make_dataframe,
    payload,
    collect_sorted_rows,
    make_snapshot,
)
from touchline.plans import build, load, quality, update
from touchline.plans.refresh import full_refresh
from touchline.schemas import MART_SCHEMAS
from touchline.sources.publishing import PublishTarget
from touchline.sources.tables import read_tables

VALID_DOCUMENT = document(make_match("Avon", "Bree"))
CORRECTED_DOCUMENT = document(make_match("Cole", "Dale"))
INVALID_DOCUMENT = document(make_match("Cole", None))
UPSET_DOCUMENT = document(
    make_match("Avon", "Bree"), make_match("Bree", "Avon", group=None)
)


def make_raw_payloads(spark, **documents):
    """Build a raw_payloads DataFrame for 2026 from documents keyed by competition (c1, c2, ...)."""
    rows = [
        payload(text, competition_id=int(key[1:])) for key, text in documents.items()
    ]
    return make_dataframe(spark, "raw_payloads", rows)


def make_expected_editions(spark, *editions):
    rows = [
        {"competition_id": competition_id, "year": year}
        for competition_id, year in editions
    ]
    return make_dataframe(spark, "expected_editions", rows)


def get_group_leaders(standings_df):
    return collect_sorted_rows(
        standings_df.filter("position = 1"), "competition_id", "team"
    )


def test_merge_downloads_is_idempotent(spark, warehouse, tmp_path):
    load.import_raw(
        warehouse, make_raw_payloads(spark, c1=VALID_DOCUMENT, c2=VALID_DOCUMENT)
    )
    downloads_df = make_dataframe(
        spark,
        "source_snapshots",
        [make_snapshot(CORRECTED_DOCUMENT, 1), make_snapshot("{", 2)] * 2,
    )
    load.merge_downloads(warehouse, downloads_df)
    files_before = sorted(tmp_path.rglob("*"))
    load.merge_downloads(warehouse, downloads_df)

    assert sorted(tmp_path.rglob("*")) == files_before
    stored_rows = collect_sorted_rows(warehouse.raw.read(), "competition_id", "payload")
    assert stored_rows == [(1, CORRECTED_DOCUMENT), (2, VALID_DOCUMENT)]
    assert collect_sorted_rows(warehouse.rejects.read(), "body", "verdict") == [
        ("{", "invalid json")
    ]


def test_validation_quarantines_rejects_without_loading(spark, warehouse):
    downloads_df = make_dataframe(
        spark,
        "source_snapshots",
        [make_snapshot(body) for body in (VALID_DOCUMENT, None, "[]")],
    )
    load.validate_downloads(warehouse, downloads_df)
    assert collect_sorted_rows(warehouse.rejects.read(), "verdict") == [
        ("no matches",),
        ("unreachable",),
    ]
    assert not warehouse.raw.exists()


def test_loads_files_verbatim_from_expected_paths(spark, warehouse, tmp_path):
    input_dir = tmp_path / "in box%"
    text = '{\r\n "name": "Pohár",\n "matches": [{}, {}]\n}\n'
    files = {
        "1/2026/cup.json": text,
        "2/2026/cup.json": "{",
        "3/2026/cup.json": "",
        "4/2026/other.json": text,
        "04/2026/cup.json": text,
        "old/4/2026/cup.json": text,
        "9/2026/cup.json": text,
    }
    for path, content in files.items():
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_bytes(content.encode())
    load.import_raw(
        warehouse, make_raw_payloads(spark, c1=VALID_DOCUMENT, c2=VALID_DOCUMENT)
    )

    editions_df = make_expected_editions(
        spark, *[(competition_id, 2026) for competition_id in (1, 2, 3, 4)]
    )
    report_df = load.load_document_files(warehouse, str(input_dir), editions_df)
    assert collect_sorted_rows(report_df.drop("year")) == [
        (1, True, 2, len(text.encode())),
        *[(competition_id, False, None, None) for competition_id in (2, 3, 4)],
    ]
    assert collect_sorted_rows(warehouse.raw.read(), "competition_id", "payload") == [
        (1, text),
        (2, VALID_DOCUMENT),
    ]


def test_each_constraint_type_detects_violations(spark):
    schema = "competition_id int, key string, kind string"
    child_rows = [
        (1, "a", "x"),
        (1, "a", "odd"),
        (1, "b", "odd"),
        (1, None, None),
        (2, "b", "x"),
    ]
    models = {
        "child": spark.createDataFrame(child_rows, schema),
        "parent": spark.createDataFrame([(1, "a", None), (2, "b", None)], schema),
    }
    suite = {
        "child": quality.Constraints(
            ["key"], ["key"], {"kind": ["x"]}, {"key": "parent"}
        )
    }
    failures_df = quality.count_failures(models, suite)
    assert collect_sorted_rows(
        failures_df, "competition_id", "check_name", "failures"
    ) == [
        (1, check, 1)
        for check in ("accepted_values", "not_null", "relationships", "unique")
    ]
    check_results_df = quality.competition_verdicts(models["parent"], failures_df)
    assert collect_sorted_rows(check_results_df.drop("failed_checks")) == [
        (1, False, 4),
        (2, True, 0),
    ]


def test_rebuild_overwrites_only_competitions_that_pass_checks(spark, warehouse):
    build.build_marts(
        make_raw_payloads(spark, c1=UPSET_DOCUMENT, c2=UPSET_DOCUMENT), warehouse
    )
    build.build_marts(
        make_raw_payloads(
            spark, c1=CORRECTED_DOCUMENT, c2=INVALID_DOCUMENT, c3=INVALID_DOCUMENT
        ),
        warehouse,
    )

    assert get_group_leaders(warehouse.mart("standings")) == [(1, "Cole"), (2, "Avon")]
    assert collect_sorted_rows(warehouse.mart("knockout_upsets"), "competition_id") == [
        (2,)
    ]
    views_sql = "SELECT winner, won FROM int_match_outcomes JOIN team_records USING (competition_id)"
    assert collect_sorted_rows(spark.sql(f"{views_sql} WHERE winner = team")) == [
        ("Cole", 1)
    ]


def test_incremental_update_matches_full_rebuild_after_interruption(
    spark, warehouse, awkward_dir, stop_before
):
    raw_df, downloads_df = read_tables(
        spark, awkward_dir, "raw_payloads", "source_snapshots"
    )
    update.initialise(warehouse, raw_df)
    with stop_before("team_records"):
        update.apply_downloads(warehouse, downloads_df)
    update.initialise(warehouse, raw_df)
    update.apply_downloads(warehouse, downloads_df)

    rebuilt_models = build.derive_models(warehouse.raw.read())
    for name in MART_SCHEMAS:
        assert_same_rows(warehouse.mart(name), rebuilt_models[name])


def test_incremental_update_retracts_superseded_rows(spark, warehouse):
    initial_rows = [
        payload(VALID_DOCUMENT, year=2022),
        payload(UPSET_DOCUMENT),
        payload(VALID_DOCUMENT, competition_id=2),
    ]
    update.update_marts(warehouse, make_dataframe(spark, "raw_payloads", initial_rows))
    for _ in range(2):
        update.update_marts(
            warehouse, make_raw_payloads(spark, c1=CORRECTED_DOCUMENT, c2=document({}))
        )

    assert warehouse.mart("knockout_upsets").isEmpty()
    assert collect_sorted_rows(
        warehouse.mart("team_records"), "competition_id", "team", "last_year"
    ) == [
        (1, "Avon", 2022),
        (1, "Bree", 2022),
        (1, "Cole", 2026),
        (1, "Dale", 2026),
    ]


def test_full_refresh_isolates_failures_and_recovers_from_interruption(
    spark, warehouse, tmp_path, stop_before
):
    target = PublishTarget(str(tmp_path / "target"))
    editions = [(1, 2026), (2, 2026), (3, 2026)]
    snapshots = [make_snapshot(VALID_DOCUMENT, 0, *edition) for edition in editions]

    def run_refresh():
        downloads_df = make_dataframe(spark, "source_snapshots", snapshots)
        return full_refresh(
            warehouse, make_expected_editions(spark, *editions), downloads_df, target
        )

    run_refresh()
    editions += [(3, 2022), (3, 2030), (4, 2026)]
    snapshots += [
        make_snapshot(CORRECTED_DOCUMENT, 1, 1),
        make_snapshot(INVALID_DOCUMENT, 1, 2),
        make_snapshot(None, 1, 3),
    ]
    snapshots += [
        make_snapshot(CORRECTED_DOCUMENT, 1, 3, 2022),
        make_snapshot(CORRECTED_DOCUMENT, 1, 3, 2030),
    ]
    with stop_before("team_records"):
        run_refresh()
    report_df = run_refresh()

    assert collect_sorted_rows(
        report_df, "competition_id", "status", "failed_year", "editions_loaded"
    ) == [
        (1, "published", None, 1),
        (2, "tests failed", None, 1),
        (3, "extract failed", 2026, 1),
        (4, "extract failed", 2026, 0),
    ]
    causes = dict(collect_sorted_rows(report_df, "competition_id", "cause"))
    assert (causes[1], causes[3], causes[4]) == (None, "unreachable", "missing")
    assert "stg_matches.team2 not_null" in causes[2]
    assert collect_sorted_rows(
        warehouse.raw.read().filter("competition_id = 3"), "year"
    ) == [(2022,), (2026,)]
    assert get_group_leaders(target.read(spark, "standings")) == [
        (1, "Cole"),
        (2, "Avon"),
        (3, "Avon"),
    ]
