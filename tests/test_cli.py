"""End-to-end CLI tests, from an empty warehouse to reports and exports."""

import pytest

from tests.support import (
    append_rows,
    document,
    make_match,
    match,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)
from touchline.cli import main
from touchline.session import temporary_settings


@pytest.fixture
def run(spark, tmp_path, capsys):
    path_options = {
        "DATA": f"--data={tmp_path / 'data'}",
        "HOUSE": f"--warehouse={tmp_path / 'house'}",
    }
    write_tables(
        tmp_path / "data",
        expected_editions=[{"competition_id": 1, "year": 2026}],
        source_snapshots=[
            make_snapshot(
                document(make_match("Avon", "Bree", goals1=[{"name": "Ana"}]))
            )
        ],
        match_rows=[match("Cole", "Dale")],
    )

    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert main([path_options.get(arg, arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_daily_workflow_end_to_end(spark, run, tmp_path):
    with temporary_settings(
        spark, {"spark.touchline.publish.location": str(tmp_path / "target")}
    ):
        assert "published|" in run("refresh", "DATA", "HOUSE").splitlines()[3]
        assert "in sync" in run("reconcile", "HOUSE")
    assert spark.read.parquet(str(tmp_path / "target/team_records")).count() == 2

    expected_text_by_report = {
        "tournaments": "World Cup 2026",
        "standings": "Group A",
        "scorers": "Ana",
        "trends": "share_of_peak",
        "upsets": "gap_label",
        "teams": "100%",
        "summary": "1.00",
    }
    for report, text in expected_text_by_report.items():
        assert text in run("report", report, "HOUSE")
    assert "2026-1-1-1" in run("sql", "SELECT goal_key FROM stg_goals", "HOUSE")
    run("export", "csv", str(tmp_path / "out"), "HOUSE")
    assert (tmp_path / "out" / "1" / "standings_2026.csv").exists()
    assert "goal_difference" in run("catalog", "HOUSE")
    assert "kept" in run("roll-back", "DATA", "HOUSE")
    run("reconcile", "HOUSE", exit_code=2)
    with temporary_settings(
        spark, {"spark.touchline.publish.location": str(tmp_path / "target")}
    ):
        run("reconcile", "HOUSE")
    assert (
        run("expired", "HOUSE")
        == f"file:{tmp_path}/house/discrepancies/00000001-full\n"
    )


def test_failed_quality_check_exits_with_code_1(run, tmp_path):
    append_rows(
        tmp_path / "data",
        "source_snapshots",
        [make_snapshot(document(make_match("Avon", None)), 1)],
    )
    assert "inserted" in run("load", "DATA", "HOUSE")
    assert "team2" in run("check", "HOUSE", "--show=3", exit_code=1)


def test_missing_warehouse_exits_with_code_2(run, caplog):
    run("report", "teams", "HOUSE", exit_code=2)
    assert "has no marts" in caplog.text


def test_missing_stream_source_exits_with_code_2(run, tmp_path):
    run("follow", "matches", f"--data={tmp_path / 'mistyped'}", "HOUSE", exit_code=2)


def test_publish_rejects_unvalidated_streaming_marts(run):
    assert "goals_per_match" in run("follow", "marts", "DATA", "HOUSE")
    run("publish", "HOUSE", exit_code=2)


def test_follow_and_query_commands(spark, run, tmp_path):
    assert "Cole" in run("follow", "standings", "DATA", "HOUSE")
    run("query", "head_to_head", "DATA", f"--output={tmp_path / 'result'}")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result_df, "team_a", "wins_a") == [("Cole", 1)]
