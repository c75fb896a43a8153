"""Tests for publishing and exports that verify the output files."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_dataframe,
    goal,
    match,
    collect_sorted_rows,
)
from touchline.operators import marts
from touchline.plans.export import export_year
from touchline.session import temporary_settings
from touchline.sources import exports
from touchline.sources.publishing import (
    PublishError,
    PublishTarget,
    publish,
    format_iso_dates,
)

SPECIAL_CHARS_NAME = ' x"y,z\\\nŠ𝔉 '


@pytest.fixture
def upsets(spark):
    rows = [
        (SPECIAL_CHARS_NAME, date(1990, 6, 5)),
        ("", None),
        (None, None),
        (None, None),
    ]
    return spark.createDataFrame(rows, "winner string, match_date date")


@pytest.fixture
def export(spark, tmp_path):
    def run_export(file_format, competition_id=1) -> Path:
        edition = {"competition_id": competition_id, "year": 1990}
        matches_df = make_dataframe(
            spark, "match_rows", [match(SPECIAL_CHARS_NAME, None, **edition)]
        )
        goals_df = make_dataframe(
            spark, "goal_rows", [goal("Ana", SPECIAL_CHARS_NAME, **edition)]
        )
        tables = marts.standings(matches_df), marts.top_scorers(goals_df)
        export_year(*tables, 1990, str(tmp_path / "out box"), file_format)
        return tmp_path / "out box"

    return run_export


def test_publish_target_is_built_from_settings(upsets, tmp_path):
    prefix = "spark.touchline.publish."
    settings = {
        "location": str(tmp_path),
        "format": "json",
        "option.compression": "gzip",
    }
    target = PublishTarget.from_settings(
        {prefix + key: value for key, value in settings.items()}
    )
    publish({"upsets": upsets}, target)
    assert any((tmp_path / "upsets").rglob("*.json.gz"))


def test_connector_target_requires_table_placeholder(upsets):
    assert publish({"upsets": upsets}, PublishTarget("dataset.{table}", "noop")) == 4
    with pytest.raises(ValueError, match="placeholder"):
        PublishTarget("dataset", "noop")


def test_publish_is_skipped_without_target(upsets):
    assert (
        publish(
            {"upsets": upsets}, PublishTarget.from_settings({"spark.app.name": "x"})
        )
        is None
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_publish_overwrites_table_and_round_trips_values(
    spark, upsets, tmp_path, file_format
):
    target = PublishTarget(str(tmp_path), file_format)
    publish({"upsets": upsets.union(upsets)}, target)
    assert publish({"upsets": upsets, "none": upsets.limit(0)}, target) == 4

    actual_df = target.read(spark, "upsets", format_iso_dates(upsets).schema)
    assert collect_sorted_rows(actual_df) == [
        ("", None),
        (SPECIAL_CHARS_NAME, "1990-06-05"),
        (None, None),
        (None, None),
    ]


def test_external_readers_see_only_latest_publish_at_table_path(spark, tmp_path):
    target = PublishTarget(str(tmp_path))
    for df in (
        spark.range(100, 200, numPartitions=5),
        *[spark.range(3, numPartitions=2)] * 2,
    ):
        publish({"numbers": df}, target)
    path = str(tmp_path / "numbers")
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    for table in (
        spark.read.parquet(path),
        recursive_reader.parquet(path),
        pq.read_table(path),
    ):
        assert collect_sorted_rows(table) == [(0,), (1,), (2,)]


def test_publish_rejects_and_preserves_directory_with_unmanaged_files(upsets, tmp_path):
    unmanaged_file = tmp_path / "upsets" / "thesis.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("the only copy")
    with pytest.raises(PublishError, match="thesis.txt"):
        publish({"upsets": upsets}, PublishTarget(str(tmp_path)))
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_publish_error_includes_table_name(spark, upsets, tmp_path):
    tables = {"upsets": upsets, "nested": spark.sql("SELECT array(1) AS unsupported")}
    with pytest.raises(PublishError, match="could not publish nested"):
        publish(tables, PublishTarget(str(tmp_path), "csv"))


def test_json_export_writes_one_array_per_file(export):
    export_dir = export("json")
    scorers = json.loads((export_dir / "1" / "scorers_1990.json").read_bytes())
    assert scorers == [
        {"rank": 1, "player": "Ana", "team": SPECIAL_CHARS_NAME, "goals": 1}
    ]
    standings = json.loads((export_dir / "1" / "standings_1990.json").read_bytes())
    assert [(row["team"], row["points"]) for row in standings] == [
        (SPECIAL_CHARS_NAME, 2),
        (None, 0),
    ]


def test_csv_export_quotes_every_value(export):
    export_dir = export("csv")
    text = (export_dir / "1" / "scorers_1990.csv").read_bytes().decode()
    assert text == 'rank,player,team,goals\n"1","Ana"," x""y,z\\\nŠ𝔉 ","1"\n'
    with (export_dir / "1" / "standings_1990.csv").open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["team"] for row in csv.DictReader(file)] == [
            SPECIAL_CHARS_NAME,
            "null",
        ]


def test_export_overwrites_previous_export(spark, export):
    export_dir = export("csv", competition_id=1)
    (export_dir / "1" / "notes.txt").write_text("not part of any export")
    for _ in range(2):
        export("csv", competition_id=2)
    non_empty_files = [
        file for file in export_dir.rglob("*") if file.is_file() and file.stat().st_size
    ]
    assert sorted(str(file.relative_to(export_dir)) for file in non_empty_files) == [
        "1/notes.txt",
        "2/scorers_1990.csv",
        "2/standings_1990.csv",
    ]
    assert (
        collect_sorted_rows(
            exports.read_csv_export(spark, str(export_dir)), "competition_id"
        )
        == [(2,)] * 5
    )


def test_read_csv_export_preserves_order_across_input_splits(spark, export):
    export_dir = str(export("csv"))
    expected = exports.read_csv_export(spark, export_dir).toArrow()
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert_same_rows(exports.read_csv_export(spark, export_dir), expected)
