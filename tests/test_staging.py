"""Tests for document validation and type casting. All malformed payloads are synthetic."""

from datetime import date

import pytest

from tests.support import (
    document,
    make_match,
    make_dataframe,
    in_order,
    payload,
    collect_sorted_rows,
    make_snapshot,
)
from touchline.operators import document_audits, snapshots, staging

EXPECTED_VERDICTS = {
    None: "unreachable",
    "": "invalid json",
    "<html></html>": "invalid json",
    '{"matches": [{}': "invalid json",
    '{"matches": [{}]}}': "invalid json",
    '{"matches": [{}]}] ': "invalid json",
    '{"matches": [{}]}, 1': "invalid json",
    '{"matches": [{}]} {"matches": [{}]}': "invalid json",
    '{"matches": [{}],}': "invalid json",
    '{"matches": [NaN]}': "invalid json",
    '{"matches": ["tab\there"]}': "invalid json",
    "{'matches': [{}]}": "invalid json",
    "[" * 5000: "invalid json",
    "null": "no matches",
    '[{"matches": [{}]}]': "no matches",
    '{"matches": []}': "no matches",
    '{"matches": "[{}]"}': "no matches",
    '{"MATCHES": [{}]}': "no matches",
    '{"matches": [null]}': "accepted",
    '\n {"\\u006datches" : [1, {}]}\r\n': "accepted",
}

# Valid JSON edge cases for a field that is not in the schema.
EXTREME_NOTES = {
    "long string": lambda: f'"{"x" * 20_100_000}"',
    "long number": lambda: "9" * 1001,
    "deep arrays": lambda: "[" * 1000 + "]" * 1000,
    "very deep objects": lambda: '{"]\\"[":' * 50_000 + "1" + "}" * 50_000,
    "repeated keys": lambda: '{"name": 1, "name": 2}, "notes": null',
}

MINUTE_CASES = {
    "45": (45, None),
    "45+3": (45, 3),
    "+3": (None, 3),
    "45+3'": (45, None),
    "45+3\n": (45, None),
    "90 +2": (90, 2),
    " 12": (None, None),
    "٤٥": (None, None),
    "2147483648+2147483647": (None, 2147483647),
}


def make_raw_payloads(spark, *matches):
    return make_dataframe(spark, "raw_payloads", [payload(document(*matches))])


def test_with_verdict_classifies_payloads(spark):
    snapshots_df = make_dataframe(
        spark, "source_snapshots", [make_snapshot(body) for body in EXPECTED_VERDICTS]
    )
    actual = collect_sorted_rows(
        snapshots.with_verdict(snapshots_df), "body", "verdict"
    )
    assert dict(actual) == EXPECTED_VERDICTS


@pytest.mark.parametrize("notes", EXTREME_NOTES)
def test_extreme_value_in_unknown_field_does_not_drop_matches(spark, notes):
    body = f'{{"notes": {EXTREME_NOTES[notes]()}, "matches": [{{"team1": "[Avon"}}, {{}}]}}'
    snapshots_df = make_dataframe(
        spark, "source_snapshots", [make_snapshot(body), make_snapshot(f"{body}]")]
    )
    verdicts = collect_sorted_rows(
        snapshots.with_verdict(snapshots_df), "verdict", "matches"
    )
    assert verdicts == [("accepted", 2), ("invalid json", None)]
    matches_df = staging.stage_matches(
        make_dataframe(spark, "raw_payloads", [payload(body)])
    )
    assert collect_sorted_rows(matches_df, "match_id", "team1") == [
        (1, "[Avon"),
        (2, None),
    ]
    assert any(
        "notes" in row
        for row in collect_sorted_rows(document_audits.schema_drift(snapshots_df))
    )


def test_parses_minute_and_stoppage_offset(spark):
    raw_df = make_raw_payloads(
        spark, {"goals1": [{"minute": minute} for minute in MINUTE_CASES]}
    )
    actual = collect_sorted_rows(
        staging.stage_goals(raw_df), "minute_raw", "minute", "stoppage_offset"
    )
    assert actual == in_order(
        (minute_raw, *parsed) for minute_raw, parsed in MINUTE_CASES.items()
    )


def test_invalid_value_nulls_only_its_own_column(spark):
    invalid_match = make_match(
        "Avon", "Bree", ft=["?", "2"], date="2026-02-30", goals1="none"
    )
    valid_match = make_match("Cole", "Dale", date="2026-02-28")
    matches_df = staging.stage_matches(
        make_raw_payloads(spark, invalid_match, "junk", valid_match)
    )
    assert collect_sorted_rows(
        matches_df, "match_id", "team1", "match_date", "score1_ft", "score2_ft"
    ) == [
        (1, "Avon", None, None, 2),
        (2, None, None, None, None),
        (3, "Cole", date(2026, 2, 28), 1, 0),
    ]


def test_explicit_and_positional_match_ids_share_id_space(spark):
    raw_df = make_raw_payloads(
        spark, {}, {"num": 1}, {"num": "07"}, {"num": 2**31}, {"num": None}
    )
    keys = [
        key
        for (key,) in collect_sorted_rows(staging.stage_matches(raw_df), "match_key")
    ]
    assert keys == ["2026-1", "2026-1", "2026-4", "2026-5", "2026-7"]


def test_null_fields_are_treated_as_missing(spark):
    raw_df = make_raw_payloads(
        spark, {"group": None, "score": None}, {"group": "", "score": {}}
    )
    matches = collect_sorted_rows(
        staging.stage_matches(raw_df), "match_id", "stage", "played"
    )
    assert matches == [(1, "knockout", False), (2, "group", True)]


def test_goals_of_unplayed_matches_preserve_side_and_position(spark):
    goals = [{"name": "Ana", "owngoal": "true"}, {"name": "Bo", "penalty": "n/a"}]
    staged_df = staging.stage_goals(
        make_raw_payloads(spark, {"num": 9, "team2": "Bree", "goals2": goals})
    )
    assert collect_sorted_rows(
        staged_df, "goal_key", "team", "is_owngoal", "is_penalty"
    ) == [
        ("2026-9-2-1", "Bree", True, False),
        ("2026-9-2-2", "Bree", False, False),
    ]
