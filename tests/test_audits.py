"""Tests for audits and snapshot history, using synthetic bad data and hand-computed results."""

from datetime import date, datetime, timedelta

from tests.support import START, document, make_match, match, payload, make_snapshot

ONE = document(make_match("Avon", "Bree"))
TWO = document(make_match("Bree", "Avon"), {})


def at(day_offset: float) -> datetime:
    return START + timedelta(days=day_offset)


def test_invalid_correction_still_supersedes_earlier_record(answer):
    valid_row = match("Avon", "Bree", record_id=1, match_id=1)
    rows = [
        valid_row,
        valid_row,
        match("Avon", None, record_id=2, match_id=1, stage=None),
    ]
    rows += [
        match(
            "Avon",
            "Bree",
            record_id=record_id,
            match_id=record_id,
            stage=stage,
            played=False,
        )
        for record_id, stage in [(3, None), (4, "Group"), (5, "knockout")]
    ]
    assert answer(
        "clean_match_rows", "record_id copies disposition reason", match_rows=rows
    ) == [
        (1, 2, "superseded", None),
        (2, 1, "quarantined", "missing team"),
        (3, 1, "quarantined", "missing stage"),
        (4, 1, "quarantined", "unknown stage"),
        (5, 1, "kept", None),
    ]


def test_impossible_scores_reports_each_rule_violation(answer):
    rows = [
        match("Avon", "Bree", None),
        match("Avon", "Bree", played=False),
        match("Avon", "Bree", (1, None), (None, 2)),
        match("Avon", "Bree", (1, 1), (2, 0)),
        match("Avon", "Bree", (1, 0), None, (3, 3)),
        match("Avon", "Avon"),
        match(None, None, (1, 1), (2, 2), (5, 4)),
    ]
    rows = [{**row, "record_id": record_id} for record_id, row in enumerate(rows)] * 2
    assert answer("impossible_scores", "record_id rule", match_rows=rows) == [
        (0, "played without score"),
        (1, "score without play"),
        (2, "half a pair"),
        (3, "extra time below full time"),
        (4, "level shoot-out"),
        (4, "needless shoot-out"),
        (5, "same team"),
    ]


def test_schema_drift_distinguishes_types_and_counts_explicit_nulls(answer):
    goals = [{"minute": 45}, {"minute": "45"}, {"minute": 9}, "no object"]
    snapshot = make_snapshot(
        document({"score": {"ft": None}, "goals2": goals}, 7, live=True)
    )
    rows = [snapshot, snapshot, make_snapshot(document(rejected=1))]
    columns = "level key_name json_type occurrences editions"
    assert answer("payload_schema_drift", columns, source_snapshots=rows) == [
        ("document", "live", "boolean", 1, 1),
        ("document", "matches", "array", 1, 1),
        ("goal", "minute", "number", 2, 1),
        ("goal", "minute", "string", 1, 1),
        ("match", "goals2", "array", 1, 1),
        ("match", "score", "object", 1, 1),
        ("score", "ft", "null", 1, 1),
    ]


def test_unreadable_values_reports_failed_casts(answer):
    goals = [{"minute": "+3", "penalty": "true", "owngoal": "?"}]
    goals.append({"minute": "90+", "penalty": None})
    invalid_match = make_match(
        "Avon", "Bree", ["", 1, "third"], num=2**31, date="2026-02-30", goals1=goals
    )
    rows = [
        payload(document(invalid_match)),
        payload(document({"score": {"p": ["", ""]}}), year=2022),
    ]
    assert answer("unreadable_values", raw_payloads=rows) == [
        ("date", "2026-02-30", 1, 1),
        ("minute", "+3", 1, 1),
        ("num", "2147483648", 1, 1),
        ("owngoal", "?", 1, 1),
        ("score", "", 3, 2),
    ]


def test_tournaments_are_listed_by_year_then_competition(answer):
    editions = [(9, 1930, "Cup"), (2**40, 1930, "Cup"), (-1, 1930, ""), (1, 1934, None)]
    rows = [
        payload(document(name=name), 0, *edition_key) for *edition_key, name in editions
    ]
    assert answer("list_tournaments", raw_payloads=rows) == [
        (1, -1, 1930, ""),
        (2, 9, 1930, "Cup"),
        (3, 2**40, 1930, "Cup"),
        (4, 1, 1934, "World Cup 1934"),
    ]


def test_edition_pages_exclude_null_names(answer):
    text = document(
        make_match("Cole", "Dale", (2, 0), goals1=[{"name": "Bo"}, {"name": "Bo"}]),
        make_match("Avon", "Bree", group="Group B", goals1=[{"name": "Ana"}]),
        make_match(None, "Elm", group="Group C", goals1=[{}]),
        make_match("Dale", "Avon", group=None),
        name="Cup",
    )
    assert answer(
        "edition_pages", raw_payloads=[payload(text), payload("{", year=1930)]
    ) == [
        (1, 1930, "World Cup 1930", 0, None, None, [], [], 0),
        (1, 2026, "Cup", 4, 5, 1.25, ["Cole", "Avon"], ["Bo", "Ana"], 1),
    ]


def test_missing_editions_reports_each_load_status(answer):
    expected_editions = [
        {"competition_id": competition_id, "year": 2026}
        for competition_id in (1, 2, 3, 4)
    ]
    payloads = [payload(ONE, 1, competition_id) for competition_id in (1, 2, 5)]
    snapshots = [
        make_snapshot(ONE, 1, 1),
        make_snapshot("{", 2, 1),
        make_snapshot(ONE, 2, 2),
        make_snapshot(ONE, 0, 3),
    ] * 2
    tables = {
        "expected_editions": expected_editions,
        "raw_payloads": payloads,
        "source_snapshots": snapshots,
    }
    assert answer("missing_editions", **tables) == [
        (1, 2026, at(1), at(1), 2, "current"),
        (2, 2026, at(1), at(2), 1, "stale"),
        (3, 2026, None, at(0), 1, "not loaded"),
        (4, 2026, None, None, 0, "missing"),
        (5, 2026, at(1), None, 0, "unexpected"),
    ]


def test_stored_match_count_can_decrease_between_days(answer):
    snapshots = [
        make_snapshot(ONE, 0),
        make_snapshot(TWO, 0.5),
        make_snapshot(TWO, 0, 2),
        make_snapshot(None, 1),
    ]
    assert answer(
        "daily_load_audit",
        source_snapshots=[*snapshots, *snapshots, make_snapshot(ONE, 3)],
    ) == [
        (date(2026, 6, 1), 3, 0, 2, 4, 2, 4),
        (date(2026, 6, 2), 1, 1, 0, 0, 2, 4),
        (date(2026, 6, 4), 1, 0, 1, 1, 2, 3),
    ]


def test_match_changes_reports_each_change_type(answer):
    old_document = document(
        *[make_match("Avon", "Bree", num=match_id) for match_id in (1, 2, 3, 4)]
    )
    new_document = document(
        make_match("Avon", "Bree", num=1, goals1=[{"name": "Ana"}]),
        make_match("Avon", "Bree", (9, 9), num=1),
        make_match("Avon", "Cole", (2, 0), num=2),
        make_match("avon", "Bree", num=3),
        {"num": 5},
    )
    tables = {
        "raw_payloads": [payload(old_document)],
        "source_snapshots": [make_snapshot(new_document, 1)],
    }
    assert answer("match_changes", "match_id change old_score new_score", **tables) == [
        (2, "result", "1-0", "2-0"),
        (3, "details", "1-0", "1-0"),
        (4, "removed", "1-0", None),
        (5, "added", None, None),
    ]


def test_reverting_to_earlier_content_creates_new_version(answer):
    downloads = [(ONE, 0), (None, 1), (ONE, 2), (TWO, 3), (ONE, 3)]
    snapshots = [
        make_snapshot(body, day, snapshot_id=i)
        for i, (body, day) in enumerate(downloads)
    ]
    assert answer("edition_versions", source_snapshots=snapshots * 2) == [
        (1, 2026, 1, 0, at(0), at(3), 2, 1),
        (1, 2026, 2, 3, at(3), at(3), 1, 2),
        (1, 2026, 3, 4, at(3), None, 1, 1),
    ]


def test_outage_ends_at_next_valid_snapshot(answer):
    downloads = [(None, 0), ("<html>", 20), (ONE, 21), (ONE, 22), ("{}", 23)]
    assert answer(
        "source_outages",
        source_snapshots=[make_snapshot(*row) for row in downloads] * 2,
    ) == [
        (1, 2026, 1, at(0), at(20), at(21), 2, 1),
        (1, 2026, 2, at(23), at(23), None, 1, 0),
    ]


def test_standings_as_of_cutoff_is_inclusive(answer):
    cutoff_day = (datetime(2026, 7, 10) - START).days
    downloads = [
        (ONE, cutoff_day - 1),
        (TWO, cutoff_day),
        ("{", cutoff_day),
        (ONE, cutoff_day + 0.001),
    ]
    snapshots = [
        make_snapshot(body, day, snapshot_id=i)
        for i, (body, day) in enumerate(downloads)
    ]
    actual = answer(
        "standings_as_of",
        "position team points snapshot_id",
        source_snapshots=snapshots,
    )
    assert actual == [(1, "Bree", 3, 1), (2, "Avon", 0, 1)]
