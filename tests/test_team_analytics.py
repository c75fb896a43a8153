"""Tests for team, group and bracket queries, using hand-computed results and fictional names."""

from datetime import date

from tests.support import match


def june_date(day: int) -> date:
    return date(2026, 6, day)


def knockout(team1, team2, *scores, **overrides):
    return match(team1, team2, *scores, stage="knockout", match_group=None, **overrides)


def test_form_covers_previous_five_matches(answer):
    scores = [(1, 0), (1, 1), (0, 2), (3, 0), (2, 1), (0, 1), (0, 0)]
    days = [1, 2, 2, 5, 9, 10, 20]
    years = [1990, *[2026] * 6]
    rows = [
        match(
            "Avon",
            "Bree",
            score,
            match_date=june_date(day),
            year=year,
            match_id=match_id,
        )
        for match_id, (score, day, year) in enumerate(zip(scores, days, years))
    ]
    rows += [match("Avon", "Avon"), match("Avon", "Bree", match_date=None)]
    columns = "team match_id form form_points form_goal_difference rest_days"
    assert answer("team_form", columns, match_rows=rows)[:7] == [
        ("Avon", 0, "", 0, 0, None),
        ("Avon", 1, "W", 2, 1, 1),
        ("Avon", 2, "WD", 3, 1, 0),
        ("Avon", 3, "WDL", 3, -1, 3),
        ("Avon", 4, "WDLW", 6, 2, 4),
        ("Avon", 5, "WDLWW", 9, 3, 1),
        ("Avon", 6, "DLWWL", 7, 1, 10),
    ]


def test_streak_length_ties_resolve_to_earliest(answer):
    scores = [(1, 0), (0, 1), (0, 0), (1, 0)]
    rows = [
        match("Avon", "Bree", score, match_date=june_date(day))
        for day, score in enumerate(scores, 1)
    ]
    assert answer("team_streaks", match_rows=rows) == [
        ("Avon", "losing", 1, june_date(2), june_date(2), False),
        ("Avon", "unbeaten", 2, june_date(3), june_date(4), True),
        ("Avon", "winning", 1, june_date(1), june_date(1), False),
        ("Bree", "losing", 1, june_date(1), june_date(1), False),
        ("Bree", "unbeaten", 2, june_date(2), june_date(3), False),
        ("Bree", "winning", 1, june_date(2), june_date(2), False),
    ]


def test_title_defence_skips_editions_without_decided_final(answer):
    rows = [
        knockout("Avon", "Bree", (1, 1), (1, 1), (4, 3), round="Final", year=2010),
        knockout("Avon", "Bree", (0, 0), round="Final", year=2014),
        knockout("Cole", "Dale", round="Final", year=2018),
        knockout("Bree", "Avon", (0, 0), (0, 1), round="Final", year=2018),
        knockout("Dale", "Avon", round="Zone final", year=2022),
        knockout("Avon", "Cole", round="Final", year=2022, competition_id=2),
    ]
    assert answer("team_titles", match_rows=rows) == [
        ("Avon", 3, 3, 2010, 2022, 1),
        ("Bree", 2, 0, None, None, 0),
        ("Cole", 1, 0, None, None, 0),
    ]


def test_standings_ties_are_broken_by_head_to_head(answer):
    rows = [match("Bree", "Avon"), match("Avon", "Dale"), match("Cole", "Bree")]
    assert answer(
        "standings_head_to_head", "position team points tied_teams", match_rows=rows
    ) == [
        (1, "Cole", 3, 1),
        (2, "Bree", 3, 2),
        (3, "Avon", 3, 2),
        (4, "Dale", 0, 1),
    ]


def test_daily_standings_include_teams_without_match_on_date(answer):
    rows = [
        match("Avon", "Bree"),
        match("Cole", "Bree", (2, 0), match_date=june_date(4)),
    ]
    columns = "match_date position team played points"
    assert answer("standings_by_date", columns, match_rows=rows) == [
        (june_date(1), 1, "Avon", 1, 3),
        (june_date(1), 2, "Cole", 0, 0),
        (june_date(1), 3, "Bree", 1, 0),
        (june_date(4), 1, "Cole", 1, 3),
        (june_date(4), 2, "Avon", 1, 3),
        (june_date(4), 3, "Bree", 2, 0),
    ]


def test_three_draws_outrank_one_win_only_under_two_point_rule(answer):
    rows = [match("Avon", "Cole"), *[match("Bree", "Dale", (0, 0)) for _ in range(3)]]
    columns = "team points_two points_three position_two position_three moved"
    assert answer("points_rule_comparison", columns, match_rows=rows) == [
        ("Avon", 2, 3, 3, 1, True),
        ("Bree", 3, 3, 1, 2, True),
        ("Cole", 0, 0, 4, 4, False),
        ("Dale", 3, 3, 2, 3, True),
    ]


def test_qualification_stays_open_while_rival_can_tie_on_points(answer):
    wins = [("Avon", "Dale")] * 3 + [("Bree", "Dale")] * 2 + [("Cole", "Dale")]
    rows = [match(*teams) for teams in wins] + [
        match("Cole", "Dale", None, played=False)
    ]
    rows.append(match("Elm", "Fen", match_group="Group B"))
    columns = "team points remaining max_points outlook"
    assert answer("qualification_outlook", columns, match_rows=rows) == [
        ("Avon", 9, 0, 9, "through"),
        ("Bree", 6, 0, 6, "open"),
        ("Cole", 3, 1, 6, "open"),
        ("Dale", 0, 1, 3, "out"),
    ]


def test_upset_rates_count_decided_matches_between_unequal_records(answer):
    rows = [match("Avon", "Bree", (2, 0)), match("Cole", "Dale"), match("Elm", "Fen")]
    rows += [knockout("Bree", "Avon", (0, 0), None, (5, 4)), knockout("Avon", "Dale")]
    rows += [
        knockout("Cole", "Avon"),
        knockout("Cole", "Elm"),
        knockout("Avon", "Fen", (1, 1)),
    ]
    rows += [match("Avon", "Bree", year=1990), knockout("Avon", "Bree", year=1990)]
    assert answer("upset_rates", match_rows=rows) == [
        ("three points", 0, 1, 1, 1.0),
        ("three points", 3, 2, 1, 0.5),
        ("two points", 2, 1, 0, 0.0),
    ]


def test_resolves_winner_and_loser_placeholders(answer):
    rows = [
        knockout("Avon", "Bree", (1, 1), None, (3, 4), match_id=1),
        knockout("Cole", "Dale", (0, 0), match_id=2),
        knockout("W1", "L01", None, played=False, match_id=3),
        knockout("W2", "W3", None, played=False, match_id=4),
        knockout("L9", "w1", None, played=False, match_id=5),
    ]
    assert answer("resolve_fixtures", "placeholder status team", match_rows=rows) == [
        ("L01", "resolved", "Avon"),
        ("L9", "unknown match", None),
        ("W1", "resolved", "Bree"),
        ("W2", "undecided", None),
        ("W3", "waiting", None),
    ]


def test_group_placeholders_resolve_only_when_group_is_complete(answer):
    rows = [match("Avon", "Bree", (0, 1)), match("Cole", "Dale", match_group="Group B")]
    rows.append(match("Dale", "Cole", None, played=False, match_group="Group B"))
    rows += [
        knockout(*placeholders, None, played=False)
        for placeholders in [("1A", "2A"), ("1B", "1C")]
    ]
    assert answer(
        "resolve_group_places", "placeholder status team", match_rows=rows
    ) == [
        ("1A", "resolved", "Bree"),
        ("1B", "waiting", None),
        ("1C", "unknown group", None),
        ("2A", "resolved", "Avon"),
    ]


def test_fixture_clash_requires_two_current_played_matches(answer):
    rows = [
        match("Avon", "Bree", record_id=1, match_id=1),
        match("Avon", "Cole", record_id=2, competition_id=2),
        match("Dale", "Dale", record_id=3),
        match("Bree", "Cole", record_id=4, match_id=2),
        match("Bree", "Cole", record_id=5, match_id=2, match_date=june_date(2)),
    ]
    assert answer("fixture_clashes", match_rows=rows) == [
        ("Avon", june_date(1), 2, 1, 2, True)
    ]
