"""Tests for goal and scoring queries against hand-calculated results. All names are fictional."""

import pytest

from tests.support import goal, match


def make_goals(match_id: int, *events: tuple[int, str | None]) -> list[dict]:
    """Build goal rows for one match from (side, minute) pairs."""
    return [
        goal("Ana", match_id=match_id, side=side, minute_raw=minute, goal_index=index)
        for index, (side, minute) in enumerate(events, 1)
    ]


def test_career_scorers_deduplicates_goals_and_ranks_ties_equally(answer):
    rows = make_goals(1, (1, "1"), (1, "2"), (1, "3")) + make_goals(1, (1, "1"))
    rows += [goal("Ana", year=2022, is_penalty=True), goal("Ana", is_owngoal=True)]
    rows += [
        goal("Ana", "Bree"),
        goal("Unknown"),
        goal(None),
        goal("Bo", match_id=None),
    ]
    assert answer("career_scorers", goal_rows=rows) == [
        ("Ana", "Avon", 4, 1, 2, 2022, 2026, 1, 1),
        ("Ana", "Bree", 1, 0, 1, 2026, 2026, 0, 2),
        ("Unknown", "Avon", 1, 0, 1, 2026, 2026, 0, 2),
    ]


def test_goal_timing_buckets_stoppage_time_by_base_minute(answer):
    rows = [
        goal("Ana", minute_raw=minute)
        for minute in ("15", "45+3", "0", "121", " 5", "+2")
    ]
    rows += [goal("Ana", minute_raw="46", is_penalty=True, is_owngoal=True)] * 2
    assert answer("goal_timing", goal_rows=rows) == [
        (2026, "1-15", 1, 0, 0, 0, 0.125),
        (2026, "31-45", 1, 1, 0, 0, 0.125),
        (2026, "46-60", 2, 0, 2, 2, 0.25),
        (2026, "unknown", 4, 1, 0, 0, 0.5),
    ]


def test_score_progression_orders_goals_by_minute_and_offset(answer):
    rows = make_goals(1, (1, None), (1, "46"), (2, "45+10"), (2, "45+2"), (3, "1"))
    assert answer(
        "score_progression", "goal_no minute score1 score2 effect", goal_rows=rows
    ) == [
        (1, 45, 0, 1, "leads"),
        (2, 45, 0, 2, "extends"),
        (3, 46, 1, 2, "trails"),
        (4, None, 2, 2, "levels"),
    ]


def test_comeback_wins_requires_all_goals_with_valid_minutes(answer):
    matches = [
        match("Avon", "Bree", (2, 2), (2, 3), match_id=1),
        match("Cole", "Dale", (1, 1), None, (4, 2), match_id=2),
        match("Elm", "Fen", (3, 1), match_id=3),
        match("Elm", "Fen", (2, 1), match_id=4),
    ]
    goals = make_goals(1, (1, "1"), (1, "2"), (2, "3"), (2, "4"), (2, "99"))
    goals += make_goals(2, (2, "1"), (1, "2")) + make_goals(
        3, (2, "1"), (1, "2"), (1, "3")
    )
    goals += make_goals(4, (2, "1"), (1, "2"), (1, "x"))
    columns = "winner loser deficit score by_shootout"
    assert answer("comeback_wins", columns, match_rows=matches, goal_rows=goals) == [
        ("Bree", "Avon", 2, "3-2", False),
        ("Cole", "Dale", 1, "1-1", True),
    ]


def test_goal_coverage_reconciles_goal_counts_with_score_per_side(answer):
    matches = [
        match("Avon", "Bree", (0, 0), year=1930),
        match("Avon", "Bree", year=1934),
    ]
    matches += [
        match("Avon", "Bree", (0, 0), (1, 0), match_id=1),
        match("Elm", "Fen", match_id=2),
    ]
    goals = (
        make_goals(1, (1, "95")) * 2
        + make_goals(2, (2, "5"))
        + make_goals(-1, (1, "5"))
    )
    assert answer("goal_coverage", match_rows=matches, goal_rows=goals) == [
        (1, 1930, 1, 0, 0, 1, 0, "complete"),
        (1, 1934, 1, 1, 0, 0, 0, "none"),
        (1, 2026, 2, 2, 2, 1, 1, "partial"),
    ]


def test_era_subtotals_weight_matches_equally(answer):
    rows = [
        match("Avon", "Bree", (3, 1), year=1938),
        match("Avon", "Bree", None, year=1930),
    ]
    rows += [
        match("Avon", "Bree", (1, 1), None, (3, 2), stage=None),
        match("Avon", "Bree", (0, 0)),
    ]
    assert answer("era_scoring", match_rows=rows) == [
        (1930, "group", 2, 4, 4.0, 0.5, 0.0),
        (1930, None, 2, 4, 4.0, 0.5, 0.0),
        (2020, "group", 1, 0, 0.0, 1.0, 0.0),
        (2020, "other", 1, 2, 2.0, 0.0, 1.0),
        (2020, None, 2, 2, 1.0, 0.5, 0.5),
        (None, "group", 3, 4, 2.0, 2 / 3, 0.0),
        (None, "other", 1, 2, 2.0, 0.0, 1.0),
        (None, None, 4, 6, 2.0, 0.5, 0.25),
    ]


def test_edition_on_iqr_fence_is_not_an_outlier(answer):
    totals = [0, 4, 5, 5, 5, 6, 9, 10]
    rows = [
        match("Avon", "Bree", (n, 0), competition_id=i) for i, n in enumerate(totals)
    ]
    columns = "goals_per_match lower_quartile year_median upper_quartile outlier"
    assert answer("scoring_outliers", columns, match_rows=rows) == [
        (total, 4, 5, 6, label)
        for total, label in zip(totals, ["low", *["no"] * 6, "high"])
    ]


def test_trend_line_is_weighted_by_match_count_and_requires_three_years(answer):
    observations = [(2000, 0), (2000, 0), (2004, 4), (2008, 2), (2008, 2)]
    rows = [
        match("Avon", "Bree", (goals, 0), year=year) for year, goals in observations
    ]
    rows += [
        match("Avon", "Bree", year=year, competition_id=2) for year in (2000, 2004)
    ]
    [trend_line] = answer("scoring_trend_lines", match_rows=rows)
    assert trend_line == pytest.approx((1, 3, 5, 2000, 2008, 0.6, 2.6, 3.6))


def test_trends_are_scaled_to_each_competitions_peak(answer):
    scores = {1930: (1, 1), 1934: None, 1938: (4, 0)}
    rows = [match("Avon", "Bree", score, year=year) for year, score in scores.items()]
    rows.append(match("Avon", "Bree", (0, 0), competition_id=2))
    assert answer("trends_by_year", match_rows=rows) == [
        (1, 1930, 1, 1, 2, 2.0, 1.0, 0.5),
        (1, 1934, 2, 1, None, None, 1.0, None),
        (1, 1938, 3, 1, 4, 4.0, 0.0, 1.0),
        (2, 2026, 1, 1, 0, 0.0, 1.0, None),
    ]
