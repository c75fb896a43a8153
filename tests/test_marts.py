"""Tests for the five marts and the reports: three fictional editions, hand-calculated results."""

from datetime import date

import pytest

from tests.support import (
    document,
    make_dataframe,
    goal,
    in_order,
    match,
    payload,
    collect_sorted_rows,
)
from touchline.functions.rules import PointsRule
from touchline.operators import marts, serving, staging
from touchline.plans.build import derive_models, run_checks
from touchline.schemas import MART_SCHEMAS


def played(team1, team2, group=None, goals1=(), goals2=(), **keys):
    score = {period: keys.pop(period) for period in ("ft", "et", "p") if period in keys}
    team_fields = {"team1": team1, "team2": team2, "goals1": goals1, "goals2": goals2}
    return {**team_fields, "group": group, "score": score, **keys}


def by(scorer, minute, **flags):
    return {"name": scorer, "minute": minute, **flags}


EDITIONS = {
    1934: document(
        played("Avon", "Cole", ft=[1, 1], et=[1, 1]),
        played("Avon", "Cole", ft=[0, 1], date="n/a"),
    ),
    1990: document(
        played(
            "Avon",
            "Bree",
            "Group A",
            [by("Ana", 10), by("Ana", 55, penalty=True)],
            ft=[2, 0],
        ),
        played("Bree", "Cole", "Group A", ft=[1, 1], et=[2, 1]),
        played("Avon", "Cole", "Group A", [by("Cy", 30, owngoal=True)], ft=[1, 0]),
        played("Dale", "Bree", "Group X", ft=[0, 0]),
        played(
            *("Avon", "Bree", None, [by("Abe", 12)], [by("Bo", 80)]),
            **{
                "ft": [1, 1],
                "et": [1, 1],
                "p": [3, 4],
                "round": "Final",
                "date": "1990-06-05",
            },
        ),
        name="Cup 1990",
    ),
    2026: document(
        played(
            "Avon",
            "Bree",
            "Group A",
            [by("Abe", "7"), *[by("Ana", "45+3")] * 2],
            ft=[3, 0],
        ),
        played("Cole", "Dale", "Group A", [by("Cy", "60")], ft=[1, 0]),
        played(
            *("Avon", "Cole", None, [], [by("Cy", "105")]),
            **{
                "ft": [0, 0],
                "et": [0, 1],
                "num": 73,
                "round": "Semi",
                "date": "2026-07-14",
            },
        ),
        {"num": 104, "round": "Final", "team1": "W73", "team2": "W74"},
        name="Cup 2026",
    ),
}

EXPECTED = {
    "stg_tournaments": [
        (1934, "World Cup 1934"),
        (1990, "Cup 1990"),
        (2026, "Cup 2026"),
    ],
    "standings": [
        (1990, "Group A", "Avon", 2, 2, 0, 0, 3, 0, 3, 4, 1),
        (1990, "Group A", "Cole", 2, 0, 1, 1, 1, 2, -1, 1, 2),
        (1990, "Group A", "Bree", 2, 0, 1, 1, 1, 3, -2, 1, 3),
        (1990, "Group X", "Bree", 1, 0, 1, 0, 0, 0, 0, 1, 1),
        (1990, "Group X", "Dale", 1, 0, 1, 0, 0, 0, 0, 1, 2),
        (2026, "Group A", "Avon", 1, 1, 0, 0, 3, 0, 3, 3, 1),
        (2026, "Group A", "Cole", 1, 1, 0, 0, 1, 0, 1, 3, 2),
        (2026, "Group A", "Dale", 1, 0, 0, 1, 0, 1, -1, 0, 3),
        (2026, "Group A", "Bree", 1, 0, 0, 1, 0, 3, -3, 0, 4),
    ],
    "top_scorers": [
        (1990, "Ana", "Avon", 2, 1),
        (1990, "Abe", "Avon", 1, 2),
        (1990, "Bo", "Bree", 1, 3),
        (2026, "Ana", "Avon", 2, 1),
        (2026, "Cy", "Cole", 2, 2),
        (2026, "Abe", "Avon", 1, 3),
    ],
    "scoring_trends": [
        (1934, 2, 3, 1.5, 1, 0.5, 1, 0),
        (1990, 5, 8, 1.6, 1, 0.2, 1, 1),
        (2026, 3, 5, 1.67, 0, 0.0, 1, 0),
    ],
    # The 1990 final appears twice because Bree has a standings row in each of two groups.
    "knockout_upsets": [
        (
            1990,
            "Final",
            date(1990, 6, 5),
            "Bree",
            "Avon",
            "1-1",
            "penalties",
            1,
            4,
            -2,
            3,
            3,
        ),
        (
            1990,
            "Final",
            date(1990, 6, 5),
            "Bree",
            "Avon",
            "1-1",
            "penalties",
            1,
            4,
            0,
            3,
            3,
        ),
        (
            2026,
            "Semi",
            date(2026, 7, 14),
            "Cole",
            "Avon",
            "1-0",
            "extra time",
            3,
            3,
            1,
            3,
            0,
        ),
    ],
    "team_records": [
        ("Avon", 3, 1934, 2026, 7, 3, 1, 3, 8, 4, 0.429),
        ("Cole", 3, 1934, 2026, 6, 3, 1, 2, 5, 4, 0.5),
        ("Bree", 2, 1990, 2026, 5, 2, 1, 2, 3, 7, 0.4),
        ("Dale", 2, 1990, 2026, 2, 0, 1, 1, 0, 1, 0.0),
    ],
}


@pytest.fixture(scope="module")
def built(spark):
    raw_rows = [payload(text, year=year) for year, text in EDITIONS.items()]
    return run_checks(derive_models(make_dataframe(spark, "raw_payloads", raw_rows)))


@pytest.mark.parametrize("name", EXPECTED)
def test_model_has_expected_rows(built, name):
    assert collect_sorted_rows(built.models[name].drop("competition_id")) == in_order(
        EXPECTED[name]
    )


@pytest.mark.parametrize("name", MART_SCHEMAS)
def test_mart_matches_declared_schema(built, warehouse, name):
    assert built.models[name].dtypes == warehouse.mart(name).dtypes


def test_valid_editions_pass_all_quality_checks(built):
    assert collect_sorted_rows(built.verdicts) == [(1, True, 0, "")]


def test_reports_apply_parameters(built):
    models = built.models
    assert collect_sorted_rows(
        serving.scorers_for_year(models["top_scorers"], 1990, 2), "rank", "player"
    ) == [
        (1, "Ana"),
        (2, "Abe"),
    ]
    assert collect_sorted_rows(
        serving.top_teams(models["team_records"], 1), "team", "win_percent"
    ) == [("Avon", "43%")]
    upsets_df = serving.top_upsets(models["knockout_upsets"], 3)
    assert collect_sorted_rows(upsets_df, "rank", "score_label", "gap_label")[1:] == [
        (2, "1-1 (p)", "+3"),
        (3, "1-0 (aet)", "+0"),
    ]
    assert collect_sorted_rows(
        serving.year_summary(models["scoring_trends"], 1934)
    ) == [(1, 2, 3, "1.50", "50%", 1)]
    cutline_df = serving.qualification_tables(
        models["standings"], year=1990, cut=1
    ).filter("cutline")
    assert collect_sorted_rows(cutline_df, "team", "goal_difference_label") == [
        ("Avon", "+3"),
        ("Bree", "0"),
    ]


def test_standings_are_empty_for_year_without_groups(built):
    assert serving.standings_for_year(built.models["standings"], 1934).isEmpty()


def test_negative_limit_raises_value_error(built):
    with pytest.raises(ValueError, match="negative"):
        serving.top_teams(built.models["team_records"], -1)


def test_win_is_worth_three_points_from_1994(spark):
    matches_df = make_dataframe(
        spark, "match_rows", [match("Avon", "Bree", year=year) for year in (1993, 1994)]
    )
    winners_df = marts.standings(matches_df).filter("position = 1")
    assert collect_sorted_rows(winners_df, "year", "points") == [(1993, 2), (1994, 3)]
    winners_df = marts.standings(
        matches_df, PointsRule(win_since=4, change_year=1981)
    ).filter("position = 1")
    assert collect_sorted_rows(winners_df, "year", "points") == [(1993, 4), (1994, 4)]


def test_goals_per_match_is_scaled_before_rounding(spark):
    rows = [match("Avon", "Bree", (int(i < 23), 0)) for i in range(40)]
    trends_df = marts.scoring_trends(make_dataframe(spark, "match_rows", rows))
    assert collect_sorted_rows(trends_df, "goals_per_match") == [(0.57,)]


def test_top_scorers_breaks_same_name_ties_by_team(spark):
    goals_df = make_dataframe(
        spark, "goal_rows", [goal("Cy", team) for team in (None, "Cole", "Bree")]
    )
    ranking = collect_sorted_rows(marts.top_scorers(goals_df), "scorer_rank", "team")
    assert ranking == [(1, "Bree"), (2, "Cole"), (3, None)]


def test_empty_score_counts_as_draw_with_null_goals(spark):
    raw_df = make_dataframe(
        spark, "raw_payloads", [payload(document(played("Avon", "Bree", "Group A")))]
    )
    standings_df = marts.standings(staging.stage_matches(raw_df))
    assert (
        collect_sorted_rows(standings_df, "drawn", "points", "goals_for")
        == [(1, 1, None)] * 2
    )
