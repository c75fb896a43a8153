"""Tests for Monte Carlo tournament simulation against exact probabilities. Names are synthetic."""

from math import exp, factorial

import numpy as np
import pytest

from tests.support import make_dataframe, match, collect_sorted_rows
from touchline.models.chances import (
    TRIALS,
    _decode_picks,
    _encode_slot,
    _select_top_two,
    simulate_tournament_probabilities,
)

# These ratings make Avon's expected score against any other team 10 / 11.
RATINGS = [("Avon", 1900.0), ("Bree", 1500.0)]
FAVOURITE_WIN_PROBABILITY = 10 / 11


def make_unplayed_match(team1, team2, **overrides):
    return match(team1, team2, None, played=False, **overrides)


def knockout(match_id, team1, team2, score=None, **overrides):
    knockout_fields = {
        "stage": "knockout",
        "match_group": None,
        "played": score is not None,
    }
    return match(team1, team2, score, match_id=match_id, **knockout_fields, **overrides)


def chances(spark, rows):
    ratings_df = spark.createDataFrame(RATINGS, "team string, rating double")
    probabilities_df = simulate_tournament_probabilities(
        make_dataframe(spark, "match_rows", rows), ratings_df
    )
    return {row[1]: row[2:] for row in collect_sorted_rows(probabilities_df)}


def approx_fractions(*values):
    return tuple(
        value if value % 1 == 0 else pytest.approx(value, abs=0.02) for value in values
    )


def test_group_goals_are_poisson_and_standings_seed_the_bracket(spark):
    def poisson_pmf(goals, goal_share):
        return exp(-2.6 * goal_share) * (2.6 * goal_share) ** goals / factorial(goals)

    # A draw ties the teams on every statistic, so the name tiebreaker ranks Avon first.
    p_avon_first = sum(
        poisson_pmf(goals_for, FAVOURITE_WIN_PROBABILITY)
        * poisson_pmf(goals_against, 1 - FAVOURITE_WIN_PROBABILITY)
        for goals_for in range(30)
        for goals_against in range(goals_for + 1)
    )
    rows = [
        make_unplayed_match("Bree", "Avon", match_id=1),
        knockout(9, "1A", "2B", round="Final"),
    ]
    rows += [
        match("Cole", "Dale", match_group="Group B", match_id=2),
        match("Elm", "Cole", (0, 2), match_group="Group B", match_id=3),
        match("Fen", "Gale", competition_id=2),
    ]
    assert chances(spark, rows) == {
        "Avon": approx_fractions(
            1900, 1, p_avon_first, p_avon_first * FAVOURITE_WIN_PROBABILITY
        ),
        "Bree": approx_fractions(1500, 1, 1 - p_avon_first, (1 - p_avon_first) / 2),
        "Cole": (1500, 1, 0, 0),
        "Dale": approx_fractions(
            1500,
            1,
            1,
            p_avon_first * (1 - FAVOURITE_WIN_PROBABILITY) + (1 - p_avon_first) / 2,
        ),
        "Elm": (1500, 0, 0, 0),
    }


def test_dependent_slots_are_consistent_and_unresolvable_slots_have_no_team(spark):
    rows = [
        knockout(1, "Avon", "1860 Town"),
        knockout(2, "W1", "L01", round="Final"),
        knockout(1, "Cole", "Dale", (1, 1), competition_id=2),
        knockout(2, "Elm", "W2", (1, 0), competition_id=2),
        knockout(3, "Fen", None, round="Final", competition_id=2),
        knockout(4, "W1", "W2", round="Final", competition_id=2),
    ]
    assert chances(spark, rows) == {
        "Avon": approx_fractions(1900, 0, 1, FAVOURITE_WIN_PROBABILITY),
        "1860 Town": approx_fractions(1500, 0, 1, 1 - FAVOURITE_WIN_PROBABILITY),
        "Elm": approx_fractions(1500, 0, 1, 0.5),
        **dict.fromkeys(["Cole", "Dale", "Fen"], (1500, 0, 0, 0)),
    }


def test_completed_groups_are_ranked_without_simulation(spark, monkeypatch):
    def fail_if_called(fixtures):
        raise AssertionError("a finished group was played out")

    monkeypatch.setattr("touchline.models.chances._play_group", fail_if_called)
    rows = [
        # Every team has one point. Null goal counts and null team names both sort last.
        match("Avon", "Bree", None),
        match(None, "Cole", (1, 1)),
        match("Dale", "Elm", (0, 0)),
        # This group has only one team, so there is no runner-up.
        match("Fen", "Fen", match_group="Group B"),
        knockout(0, "1A", "2B", round="Final"),
    ]
    assert chances(spark, rows) == {
        "Avon": (1900, 0, 0, 0),
        "Cole": approx_fractions(1500, 1, 1, 0.5),
        "Fen": (1500, 1, 0, 0),
        **dict.fromkeys(["Bree", "Dale", "Elm"], (1500, 0, 0, 0)),
    }


def test_played_knockout_matches_propagate_slots_without_simulation(spark, monkeypatch):
    def fail_if_called(match):
        raise AssertionError("a played match was played out")

    monkeypatch.setattr("touchline.models.chances._play_match", fail_if_called)
    rows = [
        make_unplayed_match("Cole", "Dale", match_id=1),
        knockout(2, "1A", "2A", (0, 1)),
        knockout(3, "W2", "L2", (1, 1), round="Final"),
        make_unplayed_match("Elm", "Fen", match_id=1, competition_id=2),
        knockout(2, "Avon", "Bree", (0, 1), competition_id=2),
        knockout(3, "L2", "Elm", (2, 0), round="Final", competition_id=2),
    ]
    assert chances(spark, rows) == {
        "Avon": (1900, 0, 1, 1),
        "Bree": (1500, 0, 0, 0),
        "Fen": (1500, 1, 0, 0),
        **dict.fromkeys(["Cole", "Dale", "Elm"], (1500, 1, 1, 0)),
    }


def test_probabilities_are_independent_of_row_order(spark):
    pairs = [("Avon", "Bree"), ("Bree", "Cole"), ("Cole", "Avon")]
    rows = [make_unplayed_match(*pair, match_id=n) for n, pair in enumerate(pairs)]
    assert chances(spark, rows) == chances(spark, rows[::-1])


@pytest.mark.parametrize("n_teams", [1, 2, 4, 30])
def test_select_top_two_matches_full_sort(n_teams):
    team_stats = np.random.default_rng(0).choice([-1, 0, 1, np.nan], (3, n_teams, 500))
    assert np.array_equal(
        _select_top_two(*team_stats), np.lexsort(-team_stats[::-1], axis=0)[:2]
    )


@pytest.mark.parametrize(
    ("n_teams", "bits"), [(1, 0), (2, 1), (4, 2), (5, 3), (300, 9)]
)
def test_slot_encoding_is_bit_packed_and_lossless(n_teams, bits):
    teams = [f"team{n}" for n in range(2 * n_teams)]
    team_indices = 2 * (np.arange(TRIALS) % n_teams)
    slot = _encode_slot(teams, np.zeros(len(teams)), team_indices)
    assert len(slot["picks"]) == bits * TRIALS // 8
    assert (
        np.array(slot["teams"])[_decode_picks(slot)] == np.array(teams)[team_indices]
    ).all()
