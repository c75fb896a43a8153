"""Tests comparing ratings and graph algorithms with dense, single-node reference solutions."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest

from tests.support import (
    make_dataframe,
    in_order,
    match,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from touchline.models import ratings
from touchline.operators import graphs, knockouts
from touchline.queries import estimates
from touchline.queries.staging_sql import VALID_RESULT_CTES
from touchline.sources.scratch import materialize


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed match graph: a hub, a long chain, a cycle, a hot pair and a drawn pair."""
    rows = [match("hub", f"spoke{n}", (n % 3, 1), year=2000 + n % 3) for n in range(60)]
    rows += [
        match(f"link{n}", f"link{n + 1}", (3, 0)) for n in range(12) for _ in range(10)
    ]
    rows += [
        match(winner, loser) for winner, loser in ("ab", "bc", "ca", ("a", "link0"))
    ]
    rows += [match("Avon", "Bree", (5, 0)) for _ in range(300)] + [
        match("Cole", "Dale", (0, 0))
    ]
    return write_tables(tmp_path_factory.mktemp("lopsided"), match_rows=rows)


@pytest.fixture(params=["sample", "awkward", "lopsided"])
def data_dir(request):
    if request.param == "lopsided":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def leagues(spark):
    """Return matches for 30 synthetic single round-robin leagues of 10 teams each."""
    rows = [
        match(f"team{a} of {league}", f"team{b} of {league}", ((a * b + league) % 4, 1))
        for league in range(30)
        for a, b in combinations(range(10), 2)
    ]
    return make_dataframe(spark, "match_rows", rows)


@pytest.fixture
def names_written(monkeypatch):
    """Return a function that runs a rating model and counts the string cells it materializes."""

    def run(rating_fn, matches_df, tolerance) -> int:
        cell_counts = []

        def materialize_spy(df):
            materialized_df = materialize(df)
            if num_string_cols := sum(
                dtype == "string" for _, dtype in materialized_df.dtypes
            ):
                cell_counts.append(num_string_cols * materialized_df.count())
            return materialized_df

        for module in (graphs, ratings):
            monkeypatch.setattr(module, "materialize", materialize_spy)
        rating_fn(matches_df, tolerance)
        return sum(cell_counts)

    return run


def query_settled_model(data_dir: str, model: str) -> list[dict]:
    return run_sql(
        data_dir, f"WITH {VALID_RESULT_CTES} SELECT * FROM {model} ORDER BY year"
    ).to_pylist()


def test_elo_matches_reference(spark, data_dir):
    elo_by_team = defaultdict(lambda: 1500.0)
    expected = {}
    for year, sides in groupby(
        query_settled_model(data_dir, "sides"), key=lambda side: side["year"]
    ):
        residuals_by_team = defaultdict(list)
        for side in sides:
            expected_score = 1 / (
                1
                + 10
                ** ((elo_by_team[side["opponent"]] - elo_by_team[side["team"]]) / 400)
            )
            residuals_by_team[side["team"]].append(
                (np.sign(side["margin"]) + 1) / 2 - expected_score
            )
        for team, residuals in residuals_by_team.items():
            previous_elo = elo_by_team[team]
            elo_by_team[team] += 400 / (len(residuals) + 10) * sum(residuals)
            expected[team, year] = pytest.approx(
                [len(residuals), previous_elo, elo_by_team[team]], abs=1e-8
            )

    actual = collect_sorted_rows(estimates.team_elo(spark, data_dir))
    assert len(actual) == len(expected)
    assert {(team, year): metrics for team, year, *metrics in actual} == expected


def test_margin_ratings_satisfy_linear_system(spark, data_dir):
    actual = collect_sorted_rows(estimates.team_margin_ratings(spark, data_dir))
    rating_by_team = {team: rating for team, _, rating in actual}
    match_counts = Counter()
    adjusted_margin_sums = Counter()
    for side in query_settled_model(data_dir, "sides"):
        match_counts[side["team"]] += 1
        adjusted_margin_sums[side["team"]] += (
            side["margin"] + rating_by_team[side["opponent"]]
        )
    assert actual == [
        (
            team,
            count,
            pytest.approx(adjusted_margin_sums[team] / (count + 5), abs=0.005, rel=0),
        )
        for team, count in sorted(match_counts.items())
    ]


def test_margin_ratings_materialize_names_once_regardless_of_iterations(
    leagues, names_written
):
    loose_count, tight_count = (
        names_written(ratings.margin_ratings, leagues, tol) for tol in (10, 1e-6)
    )
    assert loose_count == tight_count <= 2 * leagues.count() + 2 * 300


def test_win_rank_is_within_one_percent_of_exact_pagerank(spark, data_dir):
    outcomes = query_settled_model(data_dir, "outcomes")
    teams = sorted(
        {outcome[side] for outcome in outcomes for side in ("team1", "team2")}
    )
    team_index = {team: i for i, team in enumerate(teams)}
    num_teams = len(teams)
    wins = np.zeros((num_teams, num_teams))
    for outcome in outcomes:
        if outcome["lead"]:
            wins[team_index[outcome["winner"]], team_index[outcome["loser"]]] += 1
    losses = wins.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), 1 / num_teams
    )
    exact_scores = np.linalg.solve(
        np.eye(num_teams) - 0.85 * transition_matrix, np.full(num_teams, 0.15)
    )

    expected_scores = [pytest.approx(score, rel=0.01) for score in exact_scores]
    expected = list(zip(teams, wins.sum(axis=1), losses, expected_scores))
    assert collect_sorted_rows(estimates.team_win_rank(spark, data_dir)) == expected


def test_win_rank_does_not_materialize_names_per_iteration(leagues, names_written):
    loose_count, tight_count = (
        names_written(ratings.win_rank, leagues, tol) for tol in (0.9, 0.009)
    )
    num_edges = leagues.count() + leagues.filter("score1_ft != score2_ft").count()
    assert loose_count == tight_count <= 2 * num_edges + 3 * 300


def test_connected_components_match_reference(spark, data_dir):
    edges = collect_sorted_rows(
        run_sql(data_dir, "SELECT team1, team2 FROM match_rows WHERE played")
    )
    component_by_team = {}
    for edge in edges:
        merged = set().union(
            *(component_by_team.get(team, {team}) for team in edge if team is not None)
        )
        component_by_team |= dict.fromkeys(merged, merged)
    expected = in_order(
        (team, min(members), len(members))
        for team, members in component_by_team.items()
    )
    assert collect_sorted_rows(estimates.team_components(spark, data_dir)) == expected


def test_long_chain_forms_single_component(spark):
    rows = [match(f"team{n:04d}", f"team{n + 1:04d}") for n in range(999)]
    rows += [match("alone", None), match("self", "self"), match(None, None)]
    components_df = ratings.team_components(make_dataframe(spark, "match_rows", rows))
    sizes = Counter(collect_sorted_rows(components_df, "component", "component_size"))
    assert sizes == {("team0000", 1000): 1000, ("alone", 1): 1, ("self", 1): 1}


def test_long_elimination_chain_is_fully_traversed(spark):
    length = 300
    rows = [
        match(f"t{n + 1}", f"t{n}", match_id=n, stage="knockout") for n in range(length)
    ]
    Random(0).shuffle(rows)
    chains_df = knockouts.elimination_chains(make_dataframe(spark, "match_rows", rows))
    expected = [(n, length - 1 - n, length - 1, f"t{length}") for n in range(length)]
    assert (
        collect_sorted_rows(
            chains_df, "match_id", "links", "last_match_id", "last_winner"
        )
        == expected
    )
