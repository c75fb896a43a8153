"""Tests for fuzzy name matching and player entity resolution. All names are fictional."""

from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, goal, in_order, collect_sorted_rows, run_sql
from touchline.operators.names import find_similar_names
from touchline.operators.players import resolve_players
from touchline.queries import analytics
from touchline.queries.staging_sql import CURRENT_CTES

# Each player's canonical name, and their goals as (scorer, team, year).
PEOPLE = [
    (
        "Žofie Ñañez",
        [
            *[("Žofie Ñañez", "Avon Town", 2014)] * 8,
            ("zofie  nanez ", "Avon Town", 2018),
            ("Žofie Nanez", "Avon Town", 2018),
            ("Ž. Ñañez", "Avon Town", 2022),
            ("Z.Nanez", "avon town ", 2010),
        ],
    ),
    ("Žofie Ñañez", [("Žofie Ñañez", "Bree", 2014)]),
    (
        "Žofie Ñañez",
        [("Žofie Ñañez", "Avon Town", 1950), ("Ž. Ñañez", "Avon Town", 1954)],
    ),
    ("Ana van Bell", [("Ana van Bell", "Cole", 2014)]),
    ("Abe van Bell", [("Abe van Bell", "Cole", 2018)]),
    ("A. van Bell", [("A. van Bell", "Cole", 2014)]),
    ("Ana van Bell", [("Ana van Bell", "Colt", 2014)]),
    ("Cy", [("Cy", "Dale", year) for year in range(1970, 1999, 4)]),
    ("Eli Moor", [("Eli Moor", "Dale", 1982), ("Eli Moor", "Dale", 1994)]),
    ("Eli Moor", [("Eli Moor", "Dale", 2006), ("Eli Moor", "Dale", 2010)]),
    ("Ali Navid", [("Ali Navid", "Iran", 2014)] * 8),
    ("Ali Navid", [("Ali Navid", "Iraq", 2014)] * 2),
]
UNIDENTIFIED = [("Unknown", "Dale"), ("", "Dale"), (None, "Dale"), ("Cy", None)]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_find_similar_names_matches_brute_force(spark):
    names = sorted(
        "".join(chars)
        for length in range(4)
        for chars in product("aB𝔉 ", repeat=length)
    )
    normalised = {name: name.strip(" ").lower() for name in names}
    distances = (
        (a, b, edit_distance(normalised[a], normalised[b]))
        for a, b in combinations(names, 2)
    )
    names_df = spark.createDataFrame(
        [(1, name, 1) for name in names], "cup int, name string, uses int"
    )
    actual = collect_sorted_rows(
        find_similar_names(names_df, ["cup"]), "name_a", "name_b", "distance"
    )
    assert actual == [pair for pair in distances if pair[2] <= 1]


def test_merges_spelling_variants_and_separates_same_name_players(spark):
    goals = [
        goal(scorer, team, year=year)
        for _, player_goals in PEOPLE
        for scorer, team, year in player_goals
    ]
    goals += [goal(scorer, team) for scorer, team in UNIDENTIFIED]
    resolved_df = resolve_players(make_dataframe(spark, "goal_rows", goals))

    by_player = resolved_df.dropna(subset="player_id").groupBy(
        "player_id", "player", "career_goals"
    )
    careers_df = by_player.agg(F.min("first_year"), F.max("last_year")).drop(
        "player_id"
    )
    assert collect_sorted_rows(careers_df) == in_order(
        (
            name,
            len(player_goals),
            min(year for *_, year in player_goals),
            max(year for *_, year in player_goals),
        )
        for name, player_goals in PEOPLE
    )
    unresolved_df = resolved_df.filter(F.col("player_id").isNull())
    assert collect_sorted_rows(unresolved_df, "scorer", "team") == in_order(
        UNIDENTIFIED
    )


def test_precision_and_recall_with_injected_misspellings(spark):
    rng, goals, ground_truth = Random(0), [], {}
    names = [
        f"{first} {last}"
        for first in ("Ana", "Béa", "Cy")
        for last in ("Moor", "Núñez")
    ]
    teams = ["Iran", "Iraq", "Avon Town", "Avon Down", "Bree"]
    for match_id, (team, _) in enumerate(product(teams, range(30))):
        for index, name in enumerate(rng.choices(names, k=rng.randint(1, 4))):
            scorer = rng.choice(
                [name] * 6 + [name.upper(), f"{name[0]}. {name.split()[1]}"]
            )
            team_variant = rng.choice([team] * 12 + [team.lower(), team[0] + team[2:]])
            goals.append(
                goal(scorer, team_variant, match_id=match_id, goal_index=index)
            )
            ground_truth[scorer, team_variant] = name, team

    resolved_df = resolve_players(make_dataframe(spark, "goal_rows", goals))
    pairs = list(
        combinations(collect_sorted_rows(resolved_df, "scorer", "team", "player_id"), 2)
    )
    predicted_pairs = {(a, b) for a, b in pairs if a[2] == b[2]}
    true_pairs = {
        (a, b) for a, b in pairs if ground_truth[a[:2]] == ground_truth[b[:2]]
    }
    assert predicted_pairs <= true_pairs
    assert len(predicted_pairs) >= 0.95 * len(true_pairs)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_resolve_players_counts_each_goal_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    resolved_df = analytics.resolve_players(spark, data_dir)
    reference_sql = f"""WITH {CURRENT_CTES}
        SELECT scorer, team, count(*) FROM current_goals
        WHERE is_owngoal IS NOT TRUE GROUP BY ALL"""
    goals_by_variant_df = resolved_df.groupBy("scorer", "team").sum("goals")
    assert collect_sorted_rows(goals_by_variant_df) == collect_sorted_rows(
        run_sql(data_dir, reference_sql)
    )
    careers_df = (
        resolved_df.dropna(subset="player_id")
        .groupBy("player_id", "career_goals")
        .sum("goals")
    )
    assert all(
        career_goals == total
        for _, career_goals, total in collect_sorted_rows(careers_df)
    )
