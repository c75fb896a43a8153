"""Team ratings across all competitions, keyed by exact name, as a proxy for a world ranking.

The rating functions expect settled matches. Match and team data stay distributed throughout;
only a few aggregates per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.operators.combine import union_all, with_group_totals
from touchline.operators.graphs import (
    connected_components,
    page_rank,
    solve_linear_system,
)
from touchline.operators.results import (
    explode_full_time_sides,
    explode_sides,
    with_outcome,
)
from touchline.schemas import SIDES
from touchline.sources.scratch import materialize, release_materialized, scratch_scope

INITIAL_ELO = 1500.0
# A lead of this many points makes a team's expected score ten times its opponent's.
ELO_SCALE = 400
# The K-factor for a year with n matches is ELO_GAIN / (n + ELO_INERTIA).
ELO_GAIN = 400
ELO_INERTIA = 10
# Pseudo-count of draws against an average team, used to shrink margin ratings towards zero.
PRIOR_MATCHES = 5
DAMPING = 0.85
# Yearly updates are compacted into a snapshot of all current ratings at this interval.
_YEARS_PER_STATE = 4


def team_components(matches: DataFrame) -> DataFrame:
    """Find connected components over played matches; ratings are comparable only within one."""
    edges = matches.filter("played").select(
        F.col("team1").alias("a"), F.col("team2").alias("b")
    )
    teams = materialize(connected_components(edges).withColumnRenamed("node", "team"))
    aggregates = {"component": F.min("team"), "component_size": F.count("*")}
    return with_group_totals(teams, ["label"], **aggregates).drop("label")


def margin_ratings(matches: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Compute each team's opponent-adjusted rating in goals per match.

    A rating is the team's margins plus its opponents' ratings, summed over its matches and
    divided by ``matches + PRIOR_MATCHES``. This is solved to within ``tolerance`` for every team.
    """
    head_to_head = materialize(
        explode_full_time_sides(matches)
        .filter(F.col("team") < F.col("opponent"))
        .groupBy(F.col("team").alias("team1"), F.col("opponent").alias("team2"))
        .agg(F.count("*").alias("weight"), F.sum("margin").alias("lead"))
    )
    sides = explode_sides(head_to_head, margin=("lead", -F.col("lead")))
    equations = sides.groupBy(F.col("team").alias("node")).agg(
        (F.sum("weight") + PRIOR_MATCHES).alias("diagonal"),
        F.sum("margin").alias("constant"),
    )
    edges = head_to_head.drop("lead").toDF("source", "target", "weight")
    return solve_linear_system(equations, edges, tolerance).select(
        F.col("node").alias("team"),
        (F.col("diagonal") - PRIOR_MATCHES).alias("matches"),
        F.col("value").alias("rating"),
    )


def win_rank(matches: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, with relative error within ``tolerance``."""
    # The loser is the edge source. A draw adds no defeat, but keeps both teams in the ranking.
    endpoints = F.coalesce("loser", "team1").alias("team1"), F.coalesce(
        "winner", "team2"
    ).alias("team2")
    head_to_head = materialize(
        with_outcome(matches)
        .groupBy(*endpoints)
        .agg(F.count("winner").alias("defeats"))
    )
    sides = explode_sides(
        head_to_head, wins=(F.lit(0), "defeats"), losses=("defeats", F.lit(0))
    )
    teams = materialize(
        sides.groupBy("team").agg(
            F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
        )
    )
    edges = (
        head_to_head.filter(F.col("defeats") > 0)
        .toDF("team", "opponent", "defeats")
        .join(teams, "team")
        .select("team", "opponent", F.col("defeats") / F.col("losses"))
        .toDF("source", "target", "weight")
    )
    scores = page_rank(
        teams.select(F.col("team").alias("node")), edges, DAMPING, tolerance
    )
    return teams.join(scores.withColumnRenamed("node", "team"), "team")


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after each year in which it played.

    Each year is one rating period whose matches all use the start-of-year ratings. Years are
    processed sequentially, and the matches within a year in parallel.
    """
    actual = rules.choose_by_result(
        F.col("score1_ft"), F.col("score2_ft"), win=1.0, draw=0.5, loss=0.0
    )
    pairings = matches.groupBy("year", "team1", "team2").agg(
        F.count("*").alias("matches"), F.sum(actual).alias("actual")
    )
    with scratch_scope() as retain:
        # Sort by year to enable data skipping in the per-year scans.
        return retain(
            union_all(
                _compute_yearly_ratings(
                    materialize(pairings.sortWithinPartitions("year"))
                )
            )
        )


def _compute_yearly_ratings(pairings: DataFrame) -> list[DataFrame]:
    """Return per-year rating DataFrames, each with only the teams that played that year."""
    snapshot = pairings.limit(0).select(
        F.col("team1").alias("team"),
        "year",
        "matches",
        *[F.lit(INITIAL_ELO).alias(name) for name in ("rating_before", "rating_after")],
    )
    (years,) = pairings.agg(F.sort_array(F.collect_set("year"))).first()
    history, updates = [snapshot], []
    for year in years:
        current = union_all([snapshot, *updates]).groupBy("team")
        current = current.agg(F.max("year"), F.max_by("rating_after", "year"))
        current = current.toDF("team", "year", "rating_after")
        if len(updates) == _YEARS_PER_STATE:
            current = materialize(current)
            release_materialized(snapshot)
            snapshot, updates = current, []
        updates.append(
            materialize(
                _update_ratings_for_year(
                    current, pairings.filter(F.col("year") == year)
                )
            )
        )
        history.append(updates[-1])
    return history


def _update_ratings_for_year(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Apply one year's results and return the updated ratings of the teams that played."""
    ratings = ratings.select("team", F.col("rating_after").alias("rating"))
    for side in SIDES:
        side_ratings = ratings.toDF(f"team{side}", f"rating{side}")
        pairings = pairings.join(side_ratings, f"team{side}", "left")
    rating1, rating2 = (
        F.coalesce(f"rating{side}", F.lit(INITIAL_ELO)) for side in SIDES
    )
    residual = F.col("actual") - F.col("matches") / (
        1 + F.pow(10.0, (rating2 - rating1) / ELO_SCALE)
    )
    sides = explode_sides(
        pairings, rating=(rating1, rating2), surprise=(residual, -residual)
    )
    rating_delta = ELO_GAIN / (F.sum("matches") + ELO_INERTIA) * F.sum("surprise")
    return sides.groupBy("team", "year").agg(
        F.sum("matches").alias("matches"),
        F.max("rating").alias("rating_before"),
        (F.max("rating") + rating_delta).alias("rating_after"),
    )
