"""Team histories across competitions: form, streaks, head-to-head records and titles.

Every function expects settled matches, as returned by ``operators.feeds.get_settled_matches``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.operators.ordered import (
    Order,
    with_running_aggregates,
    first_per_group,
    magnitude_bucket,
    running_count,
    with_bounded_window_columns,
)
from touchline.operators.results import (
    explode_full_time_sides,
    get_knockout_wins,
    with_outcome,
)
from touchline.schemas import COMPETITION_KEY, EDITION_KEY, MATCH_KEY

FORM_MATCHES = 5
_MATCH_ORDER = ["match_date", "record_id"]


def team_form(matches: DataFrame, window_size: int = FORM_MATCHES) -> DataFrame:
    """Return each team's rolling results, points and goal difference over ``window_size`` prior matches."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-window_size, -1)
        previous_results = [
            F.lag("letter", offset).over(window) for offset in range(window_size, 0, -1)
        ]
        return {
            "form": F.concat_ws("", *previous_results),
            "form_points": F.coalesce(F.sum("points").over(trailing_window), F.lit(0)),
            "form_goal_difference": F.coalesce(
                F.sum("margin").over(trailing_window), F.lit(0)
            ),
            "rest_days": F.datediff("match_date", F.lag("match_date").over(window)),
        }

    result_code = rules.choose_by_result(
        F.col("goals_for"), F.col("goals_against"), "W", "D", "L"
    )
    sides = _get_dated_sides(matches).select(
        *MATCH_KEY,
        "team",
        *_MATCH_ORDER,
        "points",
        "margin",
        result_code.alias("letter"),
    )
    with_form = with_bounded_window_columns(
        sides, ["team"], _match_order(), build_form_columns, reach=window_size
    )
    return with_form.drop("record_id", "points", "margin", "letter")


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks. Ties go to the earliest."""
    margin = F.col("margin")
    running_counts = with_running_aggregates(
        _get_dated_sides(matches).select("team", *_MATCH_ORDER, "margin"),
        ["team"],
        _match_order(),
        wins=running_count(margin > 0),
        draws=running_count(margin == 0),
        losses=running_count(margin < 0),
    )
    wins = F.col("wins")
    draws = F.col("draws")
    losses = F.col("losses")

    # Gaps and islands: the running count of streak-breaking results is constant within a streak.
    def build_streak_key(kind: str, in_streak: Column, break_count: Column) -> Column:
        return F.when(
            in_streak, F.struct(F.lit(kind).alias("kind"), break_count.alias("run"))
        )

    streak_keys = F.array(
        build_streak_key("winning", margin > 0, draws + losses),
        build_streak_key("unbeaten", margin >= 0, losses),
        build_streak_key("losing", margin < 0, wins + draws),
    )
    streaks = (
        running_counts.select("*", F.inline(streak_keys))
        .filter(F.col("kind").isNotNull())
        .groupBy("team", "kind", "run")
        .agg(
            F.count("*").alias("matches"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.max(wins + draws + losses).alias("ends_at"),
        )
    )
    streak_fields = ["matches", "first_date", "last_date"]
    sort_key = F.struct("matches", -F.col("run"))
    longest_streaks = streaks.groupBy("team", "kind").agg(
        F.max_by(F.struct(*streak_fields, "ends_at"), sort_key).alias("best"),
        F.max("ends_at").alias("latest"),
    )
    is_ongoing = F.col("best.ends_at") == F.max("latest").over(
        Window.partitionBy("team")
    )
    return longest_streaks.select(
        "team",
        "kind",
        *[f"best.{field}" for field in streak_fields],
        is_ongoing.alias("ongoing"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of teams that has met, based on final outcomes."""
    team_a = F.least("team1", "team2")
    team_b = F.greatest("team1", "team2")

    def get_team_goals(team: Column) -> Column:
        return F.when(F.col("team1") == team, F.col("goals1")).otherwise(
            F.col("goals2")
        )

    return (
        with_outcome(matches)
        .groupBy(team_a.alias("team_a"), team_b.alias("team_b"))
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("winner") == team_a).alias("wins_a"),
            F.count_if(F.col("winner").isNull()).alias("draws"),
            F.count_if(F.col("winner") == team_b).alias("wins_b"),
            F.count_if(rules.is_decided_by_shootout()).alias("shootouts"),
            F.sum(get_team_goals(team_a)).alias("goals_a"),
            F.sum(get_team_goals(team_b)).alias("goals_b"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def team_titles(matches: DataFrame) -> DataFrame:
    """Count each finalist's final appearances, titles and successful title defences."""
    finals = get_knockout_wins(matches).filter(F.col("round") == "Final")
    deciding_finals = first_per_group(finals, EDITION_KEY, [F.desc("match_id")])
    # Each competition's window partition has only one row per year.
    defending_champion = F.lag("winner").over(
        Window.partitionBy(COMPETITION_KEY).orderBy("year")
    )
    team = F.col("team")
    title_year = F.when(team == F.col("winner"), F.col("year"))
    return (
        deciding_finals.withColumn("holder", defending_champion)
        .withColumn("team", F.explode(F.array("winner", "loser")))
        .groupBy("team")
        .agg(
            F.count("*").alias("finals"),
            F.count(title_year).alias("titles"),
            F.min(title_year).alias("first_title"),
            F.max(title_year).alias("last_title"),
            F.count_if(title_year.isNotNull() & (team == F.col("holder"))).alias(
                "defences"
            ),
        )
    )


def _match_order() -> Order:
    return Order(_MATCH_ORDER, slices=["match_date", magnitude_bucket("record_id")])


def _get_dated_sides(matches: DataFrame) -> DataFrame:
    return explode_full_time_sides(matches.filter(F.col("match_date").isNotNull()))
