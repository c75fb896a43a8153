"""Display-ready reports built from the marts.

Distributed tables are unordered, so each report stores its display order in a ``row_no`` or
``rank`` column. A year without data returns no rows rather than raising an error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import labels
from touchline.operators import marts
from touchline.operators.ordered import (
    Order,
    prefix_bucket,
    magnitude_bucket,
    with_row_number,
)
from touchline.schemas import COMPETITION_KEY, EDITION_KEY, GROUP

CURRENT_YEAR = 2026
QUALIFYING_PLACES = 2
TOP_SCORERS_LIMIT = 10
TOP_UPSETS_LIMIT = 25
TOP_TEAMS_LIMIT = 50


def in_year(df: DataFrame, year: int) -> DataFrame:
    """Filter rows to the given year."""
    return df.filter(F.col("year") == year)


def list_tournaments(tournaments: DataFrame) -> DataFrame:
    """List all editions, numbered by year and then competition."""
    # Number rows within each year, then add that year's offset. Offsets have one row per year.
    preceding_count = F.sum("count").over(Window.orderBy("year")) - F.col("count")
    year_offsets = (
        tournaments.groupBy("year")
        .count()
        .select("year", preceding_count.alias("shift"))
    )
    order = Order(COMPETITION_KEY, slices=[magnitude_bucket(*COMPETITION_KEY)])
    numbered = with_row_number(tournaments, ["year"], order, "place")
    row_no = (F.col("shift") + F.col("place")).alias("row_no")
    return numbered.join(F.broadcast(year_offsets), "year").select(
        row_no, *EDITION_KEY, "name"
    )


def standings_for_year(standings: DataFrame, year: int) -> DataFrame:
    """Return one year's standings, numbered within each competition by group and position."""
    year_standings = in_year(standings, year).withColumnRenamed("match_group", "group")
    # Groups with the same name prefix share a slice. A name shorter than the prefix length
    # identifies a single group, so that group can also be sliced by position.
    prefix_length = len("Group 123")
    has_short_name = F.zeroifnull(F.length("group")) < prefix_length
    order = Order(
        [F.asc_nulls_last("group"), "position"],
        [
            prefix_bucket("group", prefix_length),
            F.when(has_short_name, F.shiftright("position", 16)),
        ],
    )
    numbered = with_row_number(year_standings, COMPETITION_KEY, order, "row_no")
    return numbered.select(
        *COMPETITION_KEY,
        "row_no",
        "group",
        "position",
        "team",
        *marts.STANDINGS_METRICS,
    )


def scorers_for_year(
    top_scorers: DataFrame, year: int, limit: int = TOP_SCORERS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` scorers of each competition for the given year."""
    return (
        in_year(top_scorers, year)
        .filter(F.col("scorer_rank") <= _validate_limit(limit))
        .select(
            *COMPETITION_KEY,
            F.col("scorer_rank").alias("rank"),
            "player",
            "team",
            "goals",
        )
    )


def trends_by_year(scoring_trends: DataFrame) -> DataFrame:
    """Number each competition's editions by year, with goals per match as a share of its peak."""
    # Window partitions stay small: a competition has one row per year, regardless of match count.
    competition_window = Window.partitionBy(COMPETITION_KEY)
    peak = F.max("goals_per_match").over(competition_window)
    return scoring_trends.select(
        *EDITION_KEY,
        F.row_number()
        .over(competition_window.orderBy("year"))
        .cast("bigint")
        .alias("row_no"),
        "matches",
        "total_goals",
        "goals_per_match",
        "draw_rate",
        F.try_divide("goals_per_match", peak).alias("share_of_peak"),
    )


def upset_order() -> list[Column]:
    """Return the upset sort order: largest points gap, earliest year, then deterministic tiebreakers."""
    tiebreakers = [
        "year",
        *COMPETITION_KEY,
        "round",
        "match_date",
        "winner",
        "loser",
        "score",
        "decided_by",
    ]
    return [
        F.desc("points_gap"),
        *map(F.asc_nulls_last, [*tiebreakers, "winner_group_points"]),
    ]


def top_upsets(knockout_upsets: DataFrame, limit: int = TOP_UPSETS_LIMIT) -> DataFrame:
    """Return the biggest upsets across all competitions, with display labels."""
    upsets = knockout_upsets.drop("winner_group_gd", "loser_group_gd")
    return _rank_top_n(upsets, upset_order(), limit).withColumns(
        {
            "score_label": labels.format_score(F.col("score"), F.col("decided_by")),
            "gap_label": F.concat(F.lit("+"), F.col("points_gap").cast("string")),
        }
    )


def top_teams(team_records: DataFrame, limit: int = TOP_TEAMS_LIMIT) -> DataFrame:
    """Return the teams with the most wins, aggregating their records across all competitions."""
    team_totals = marts.sum_team_records(team_records, ["team"])
    order = [F.desc("won"), F.desc("played"), F.asc_nulls_last("team")]
    ranked = _rank_top_n(team_totals, order, limit)
    return ranked.withColumn("win_percent", labels.format_percent(F.col("win_rate")))


def year_summary(scoring_trends: DataFrame, year: int) -> DataFrame:
    """Return each competition's summary metrics for the given year."""
    return in_year(scoring_trends, year).select(
        *COMPETITION_KEY,
        "matches",
        "total_goals",
        labels.format_two_decimals(F.col("goals_per_match")).alias(
            "goals_per_match_text"
        ),
        labels.format_percent(F.col("draw_rate")).alias("draw_percent"),
        "draws",
    )


def qualification_tables(
    standings: DataFrame, year: int = CURRENT_YEAR, cut: int = QUALIFYING_PLACES
) -> DataFrame:
    """Return all group standings, flagging the top ``cut`` positions in ``year`` as qualified."""
    is_target_year = F.col("year") == year
    position = F.col("position")
    return standings.select(
        *GROUP,
        "team",
        "position",
        "points",
        labels.format_signed(F.col("goal_difference")).alias("goal_difference_label"),
        (is_target_year & (position <= cut)).alias("qualified"),
        (is_target_year & (position == cut)).alias("cutline"),
    )


def edition_pages(
    tournaments: DataFrame,
    scoring_trends: DataFrame,
    standings: DataFrame,
    top_scorers: DataFrame,
    knockout_upsets: DataFrame,
) -> DataFrame:
    """Build one overview row per edition: summary metrics, group winners, scorers and upsets.

    The collected list of group winners is bounded by the size of the edition's source document.
    """

    def collect_sorted(value_col: str, sort_col: str) -> Column:
        entry = F.struct(F.col(sort_col).isNull(), sort_col, value_col)
        return F.sort_array(
            F.collect_list(F.when(F.col(value_col).isNotNull(), entry))
        )[value_col]

    metrics = scoring_trends.select(
        *EDITION_KEY, "matches", "total_goals", "goals_per_match"
    )
    winners = standings.filter(F.col("position") == 1).groupBy(EDITION_KEY)
    scorers = top_scorers.filter(F.col("scorer_rank") <= TOP_SCORERS_LIMIT).groupBy(
        EDITION_KEY
    )
    array_columns = ["group_winners", "leading_scorers"]
    return (
        tournaments.join(metrics, EDITION_KEY, "left")
        .join(
            winners.agg(collect_sorted("team", "match_group").alias("group_winners")),
            EDITION_KEY,
            "left",
        )
        .join(
            scorers.agg(
                collect_sorted("player", "scorer_rank").alias("leading_scorers")
            ),
            EDITION_KEY,
            "left",
        )
        .join(
            knockout_upsets.groupBy(EDITION_KEY).agg(F.count("*").alias("upsets")),
            EDITION_KEY,
            "left",
        )
        .fillna(0, ["matches", "upsets"])
        .withColumns({name: F.coalesce(name, F.array()) for name in array_columns})
    )


def _rank_top_n(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Only these rows are ranked in a single task."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return (
        df.orderBy(*order).limit(_validate_limit(limit)).select(rank.alias("rank"), "*")
    )


def _validate_limit(limit: int) -> int:
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return limit
