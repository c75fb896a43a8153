"""What the goal events tell: when goals fall, how matches unfold, and who scores them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.labels import join_with_dashes
from touchline.functions.parsing import parse_minute, parse_stoppage
from touchline.operators.feeds import exclude_own_goals
from touchline.operators.ordered import (
    Order,
    with_running_aggregates,
    magnitude_bucket,
    running_count,
)
from touchline.operators.results import with_outcome
from touchline.schemas import EDITION_KEY, MATCH_KEY, SIDES
from touchline.sources.scratch import materialize

PERIOD_MINUTES = 15
LAST_MINUTE = 120
HAT_TRICK_GOALS = 3


def goal_timing(goals: DataFrame) -> DataFrame:
    """Goals per year and quarter of an hour. Stoppage time belongs to the period it prolongs."""
    # Minutes have few spellings, so the goals are counted first and each spelling parsed once.
    spellings = goals.groupBy("year", "minute_raw").agg(
        F.count("*").alias("goals"),
        F.count_if("is_penalty").alias("penalties"),
        F.count_if("is_owngoal").alias("own_goals"),
    )
    minute = parse_minute(F.col("minute_raw"))
    stoppage = parse_stoppage(F.col("minute_raw"))
    period_end = F.ceil(minute / PERIOD_MINUTES) * PERIOD_MINUTES
    label = join_with_dashes(period_end - PERIOD_MINUTES + 1, period_end)
    period = F.when(minute.between(1, LAST_MINUTE), label).otherwise("unknown")
    periods = spellings.groupBy("year", period.alias("period")).agg(
        F.sum("goals").alias("goals"),
        F.sum(F.when(stoppage.isNotNull(), F.col("goals")).otherwise(0)).alias(
            "stoppage_goals"
        ),
        F.sum("penalties").alias("penalties"),
        F.sum("own_goals").alias("own_goals"),
    )
    year_total = F.sum("goals").over(Window.partitionBy("year"))
    return periods.withColumn("share", F.col("goals") / year_total)


def score_progression(goals: DataFrame) -> DataFrame:
    """Replay each match's current goals in order, with the score after each and its effect."""
    side = F.col("side")
    timed = goals.filter(side.isin(*SIDES)).select(
        *MATCH_KEY,
        "side",
        "goal_index",
        "scorer",
        parse_minute(F.col("minute_raw")).alias("minute"),
        F.coalesce(parse_stoppage(F.col("minute_raw")), F.lit(0)).alias("stoppage"),
    )
    order = Order(
        [F.asc_nulls_last("minute"), "stoppage", "side", "goal_index"],
        slices=["minute", "stoppage", "side", magnitude_bucket("goal_index")],
    )
    replayed = with_running_aggregates(
        timed,
        MATCH_KEY,
        order,
        score1=running_count(side == 1),
        score2=running_count(side == 2),
    )
    score1, score2 = F.col("score1"), F.col("score2")
    lead = rules.choose_by_side(side, score1 - score2, score2 - score1)
    effect = (
        F.when(lead > 1, "extends").when(lead == 1, "leads").when(lead == 0, "levels")
    )
    return replayed.select(
        *MATCH_KEY,
        (score1 + score2).alias("goal_no"),
        "side",
        "scorer",
        "minute",
        "score1",
        "score2",
        effect.otherwise("trails").alias("effect"),
    )


def comeback_wins(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """The current matches won from behind, among those whose current goals are all timed."""
    lead = F.col("score1") - F.col("score2")
    courses = (
        score_progression(goals)
        .groupBy(MATCH_KEY)
        .agg(
            F.max("score1").alias("listed1"),
            F.max("score2").alias("listed2"),
            F.max(-lead).alias("deficit1"),
            F.max(lead).alias("deficit2"),
            F.every(F.col("minute").isNotNull()).alias("all_timed"),
        )
    )
    side = F.col("winning_side")
    deficit = rules.choose_by_side(side, F.col("deficit1"), F.col("deficit2"))
    score = rules.choose_by_side(
        side, join_with_dashes("goals1", "goals2"), join_with_dashes("goals2", "goals1")
    )
    # As differences, these stay out of the join keys, and both sides keep their partitioning.
    adds_up = (F.col("listed1") - F.col("goals1") == 0) & (
        F.col("listed2") - F.col("goals2") == 0
    )
    return (
        with_outcome(matches)
        .join(courses, MATCH_KEY)
        .filter(F.col("all_timed") & adds_up & (deficit > 0))
        .select(
            *MATCH_KEY,
            "winner",
            "loser",
            deficit.alias("deficit"),
            score.alias("score"),
            rules.is_decided_by_shootout().alias("by_shootout"),
        )
    )


def career_scorers(goals: DataFrame) -> DataFrame:
    """The all-time table of current goals per exact player and team name; ties share a rank."""
    player = ["player", "team"]
    per_match = (
        exclude_own_goals(goals)
        .withColumnRenamed("scorer", "player")
        .dropna(subset=player)
        .groupBy(*player, *MATCH_KEY)
        .agg(F.count("*").alias("goals"), F.count_if("is_penalty").alias("penalties"))
    )
    careers = materialize(
        per_match.groupBy(player).agg(
            F.sum("goals").alias("goals"),
            F.sum("penalties").alias("penalties"),
            F.count_distinct(*EDITION_KEY).alias("editions"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_if(F.col("goals") >= HAT_TRICK_GOALS).alias("hat_tricks"),
        )
    )
    # Ranks come from the histogram of totals: N goals allow at most sqrt(2N) different totals.
    at_least_as_good = F.sum("players").over(Window.orderBy(F.desc("goals")))
    ranks = (
        careers.groupBy("goals")
        .agg(F.count("*").alias("players"))
        .select("goals", (at_least_as_good - F.col("players") + 1).alias("career_rank"))
    )
    return careers.join(F.broadcast(ranks), "goals").select(
        *careers.columns, "career_rank"
    )
