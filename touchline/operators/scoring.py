"""Long-term scoring statistics from the scores of played matches. Input is not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.times import decade
from touchline.operators.ordered import Order, magnitude_bucket, with_row_number
from touchline.operators.results import with_outcome
from touchline.schemas import COMPETITION_KEY, EDITION_KEY, STAGES
from touchline.sources.scratch import materialize

YEARS_BETWEEN_EDITIONS = 4
MIN_EDITIONS_FOR_TREND = 3
# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def era_scoring(matches: DataFrame) -> DataFrame:
    """Aggregate goals, draws and shoot-outs by decade and stage; a null key marks a subtotal."""
    stage_class = F.when(F.col("stage").isin(*STAGES), F.col("stage")).otherwise(
        "other"
    )
    # Pre-aggregate the matches, since the cube quadruples its input rows.
    totals = (
        with_outcome(matches)
        .groupBy(
            decade(F.col("year")).alias("decade"), stage_class.alias("stage_class")
        )
        .agg(
            F.count("*").alias("matches"),
            F.count(rules.total_goals()).alias("scored"),
            F.sum(rules.total_goals()).alias("goals"),
            F.count_if(F.col("winner").isNull()).alias("draws"),
            F.count_if(F.col("decided_by") == rules.PENALTIES).alias("shootouts"),
        )
    )
    return totals.cube("decade", "stage_class").agg(
        F.sum("matches").alias("matches"),
        F.sum("goals").alias("total_goals"),
        F.try_divide(F.sum("goals"), F.sum("scored")).alias("goals_per_match"),
        (F.sum("draws") / F.sum("matches")).alias("draw_rate"),
        (F.sum("shootouts") / F.sum("matches")).alias("shootout_rate"),
    )


def scoring_outliers(matches: DataFrame) -> DataFrame:
    """Flag the editions whose goals per match lie outside Tukey's fences for their year.

    The quartiles are exact. They are selected by rank, since Spark's exact percentile would collect
    all the values of a year in a single task.
    """
    mean = F.col("goals_per_match")
    edition_means = materialize(
        _aggregate_edition_goals(matches).select(
            *EDITION_KEY, (F.col("goals") / F.col("matches")).alias("goals_per_match")
        )
    )

    def quantile(probability: float) -> Column:
        return F.max(
            F.when(F.col("place") == F.ceil(F.col("editions") * probability), mean)
        )

    # Both broadcast tables have one row per year.
    edition_counts = edition_means.groupBy("year").agg(F.count("*").alias("editions"))
    quartiles = (
        with_row_number(
            edition_means,
            ["year"],
            Order([mean, *COMPETITION_KEY], [magnitude_bucket(mean)]),
            "place",
        )
        .join(F.broadcast(edition_counts), "year")
        .groupBy("year")
        .agg(
            quantile(0.25).alias("lower_quartile"),
            quantile(0.5).alias("year_median"),
            quantile(0.75).alias("upper_quartile"),
        )
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    fence_offset = IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    outlier = (
        F.when(mean > q3 + fence_offset, "high")
        .when(mean < q1 - fence_offset, "low")
        .otherwise("no")
    )
    return edition_means.join(F.broadcast(quartiles), "year").select(
        *edition_means.columns, q1, "year_median", q3, outlier.alias("outlier")
    )


def scoring_trend_lines(matches: DataFrame) -> DataFrame:
    """Fit a least-squares linear trend of goals per match against year for each competition.

    A fit over individual matches is equivalent to a weighted fit over editions (one per
    competition and year). Years are mean-centred for numerical stability.
    """
    year = F.col("year").cast("double")
    weight = F.col("matches")
    goals = F.col("goals")
    competition_window = Window.partitionBy(COMPETITION_KEY)
    mean_year = F.sum(weight * year).over(competition_window) / F.sum(weight).over(
        competition_window
    )
    centred_year = year - F.col("centre")
    trend_lines = (
        _aggregate_edition_goals(matches)
        .withColumn("centre", mean_year)
        .groupBy(*COMPETITION_KEY, "centre")
        .agg(
            F.count("*").alias("editions"),
            F.sum(weight).alias("matches"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.sum(goals) / F.sum(weight)).alias("level"),
            F.try_divide(
                F.sum(centred_year * goals), F.sum(weight * centred_year * centred_year)
            ).alias("slope"),
        )
    )

    def predict(target_year: Column) -> Column:
        return F.col("level") + F.col("slope") * (target_year - F.col("centre"))

    first_year = F.col("first_year")
    last_year = F.col("last_year").cast("bigint")
    predictions = {
        "fitted_first": predict(first_year),
        "fitted_last": predict(last_year),
        "projected": predict(last_year + YEARS_BETWEEN_EDITIONS),
    }
    eligible_trends = trend_lines.filter(F.col("editions") >= MIN_EDITIONS_FOR_TREND)
    return eligible_trends.withColumns(predictions).drop("centre", "level", "slope")


def _aggregate_edition_goals(matches: DataFrame) -> DataFrame:
    """Count matches and sum goals per edition, over played matches with a known goal total."""
    goals = rules.total_goals()
    valid_matches = matches.filter(F.col("played") & goals.isNotNull())
    return valid_matches.groupBy(EDITION_KEY).agg(
        F.count("*").alias("matches"), F.sum(goals).alias("goals")
    )
