"""Match forecasting models, trained only on the years before a cutoff.

Spark aggregations build a table of team strengths. A small MLlib regression then maps two teams'
strengths to probabilities or expected goals, so its size is independent of the number of teams.
The coefficients are applied as native column expressions, avoiding a UDF.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.operators.knockouts import aggregate_group_records, get_underdog_matches
from touchline.operators.results import explode_sides
from touchline.schemas import MATCH_KEY, SIDES
from touchline.sources.scratch import cached, materialize

RESULTS = ("team1", "draw", "team2")
KNOWN_TEAM_MIN_MATCHES = 10
# Pseudo-count of average matches used to shrink team averages towards the global mean.
PRIOR_MATCHES = 8
# Scoring drifts over the decades, so sample weights decay exponentially with this half-life.
HALF_LIFE_YEARS = 20
# Default ``goal_cap``: outlier scores are clipped to this many goals in training.
DEFAULT_GOAL_CAP = 20
_REGULARISATION = 1e-4
_CONVERGENCE = 1e-4
# Keeps probabilities strictly between 0 and 1, and expected goals finite.
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class Forecaster(ABC):
    """Base class for trained forecasting models.

    Attributes:
        strengths: each team's ``matches``, ``scored`` and ``conceded`` in the training years.
        average_goals: mean goals per side per match in the training years.
        goal_cap: the upper bound applied to each side's score in training.
        coefficients: one row per regression output, with the intercept followed by the weights.
    """

    strengths: DataFrame
    average_goals: float
    goal_cap: float
    coefficients: Sequence[Sequence[float]] = ()

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        self.strengths.write.parquet(f"{path}/strengths")
        _single_row_df(self.strengths.sparkSession).select(
            F.lit(self.average_goals).alias("average_goals"),
            F.lit(self.goal_cap).alias("goal_cap"),
            F.lit(self.coefficients).alias("coefficients"),
        ).write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        parameters = spark.read.parquet(f"{path}/parameters").first()
        return cls(spark.read.parquet(f"{path}/strengths"), **parameters.asDict())

    @classmethod
    def train(
        cls, matches: DataFrame, cutoff: int, goal_cap: float = DEFAULT_GOAL_CAP
    ) -> Self:
        """Train on settled matches from the years before ``cutoff``.

        Scores are clipped to ``goal_cap`` so that a single outlier cannot dominate a team's
        statistics. No match is dropped by the cap; pass ``math.inf`` to disable it.
        """
        train_df = matches.filter(F.col("year") < cutoff)
        train_df = materialize(
            train_df.select("year", "team1", "team2", "score1_ft", "score2_ft")
        )
        goals = _capped_goals(1, goal_cap), _capped_goals(2, goal_cap)
        strengths = materialize(
            explode_sides(train_df, scored=goals, conceded=goals[::-1])
            .groupBy("team")
            .agg(
                F.count("*").alias("matches"),
                F.sum("scored").alias("scored"),
                F.sum("conceded").alias("conceded"),
            )
        )
        (average_goals,) = strengths.agg(
            (F.sum("scored") + 1) / (F.sum("matches") + 1)
        ).first()
        unfitted = cls(strengths, average_goals or 1.0, goal_cap)
        features_df = unfitted._rate(train_df, leave_own_out=True).withColumn(
            "weight", _recency_weight(cutoff)
        )
        return replace(unfitted, coefficients=unfitted._regress(features_df))

    @abstractmethod
    def _regress(self, features_df: DataFrame) -> list[list[float]]:
        """Fit the coefficients on training matches with strength features and sample weights."""

    def _rate(self, matches: DataFrame, leave_own_out: bool = False) -> DataFrame:
        """Add each side's ``attack`` and ``leak`` features: goals for and against as log ratios.

        Unseen teams default to the average. ``leave_own_out`` excludes each training match from
        its teams' statistics to prevent target leakage, which would overfit the regression.
        """
        prior_goals = PRIOR_MATCHES * self.average_goals
        for side in SIDES:
            played, scored, conceded = (
                F.zeroifnull(f"{metric}{side}")
                for metric in ("matches", "scored", "conceded")
            )
            if leave_own_out:
                played -= 1
                scored -= _capped_goals(side, self.goal_cap)
                conceded -= _capped_goals(3 - side, self.goal_cap)
            baseline_goals = played * self.average_goals + prior_goals
            side_strengths = self.strengths.toDF(
                *[f"{name}{side}" for name in self.strengths.columns]
            )
            matches = matches.join(side_strengths, f"team{side}", "left").withColumns(
                {
                    f"attack{side}": F.log((scored + prior_goals) / baseline_goals),
                    f"leak{side}": F.log((conceded + prior_goals) / baseline_goals),
                    f"known{side}": played >= KNOWN_TEAM_MIN_MATCHES,
                }
            )
        return matches.withColumn("known_teams", F.col("known1") & F.col("known2"))


class ResultForecaster(Forecaster):
    """Multinomial logistic regression model of full-time result probabilities."""

    def predict(self, matches: DataFrame) -> DataFrame:
        """Return the predicted probabilities and the ``actual`` result of each settled match."""
        odds = [
            _exp_linear_predictor(row, self._features()) for row in self.coefficients
        ]
        probabilities = [
            (class_odds / sum(odds)).alias(f"p_{result}")
            for class_odds, result in zip(odds, RESULTS)
        ]
        actual = rules.choose_by_result(
            F.col("score1_ft"), F.col("score2_ft"), *RESULTS
        )
        return self._rate(matches).select(
            *MATCH_KEY, "known_teams", actual.alias("actual"), *probabilities
        )

    def _regress(self, features_df: DataFrame) -> list[list[float]]:
        labels = range(len(RESULTS))
        label = rules.choose_by_result(F.col("score1_ft"), F.col("score2_ft"), *labels)
        estimator = LogisticRegression(family="multinomial")
        model = _fit(
            estimator, features_df.withColumn("label", label), self._features(), labels
        )
        rows = zip(
            model.interceptVector.toArray().tolist(),
            model.coefficientMatrix.toArray().tolist(),
        )
        return [[intercept, *weights] for intercept, weights in rows]

    @staticmethod
    def _features() -> list[Column]:
        return [
            F.col(f"{feature}{side}")
            for side in SIDES
            for feature in ("attack", "leak")
        ]


class GoalForecaster(Forecaster):
    """Poisson regression model of each side's expected full-time goals."""

    def predict(self, matches: DataFrame) -> DataFrame:
        """Return expected goals for each fixture, with actual full-time goals where available."""
        actual_goals = [
            F.when(rules.has_full_time_score(), F.col(f"score{side}_ft")).alias(
                f"goals{side}"
            )
            for side in SIDES
        ]
        expected_goals = [
            _exp_linear_predictor(self.coefficients[0], self._features(side)).alias(
                f"expected{side}"
            )
            for side in SIDES
        ]
        return self._rate(matches).select(
            *MATCH_KEY, "known_teams", *actual_goals, *expected_goals
        )

    def _regress(self, features_df: DataFrame) -> list[list[float]]:
        features = dict(
            zip(("attack", "leak", "at_home"), zip(*map(self._features, SIDES)))
        )
        goals = tuple(_capped_goals(side, self.goal_cap) for side in SIDES)
        sides = explode_sides(features_df, label=goals, **features)
        estimator = GeneralizedLinearRegression(family="poisson")
        model = _fit(estimator, sides, list(map(F.col, features)), labels=[1, 2])
        return [[model.intercept, *model.coefficients.toArray().tolist()]]

    @staticmethod
    def _features(side: int) -> list[Column]:
        return [
            F.col(f"attack{side}"),
            F.col(f"leak{3 - side}"),
            F.lit(float(side == 1)),
        ]


def predict_upsets(
    matches: DataFrame, cutoff: int, goal_cap: float = DEFAULT_GOAL_CAP
) -> DataFrame:
    """Predict the upset probability of each settled knockout match from ``cutoff`` onwards.

    The features are the group-stage points gap in this edition and each team's smoothed mean goal
    difference over all group matches up to that year, clipped to +/- ``goal_cap``. Knockout scores
    from ``cutoff`` onwards do not affect the predictions.
    """
    group_records = materialize(aggregate_group_records(matches))
    # The window runs over one row per team and year.
    cumulative_window = Window.partitionBy("team").orderBy("year")
    margin, played = (
        F.sum(F.sum(name)).over(cumulative_window)
        for name in ("goal_difference", "played")
    )
    mean_margin = _clamp(margin / (played + PRIOR_MATCHES), -goal_cap, goal_cap)
    team_margins = group_records.groupBy("team", "year").agg(mean_margin)

    knockouts = get_underdog_matches(matches, group_records)
    output_columns = knockouts.columns
    for role in ("underdog", "favourite"):
        knockouts = knockouts.join(
            team_margins.toDF(role, "year", f"{role}_pedigree"), [role, "year"]
        )
    knockouts = materialize(knockouts)

    features = [
        F.log1p("points_gap"),
        F.col("underdog_pedigree"),
        F.col("favourite_pedigree"),
    ]
    train_df = knockouts.filter(F.col("year") < cutoff).withColumns(
        {"label": F.col("upset").cast("int"), "weight": _recency_weight(cutoff)}
    )
    model = _fit(LogisticRegression(), train_df, features, labels=[0, 1])
    odds = _exp_linear_predictor(
        [model.intercept, *model.coefficients.toArray().tolist()], features
    )
    holdout_df = knockouts.filter(F.col("year") >= cutoff)
    return holdout_df.select(*output_columns, (odds / (1 + odds)).alias("p_upset"))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _capped_goals(side: int, goal_cap: float) -> Column:
    return _clamp(F.col(f"score{side}_ft"), 0, goal_cap)


def _recency_weight(cutoff: int) -> Column:
    return F.pow(0.5, (float(cutoff) - F.col("year")) / HALF_LIFE_YEARS)


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[Column],
    labels: Sequence[int],
) -> Model:
    """Fit the estimator on examples with ``label`` and ``weight`` columns.

    One example with all-zero features is added for each of ``labels`` as a weak prior, so the
    model is well defined even if the training data is empty or lacks an outcome.
    """
    prior_df = _single_row_df(examples.sparkSession).select(
        F.lit([0.0] * len(features)), F.explode(F.lit(list(labels))), F.lit(1.0)
    )
    combined_df = examples.select(
        F.array(*features).alias("features"), "label", "weight"
    ).union(prior_df)
    estimator.setParams(weightCol="weight", regParam=_REGULARISATION, tol=_CONVERGENCE)
    with cached(
        combined_df.withColumn("features", array_to_vector(F.col("features")))
    ) as train_df:
        return estimator.fit(train_df)


def _exp_linear_predictor(
    coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    """Exponentiate the clamped linear predictor; ``coefficients`` starts with the intercept."""
    intercept, *weights = coefficients
    predictor = intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    return F.exp(_clamp(predictor, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
