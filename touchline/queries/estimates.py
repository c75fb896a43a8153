"""Approximate and model-based queries: sketches, ratings, forecasts and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.models import chances, forecasts, ratings, styles
from touchline.models.forecasts import Forecaster, GoalForecaster, ResultForecaster
from touchline.operators import sketches
from touchline.operators.feeds import current_matches, get_settled_matches
from touchline.operators.serving import CURRENT_YEAR, in_year
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table

FORECAST_FROM_YEAR = 2018


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scorers per year, per decade and overall from stored yearly sketches."""
    sketch_table = KeyedTable(
        spark, create_scratch_folder(spark), sketches.PLAYER_SKETCH_SCHEMA, ["year"]
    )
    sketch_table.replace(
        sketches.build_player_sketches(read_table(spark, data_dir, "goal_rows"))
    )
    return sketches.estimate_distinct_players(sketch_table.read())


def approx_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the opening goal minute for each year."""
    return sketches.opening_minute_quartiles(read_table(spark, data_dir, "goal_rows"))


def approx_frequent_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent scorer names in the feed, such as placeholders and common names."""
    return sketches.frequent_scorers(read_table(spark, data_dir, "goal_rows"))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating by year."""
    return ratings.elo_ratings(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team by goal margin per match, adjusted for opponent strength."""
    return ratings.margin_ratings(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def team_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's PageRank, where wins over stronger opponents carry more weight."""
    return ratings.win_rank(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the match graph, within which team ratings are comparable."""
    return ratings.team_components(read_table(spark, data_dir, "match_rows"))


def predict_match_results(
    spark: SparkSession, data_dir: str, cutoff: int = FORECAST_FROM_YEAR
) -> DataFrame:
    """Predict win, draw and loss probabilities for each match from ``cutoff`` onwards."""
    match_rows = read_table(spark, data_dir, "match_rows")
    model = _save_and_reload(
        spark, ResultForecaster.train(get_settled_matches(match_rows), cutoff)
    )
    return model.predict(
        get_settled_matches(match_rows.filter(F.col("year") >= cutoff))
    )


def predict_goals(
    spark: SparkSession, data_dir: str, cutoff: int = FORECAST_FROM_YEAR
) -> DataFrame:
    """Predict both teams' goals per match from ``cutoff`` onwards, including unplayed fixtures."""
    match_rows = read_table(spark, data_dir, "match_rows")
    model = _save_and_reload(
        spark, GoalForecaster.train(get_settled_matches(match_rows), cutoff)
    )
    fixtures = current_matches(match_rows.filter(F.col("year") >= cutoff))
    return model.predict(fixtures.filter(rules.has_two_teams()))


def predict_upsets(
    spark: SparkSession, data_dir: str, cutoff: int = FORECAST_FROM_YEAR
) -> DataFrame:
    """Predict the underdog's win probability in each knockout match from ``cutoff`` onwards."""
    matches = get_settled_matches(read_table(spark, data_dir, "match_rows"))
    return forecasts.predict_upsets(matches, cutoff)


def simulate_tournaments(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Estimate each team's top-two, final and title probabilities in unfinished editions."""
    latest_ratings = (
        team_elo(spark, data_dir).groupBy("team").agg(F.max_by("rating_after", "year"))
    )
    matches = current_matches(in_year(read_table(spark, data_dir, "match_rows"), year))
    return chances.simulate_tournament_probabilities(matches, latest_ratings)


def cluster_team_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into five playing styles by their scoring, conceding and draw rates."""
    return styles.team_styles(
        get_settled_matches(read_table(spark, data_dir, "match_rows"))
    )


def _save_and_reload(spark: SparkSession, model: Forecaster) -> Forecaster:
    """Save and reload the model so scoring uses the persisted copy, as a downstream job would."""
    path = create_scratch_folder(spark)
    model.save(path)
    return type(model).load(spark, path)
