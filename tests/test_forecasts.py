"""Tests for forecast accuracy on holdout years and for clustering quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_dataframe,
    match,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from touchline.models import forecasts, styles
from touchline.models.forecasts import GoalForecaster, ResultForecaster
from touchline.operators.feeds import get_settled_matches
from touchline.queries import estimates
from touchline.queries.staging_sql import VALID_RESULT_CTES
from touchline.schemas import MATCH_KEY
from touchline.sources.tables import read_table

PROBABILITY_COLUMNS = ["p_team1", "p_draw", "p_team2"]


def select(data_dir: str, sql: str):
    return run_sql(data_dir, f"WITH {VALID_RESULT_CTES} {sql}")


def with_later_scores_swapped(matches_df, condition):
    should_swap = (F.col("year") >= 2018) & condition
    return matches_df.withColumns(
        {
            f"score{side}_ft": F.when(
                should_swap, F.col(f"score{3 - side}_ft")
            ).otherwise(F.col(f"score{side}_ft"))
            for side in (1, 2)
        }
    )


def test_result_log_loss_beats_base_rate_baseline(spark, sample_dir):
    train_pdf = select(sample_dir, "FROM matches WHERE year < 2018").to_pandas()
    train_labels = np.sign(train_pdf.score2_ft - train_pdf.score1_ft)
    base_rates = train_labels.value_counts(normalize=True).sort_index()
    predictions_pdf = (
        estimates.predict_match_results(spark, sample_dir)
        .where("known_teams")
        .toPandas()
    )
    labels = predictions_pdf.actual.map(forecasts.RESULTS.index)
    true_class_probs = predictions_pdf[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(predictions_pdf)), labels
    ]
    assert len(predictions_pdf) > 1000
    assert (
        -np.log(true_class_probs).mean()
        < 0.95 * -np.log(base_rates.to_numpy()[labels]).mean()
    )


def test_goal_mse_beats_mean_baseline(spark, sample_dir):
    ((train_mean,),) = collect_sorted_rows(
        select(sample_dir, "SELECT avg(goals_for) FROM sides WHERE year < 2018")
    )
    predictions_pdf = (
        estimates.predict_goals(spark, sample_dir)
        .where("known_teams")
        .dropna()
        .toPandas()
    )
    actual, predicted = (
        predictions_pdf[[f"{prefix}1", f"{prefix}2"]].to_numpy()
        for prefix in ("goals", "expected")
    )
    assert len(predictions_pdf) > 1000
    assert ((actual - predicted) ** 2).mean() < 0.9 * (
        (actual - train_mean) ** 2
    ).mean()


def test_upset_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    predictions_pdf = estimates.predict_upsets(spark, sample_dir).toPandas()
    positives, negatives = (
        predictions_pdf.p_upset[predictions_pdf.upset == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc > 0.6
    assert abs(predictions_pdf.p_upset.mean() - predictions_pdf.upset.mean()) < 0.05


@pytest.mark.parametrize("forecaster", [ResultForecaster, GoalForecaster])
def test_holdout_scores_do_not_leak_into_saved_model(
    spark, awkward_dir, tmp_path, forecaster
):
    matches_df = get_settled_matches(read_table(spark, awkward_dir, "match_rows"))
    swapped_df = with_later_scores_swapped(matches_df, F.lit(True))
    forecaster.train(swapped_df, 2018).save(str(tmp_path))
    original_values, swapped_values = (
        np.array(
            collect_sorted_rows(predictions_df.drop("actual", "goals1", "goals2")),
            dtype=float,
        )
        for predictions_df in (
            forecaster.train(matches_df, 2018).predict(matches_df),
            forecaster.load(spark, str(tmp_path)).predict(swapped_df),
        )
    )
    assert (
        len(original_values)
        and np.isfinite(original_values).all()
        and (original_values[:, 4:] > 0).all()
    )
    np.testing.assert_allclose(original_values, swapped_values, rtol=1e-6)


def test_holdout_knockout_scores_do_not_leak_into_upset_probabilities(
    spark, awkward_dir
):
    matches_df = get_settled_matches(read_table(spark, awkward_dir, "match_rows"))
    swapped_df = with_later_scores_swapped(matches_df, F.col("stage") == "knockout")
    original_probs, swapped_probs = (
        {
            row[:3]: row[-1]
            for row in collect_sorted_rows(forecasts.predict_upsets(df, 2018))
        }
        for df in (matches_df, swapped_df)
    )
    assert original_probs and original_probs == pytest.approx(swapped_probs)


def test_predicts_every_holdout_match(spark, awkward_dir):
    known_teams_sql = (
        "(SELECT team FROM sides WHERE year < 2018 GROUP BY team HAVING count(*) >= 10)"
    )
    select_clause = f"SELECT competition_id, year, match_id, team1 IN {known_teams_sql} AND team2 IN {known_teams_sql}"
    for query, source in (
        (estimates.predict_match_results, "matches"),
        (estimates.predict_goals, "current_matches"),
    ):
        expected = select(
            awkward_dir,
            f"{select_clause} FROM {source} WHERE year >= 2018 AND team1 <> team2",
        )
        assert collect_sorted_rows(
            query(spark, awkward_dir), *MATCH_KEY, "known_teams"
        ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("history", [0, 30])
def test_predictions_are_valid_with_empty_or_constant_training_data(
    spark, tmp_path, history
):
    train_rows = [match("Avon", "Bree", (0, 0), year=1990) for _ in range(history)]
    data_dir = write_tables(tmp_path, match_rows=[*train_rows, match("Avon", "New")])
    (probs,) = collect_sorted_rows(
        estimates.predict_match_results(spark, data_dir), *PROBABILITY_COLUMNS
    )
    assert all(0 < prob < 1 for prob in probs) and sum(probs) == pytest.approx(1)
    (predicted_goals,) = collect_sorted_rows(
        estimates.predict_goals(spark, data_dir), "expected1", "expected2"
    )
    assert all(0 < goals < 10 for goals in predicted_goals)


def test_style_clusters_are_compact_and_converged(spark, sample_dir):
    teams_pdf = (
        estimates.cluster_team_styles(spark, sample_dir).toPandas().sort_values("team")
    )
    profiles_sql = """
        SELECT count(*), avg(goals_for), avg(goals_against), avg((margin = 0)::INTEGER)
        FROM sides GROUP BY team HAVING count(*) >= 10 ORDER BY team"""
    np.testing.assert_allclose(
        teams_pdf.iloc[:, 1:5], select(sample_dir, profiles_sql).to_pandas()
    )

    features = teams_pdf[list(styles.STYLE_FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(teams_pdf.cluster)) == list(range(5))
    centroids = np.array(
        [features[teams_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(teams_pdf)), teams_pdf.cluster].sum()
        <= (features**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == teams_pdf.cluster).mean() >= 0.95


@pytest.mark.parametrize(("score", "clusters"), [((1, 1), 1), ((2, 0), 2)])
def test_handles_fewer_distinct_profiles_than_clusters(spark, score, clusters):
    rows = [match("Avon", "Bree", score) for _ in range(10)] + [match("Cole", "Dale")]
    assignments = collect_sorted_rows(
        styles.team_styles(make_dataframe(spark, "match_rows", rows)), "team", "cluster"
    )
    assert [team for team, _ in assignments] == ["Avon", "Bree"]
    assert len({cluster for _, cluster in assignments}) == clusters
