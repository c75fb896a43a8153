"""Cluster teams into playing styles by goals scored, goals conceded and draw rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.results import explode_full_time_sides
from touchline.sources.scratch import materialize

NUM_STYLES = 5
MIN_MATCHES = 10
STYLE_FEATURES = ("scored", "conceded", "draw_share")
_MAX_INITIALISATIONS = 5
_VARIANCE_EPSILON = 1e-12


def team_styles(matches: DataFrame, num_clusters: int = NUM_STYLES) -> DataFrame:
    """Cluster teams with enough settled matches using k-means on standardised features."""
    profiles = materialize(
        explode_full_time_sides(matches)
        .groupBy("team")
        .agg(
            F.count("*").alias("matches"),
            F.avg("goals_for").alias("scored"),
            F.avg("goals_against").alias("conceded"),
            F.avg((F.col("margin") == 0).cast("int")).alias("draw_share"),
        )
        .filter(F.col("matches") >= MIN_MATCHES)
    )
    moments = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in STYLE_FEATURES
    ]
    num_teams, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    standardised = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
        if num_teams and stddev > _VARIANCE_EPSILON
    ]
    if not standardised:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = _fit_best_kmeans(
        features_df, num_clusters, total_variation=num_teams * len(standardised)
    )
    return model.transform(features_df).drop("features")


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_variation: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local minima.

    Return the first model that explains at least half of the variation with no empty clusters,
    falling back to the one with the lowest training cost.
    """
    models = []
    for seed in range(_MAX_INITIALISATIONS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        )
        models.append(kmeans.fit(features_df))
        if models[
            -1
        ].summary.trainingCost <= total_variation / 2 and _all_clusters_non_empty(
            models[-1], num_clusters
        ):
            return models[-1]
    return min(models, key=lambda model: model.summary.trainingCost)


def _all_clusters_non_empty(model: KMeansModel, num_clusters: int) -> bool:
    return sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
