"""K-means clustering of assets by trading volume and relative price range."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_positive, has_multiple_values
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

log = logging.getLogger(__name__)

FEATURES = ("mean_log_volume", "mean_range")

# K-means can converge to a poor local optimum. Retry with a new seed, up to the limit below,
# while the within-cluster share of the variance exceeds this threshold or any cluster is empty.
_FIT_QUALITY_THRESHOLD = 0.45
_MAX_INITIALISATIONS = 8


def compute_asset_features(silver: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute each asset's mean log volume and mean high-low range relative to the close."""
    high = F.col("price_high")
    low = F.col("price_low")
    is_valid = (
        is_positive("price")
        & is_positive(high)
        & is_positive(low)
        & is_positive("volume")
    )
    return (
        silver.filter(F.isnotnull("asset") & is_valid & (high >= low))
        .groupBy("asset")
        .agg(
            F.avg(F.ln("volume")).alias("mean_log_volume"),
            F.avg((high - low) / F.col("price")).alias("mean_range"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .drop("n_rows")
    )


def cluster_assets(silver: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on standardised asset features, numbering clusters from least to most volatile."""
    assets_df = materialise(compute_asset_features(silver))
    stats = assets_df.agg(
        F.count("*").alias("n_assets"),
        F.count_distinct(*FEATURES).alias("n_points"),
        *map(_feature_stats, FEATURES),
    ).first()
    k = min(n_clusters, stats.n_points)
    if k < 2:
        return assets_df.withColumn("cluster", F.lit(0))

    z_scores = [
        (F.col(feature) - stats[feature].mean) / stats[feature].spread
        for feature in FEATURES
        if stats[feature].spread
    ]
    features_df = assets_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = _fit_best_kmeans(
        features_df, k, total_variance=stats.n_assets * len(z_scores)
    )
    centroids = model.clusterCenters()
    clusters_by_volatility = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_volatility), F.col("prediction")) - 1
    )
    return model.transform(features_df).select(
        *assets_df.columns, cluster_id.cast("int").alias("cluster")
    )


def _feature_stats(trait: str) -> Column:
    stddev = F.when(has_multiple_values(trait), F.stddev_pop(trait))
    return F.struct(F.avg(trait).alias("mean"), stddev.alias("spread")).alias(trait)


def _fit_best_kmeans(
    features_df: DataFrame, k: int, total_variance: float
) -> KMeansModel:
    candidates = {}
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(k=k, seed=seed, initSteps=3, maxIter=200).fit(features_df)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_share = model.summary.trainingCost / total_variance
        candidates[n_empty, unexplained_share] = model
        if not n_empty and unexplained_share <= _FIT_QUALITY_THRESHOLD:
            return model
    log.warning(
        "poor clusters: %d are empty, and %.2f of the variance is left",
        *min(candidates),
    )
    return candidates[min(candidates)]


def asset_behaviour_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group the assets in `silver_bars` into up to four clusters, from least to most volatile."""
    return cluster_assets(read_dataset(spark, inputs, "silver_bars"))
