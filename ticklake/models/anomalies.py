"""Detect bars that pass rule-based validation but are statistical outliers for their asset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE
from ticklake.operators.bars import clean_bars
from ticklake.operators.running import with_previous_price
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

FEATURES = ("return", "range", "volume")

# Distance between a normal distribution's 10th and 90th percentiles, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631

# Minimum scale per feature, so a one-tick move in a flat or pegged series is not flagged.
_MIN_SCALES = {"return": 1e-4, "range": 1e-4, "volume": 0.05}


def compute_bar_features(silver: DataFrame) -> DataFrame:
    """Compute the log return per sqrt(minute), log range and log volume of OHLC-consistent bars."""
    open_close_cols = ("price_open", "price")
    consistent_df = silver.filter(
        (F.col("price_high") >= F.greatest(*open_close_cols))
        & (F.col("price_low") <= F.least(*open_close_cols))
    )
    bars = clean_bars(
        consistent_df, "price", "volume", "price_open", "price_high", "price_low"
    )
    log_return = F.ln("price") - F.ln("previous.price")
    elapsed_minutes = (
        F.unix_seconds("timestamp") - F.unix_seconds("previous.timestamp")
    ) / MINUTE
    return with_previous_price(bars.drop("price_open")).select(
        "asset",
        "timestamp",
        (log_return / F.sqrt(F.greatest(elapsed_minutes, F.lit(1)))).alias("return"),
        (F.ln("price_high") - F.ln("price_low")).alias("range"),
        F.log1p("volume").alias("volume"),
    )


def fit_profiles(features_df: DataFrame, min_bars: int = 30) -> DataFrame:
    """Estimate each feature's median and scale per asset, using outlier-robust quantiles."""

    def robust_stats(feature: str) -> Column:
        deciles = F.percentile_approx(feature, [0.1, 0.5, 0.9], 1_000)
        scale = F.greatest(
            (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE,
            F.lit(_MIN_SCALES[feature]),
        )
        return F.struct(deciles[1].alias("centre"), scale.alias("spread")).alias(
            f"usual_{feature}"
        )

    profiles_df = features_df.groupBy("asset").agg(
        F.count("*").alias("n_bars"), *map(robust_stats, FEATURES)
    )
    return profiles_df.filter(F.col("n_bars") >= min_bars)


def score_bars(
    features_df: DataFrame, profiles_df: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each bar by the L2 norm of its robust z-scores, or null if its asset has no profile."""

    def z_score(feature: str) -> Column:
        stats = F.col(f"usual_{feature}")
        return (F.col(feature) - stats["centre"]) / stats["spread"]

    def labelled_abs_z_score(feature: str) -> Column:
        return F.struct(
            F.abs(f"{feature}_z").alias("size"), F.lit(feature).alias("trait")
        )

    z_scores = {f"{feature}_z": z_score(feature) for feature in FEATURES}
    distance = F.hypot(F.zeroifnull("return_z"), F.hypot("range_z", "volume_z"))
    max_deviation = F.greatest(*map(labelled_abs_z_score, FEATURES))
    return (
        features_df.join(profiles_df, "asset", "left")
        .withColumns(z_scores)
        .select(
            "asset",
            "timestamp",
            *z_scores,
            distance.alias("score"),
            F.when(distance.isNotNull(), max_deviation["trait"]).alias("oddest_trait"),
            F.coalesce(distance > threshold, F.lit(False)).alias("is_anomaly"),
        )
    )


def find_anomalies(silver: DataFrame) -> DataFrame:
    """Score each OHLC-consistent bar against a profile fitted to its asset's history."""
    features_df = materialise(compute_bar_features(silver))
    # Materialise the profiles so Spark knows their size and can broadcast them or split skewed partitions.
    return score_bars(features_df, materialise(fit_profiles(features_df)))


def bar_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each bar in `silver_bars` for anomalies in return, range and volume."""
    return find_anomalies(read_dataset(spark, inputs, "silver_bars"))
