"""Exact similarity search for one asset's latest price pattern across all price histories."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ticklake.market.lead import LEAD_ASSET
from ticklake.operators.bars import clean_bars
from ticklake.operators.lookback import with_lookback
from ticklake.operators.running import number_bars
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import create_empty_df
from ticklake.sources.storage import materialise

MATCHES_SCHEMA = """asset string, n_candidates bigint, correlation double, start_at timestamp,
    end_at timestamp, next_return double"""


def find_best_matching_windows(
    silver: DataFrame, lead: str = LEAD_ASSET, length: int = 30
) -> DataFrame:
    """For each asset, find the window most correlated with the lead asset's latest window.

    A window is `length` consecutive bars with non-constant prices. Candidates must end before the
    lead's window starts, and ties are broken by recency. `next_return` is the forward return over
    the following `length` bars.
    """
    bars = materialise(number_bars(clean_bars(silver, "price")))
    price_cols = [f"price_{n}" for n in range(length)]
    lead_windows = _sliding_windows(
        bars.filter(F.col("asset") == lead), price_cols
    ).orderBy(F.desc("bar_no"))
    pattern = lead_windows.select(F.unix_micros("start_at"), *price_cols).first()
    if pattern is None:
        return create_empty_df(silver.sparkSession, MATCHES_SCHEMA)

    start_micros, *pattern_prices = pattern
    correlation = _correlation(price_cols, np.array(pattern_prices)).alias(
        "correlation"
    )
    match = F.struct(
        correlation, "start_at", F.col("timestamp").alias("end_at"), "bar_no", "price"
    )
    best_matches = (
        _sliding_windows(
            bars.filter(F.unix_micros("timestamp") < start_micros), price_cols
        )
        .groupBy("asset")
        .agg(F.count("*").alias("n_candidates"), F.max(match).alias("match"))
        .select("asset", "n_candidates", "match.*")
    )
    future_prices = bars.select("asset", F.col("bar_no") - length, "price").toDF(
        "asset", "bar_no", "later"
    )
    return (
        best_matches.join(future_prices, ["asset", "bar_no"], "left")
        .withColumn("next_return", F.col("later") / F.col("price") - 1)
        .drop("bar_no", "price", "later")
    )


def _sliding_windows(bars: DataFrame, price_cols: list[str]) -> DataFrame:
    """Return the last bar of each full, non-constant window, adding `start_at` and `price_cols`."""
    lookback = len(price_cols) - 1

    def add_lag_columns(chunks: DataFrame, window: WindowSpec) -> DataFrame:
        lags = {
            name: F.lag("price", lookback - n).over(window)
            for n, name in enumerate(price_cols)
        }
        return chunks.withColumns(
            {**lags, "start_at": F.lag("timestamp", lookback).over(window)}
        )

    has_variance = F.least(*price_cols) < F.greatest(*price_cols)
    return with_lookback(bars, lookback, add_lag_columns).filter(
        (F.col("bar_no") > lookback) & has_variance
    )


def _correlation(price_cols: list[str], pattern: np.ndarray) -> Column:
    """Return the Pearson correlation between a window's prices and `pattern`.

    Prices are normalised to the window's last price to preserve precision in narrow ranges.
    """
    weights = (pattern - pattern[-1]) / pattern.max()
    weights = (weights - weights.mean()) / np.linalg.norm(weights - weights.mean())
    deltas = [(F.col(name) - F.col("price")) / F.col("price") for name in price_cols]
    centred_sum_sq = sum(delta * delta for delta in deltas) - sum(deltas) ** 2 / len(
        deltas
    )
    dot_product = sum(delta * weight for delta, weight in zip(deltas, weights.tolist()))
    return F.least(
        F.nanvl(dot_product / F.sqrt(centred_sum_sq), F.lit(0.0)), F.lit(1.0)
    )


def similar_price_patterns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each asset's best match for the lead asset's latest 30 bars, with its forward return."""
    return find_best_matching_windows(read_dataset(spark, inputs, "silver_bars"))
