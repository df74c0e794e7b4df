"""Anomaly detection for close prices: stale runs, outliers and discontinuities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.times import DAY, MINUTE, shift_time, time_bucket_index
from ticklake.operators.bars import clean_bars
from ticklake.operators.running import with_previous_price
from ticklake.operators.runs import merge_runs
from ticklake.sources.datasets import Inputs, read_dataset

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826


def frozen_stretches(silver: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` bars with the same close, even across gaps and midnight."""
    bars = clean_bars(silver, "price").withColumns(
        {
            "first_at": F.col("timestamp"),
            "last_at": F.col("timestamp"),
            "n_rows": F.lit(1),
        }
    )
    runs = merge_runs(
        bars, lambda run: run["price"] == F.col("price"), ["price"], min_bars
    )
    return runs.select(
        "asset",
        F.col("first_at").alias("run_start"),
        F.col("last_at").alias("run_end"),
        F.col("n_rows").alias("n_bars"),
        "price",
    )


def find_spikes(
    silver: DataFrame, threshold: float = 5.0, min_bars: int = 10
) -> DataFrame:
    """Find closes whose absolute robust z-score, per asset and UTC day, exceeds `threshold`.

    Days with fewer than `min_bars` bars or a zero MAD (most closes equal) are skipped. One day of
    clean bars is small enough for Spark's in-memory median.
    """
    day_window = Window.partitionBy("asset", "day_no")
    deviation = F.col("price") - F.col("median_price")
    return (
        clean_bars(silver, "price")
        .withColumn("day_no", time_bucket_index("timestamp", DAY))
        .withColumn("median_price", F.percentile("price", 0.5).over(day_window))
        .withColumn("n_bars", F.count("*").over(day_window))
        .filter(F.col("n_bars") >= min_bars)
        .withColumn("mad", F.percentile(F.abs(deviation), 0.5).over(day_window))
        .withColumn("robust_z", F.try_divide(deviation, MAD_TO_STDDEV * F.col("mad")))
        .filter(F.abs("robust_z") > threshold)
        .select("asset", "timestamp", "price", "median_price", "mad", "robust_z")
    )


def find_price_discontinuities(
    silver: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Find bars whose open deviates from the previous close by more than `tolerance`.

    Only bars at most one minute apart are compared. Prices from a single source are continuous,
    so a discontinuity indicates a bad value or that deduplication mixed two sources, for example
    when a ticker is listed twice.
    """
    previous_close = F.col("previous.price")
    return (
        with_previous_price(clean_bars(silver, "price", "price_open"))
        .filter(F.col("timestamp") <= shift_time("previous.timestamp", MINUTE))
        .select(
            "asset",
            "timestamp",
            previous_close.alias("previous_close"),
            "price_open",
            (F.col("price_open") / previous_close - 1).alias("opening_gap"),
        )
        .filter(F.abs("opening_gap") > tolerance)
    )


def price_continuity_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report bars in `silver_bars` whose open deviates from the previous bar's close."""
    return find_price_discontinuities(read_dataset(spark, inputs, "silver_bars"))


def stale_price_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report runs of unchanged closes in `silver_bars`, which suggest a stale source."""
    return frozen_stretches(read_dataset(spark, inputs, "silver_bars"))


def price_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report outliers in `silver_bars` that would distort the max, min and mean close in gold."""
    return find_spikes(read_dataset(spark, inputs, "silver_bars"))
