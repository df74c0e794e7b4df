"""Resample bars to longer candles, a forward-filled minute grid, or volume buckets."""

import logging
from collections.abc import Sequence
from decimal import Decimal
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE, MINUTES_PER_DAY, floor_time, shift_time
from ticklake.operators.bars import clean_bars, get_period_closes, filter_valid_rows
from ticklake.operators.running import with_running_totals, running_sum, with_next_time
from ticklake.schemas import VOLUME_DECIMALS
from ticklake.sources.datasets import Inputs, read_dataset

log = logging.getLogger(__name__)

# Cap on the volume a single bar can contribute to the exact decimal running total.
_MAX_COUNTABLE_VOLUME = Decimal(10**25)


def candles(silver: DataFrame, widths: Sequence[int] = (5, 15, 60, 1440)) -> DataFrame:
    """Aggregate OHLCV bars into candles of each width in minutes, aligned to UTC midnight.

    Highs and lows come from the bars' high and low columns. Bars are pre-aggregated once at the
    greatest common divisor of the widths, then rolled up to each width.
    """
    if any(width < 1 or MINUTES_PER_DAY % width for width in widths):
        raise ValueError(f"candle widths must divide a day, got {widths}")
    ohlcv_aggs = [
        F.min_by("price_open", "timestamp").alias("price_open"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.max_by("price_close", "timestamp").alias("price_close"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    ]
    bars = clean_bars(
        silver, "price", "volume", "price_open", "price_high", "price_low"
    )
    base_candles = (
        bars.withColumns({"price_close": F.col("price"), "n_bars": F.lit(1)})
        .groupBy("asset", floor_time("timestamp", gcd(*widths) * MINUTE).alias("start"))
        .agg(*ohlcv_aggs)
        .withColumnRenamed("start", "timestamp")
    )
    bucket_start = floor_time("timestamp", F.col("width_minutes") * MINUTE)
    return (
        base_candles.withColumn("width_minutes", F.explode(F.lit(sorted(set(widths)))))
        .groupBy("asset", "width_minutes", bucket_start.alias("bucket_start"))
        .agg(*ohlcv_aggs)
    )


def fill_minutes(silver: DataFrame, max_age: int = 15) -> DataFrame:
    """Return each minute's last close, forward-filling gaps for up to `max_age` minutes."""
    closes = get_period_closes(silver, floor_time("timestamp", MINUTE).alias("minute"))
    gap_minutes = (F.unix_seconds("next_at") - F.unix_seconds("minute")) / MINUTE - 1
    ages = F.sequence(F.lit(0), F.least(gap_minutes, F.lit(max_age)).cast("int"))
    return (
        with_next_time(closes, "minute")
        .withColumn("age_minutes", F.explode(ages))
        .withColumn("minute", shift_time("minute", F.col("age_minutes") * MINUTE))
        .select("asset", "minute", "price", "age_minutes")
    )


def resample_by_volume(silver: DataFrame, bucket_volume: int = 1_000_000) -> DataFrame:
    """Bucket each asset's bars by their preceding cumulative volume, in units of `bucket_volume`.

    Bars are never split, so a large one skips bucket numbers. Volumes are summed as exact decimals.
    Bars whose bucket number overflows a long get a null bucket, and a warning lists their assets.
    """
    capped_volume = F.least("volume", F.lit(float(_MAX_COUNTABLE_VOLUME)))
    decimal_volume = capped_volume.cast(f"decimal(28, {VOLUME_DECIMALS})")
    bars = clean_bars(silver, "price", "volume").withColumns(
        {"volume": decimal_volume, "excess": F.col("volume") - capped_volume}
    )
    prior_volume = F.zeroifnull("traded_before")
    limit = min(_MAX_COUNTABLE_VOLUME, Decimal(2**63 * bucket_volume))
    is_in_range = prior_volume < limit
    bucket = F.when(
        is_in_range, F.call_function("div", prior_volume, F.lit(bucket_volume))
    )
    buckets = (
        with_running_totals(bars, {"traded_before": running_sum("volume").before()})
        .groupBy("asset", bucket.alias("bucket"))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min_by("price", "timestamp").alias("first_price"),
            F.max_by("price", "timestamp").alias("last_price"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            (F.sum("volume").cast("double") + F.sum("excess")).alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )
    # A single table-wide sum rules out overflow for all but extreme volumes.
    (total_volume,) = (
        filter_valid_rows(silver, "volume").agg(F.zeroifnull(F.sum("volume"))).first()
    )
    if total_volume > limit / 2:
        _warn_of_overflow(buckets.filter(F.isnull("bucket")).select("asset"))
    return buckets


def _warn_of_overflow(assets: DataFrame, sample_size: int = 20) -> None:
    if sample := [asset for (asset,) in assets.orderBy("asset").take(sample_size)]:
        log.warning(
            "bucket numbers overflow for %d asset(s), first %s", assets.count(), sample
        )


def resampled_candles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample `silver_bars` to 5-minute, 15-minute, hourly and daily candles."""
    return candles(read_dataset(spark, inputs, "silver_bars"))


def filled_minute_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample `silver_bars` closes to a minute grid, forward-filling for up to 15 minutes."""
    return fill_minutes(read_dataset(spark, inputs, "silver_bars"))


def volume_bars(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample `silver_bars` to one volume bar per million units traded."""
    return resample_by_volume(read_dataset(spark, inputs, "silver_bars"))
