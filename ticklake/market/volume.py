"""Trading volume metrics: VWAP and TWAP, turnover share, rolling volume and hourly profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import add_present, magnitude_band
from ticklake.functions.times import (
    DAY,
    floor_time,
    shift_time,
    time_bucket_index,
    utc_date,
    utc_hour,
)
from ticklake.operators.bars import clean_bars
from ticklake.operators.medians import median_of_ranked, rank_values
from ticklake.operators.running import with_running_totals, running_count, running_sum
from ticklake.sources.datasets import Inputs, read_dataset


def compute_vwap_twap(silver: DataFrame) -> DataFrame:
    """Compute the daily volume-weighted and time-weighted average close for each asset.

    TWAP weights each close by the time until the next bar, or until midnight for the last bar.
    """
    daily_window = Window.partitionBy("asset", "bar_date").orderBy("timestamp")
    next_midnight = shift_time(floor_time("timestamp", DAY), DAY)
    valid_until = F.coalesce(F.lead("timestamp").over(daily_window), next_midnight)

    def weighted_avg_price(weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col("price") * F.col(weight_col)), F.sum(weight_col)
        )

    return (
        clean_bars(silver, "price", "volume")
        .withColumn("bar_date", utc_date("timestamp"))
        .withColumn(
            "stood_for", F.unix_micros(valid_until) - F.unix_micros("timestamp")
        )
        .groupBy("asset", "bar_date")
        .agg(
            F.count("*").alias("n_bars"),
            weighted_avg_price("volume").alias("vwap"),
            weighted_avg_price("stood_for").alias("twap"),
        )
    )


def compute_turnover_shares(silver: DataFrame) -> DataFrame:
    """Rank assets by daily turnover and compute their individual and cumulative market share.

    Each day's assets are bucketed by turnover magnitude, so no single task sorts the whole market.
    """
    turnover_df = (
        clean_bars(silver, "price", "volume")
        .groupBy(utc_date("timestamp").alias("bar_date"), "asset")
        .agg(F.sum(F.col("price") * F.col("volume")).alias("turnover"))
        .filter(F.col("turnover") > 0)
    )
    totals = {
        "rank": running_count(),
        "so_far": running_sum("turnover"),
        "market": running_sum("turnover").overall(),
    }
    order_by = [F.desc("turnover"), "asset"]
    ranked_df = with_running_totals(
        turnover_df, totals, ["bar_date"], order_by, block=-magnitude_band("turnover")
    )
    return ranked_df.select(
        *turnover_df.columns,
        F.col("rank").cast("int").alias("turnover_rank"),
        (F.col("turnover") / F.col("market")).alias("share"),
        (F.col("so_far") / F.col("market")).alias("cumulative_share"),
    )


def trailing(silver: DataFrame, seconds: int = DAY) -> DataFrame:
    """Compute the rolling bar count, volume, high and low over `(timestamp - seconds, timestamp]`.

    Spark re-aggregates a sliding frame for every row. To avoid that, time is split into buckets
    of the window length, and each bar is copied into the next bucket at its expiry time. A bar's
    window is then its bucket's bars up to and including itself, plus the unexpired copies. This
    takes two running aggregates, runs in linear time and needs no subtraction.
    """
    events_df = (
        clean_bars(silver, "price", "volume")
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "at", shift_time("timestamp", F.col("is_echo").cast("int") * seconds)
        )
        .withColumn("slot", time_bucket_index("at", seconds))
    )
    bucket_window = Window.partitionBy("asset", "slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = bucket_window.orderBy("at")
    desc_window = bucket_window.orderBy(F.desc("at"), "is_echo")

    def rolling_agg(agg_fn, value_col: str, combine_fn) -> Column:
        current_bucket = agg_fn(F.when(~F.col("is_echo"), F.col(value_col))).over(
            asc_window
        )
        unexpired = agg_fn(F.when(F.col("is_echo"), F.col(value_col))).over(desc_window)
        return combine_fn(current_bucket, unexpired)

    rolling_df = events_df.select(
        "asset",
        "timestamp",
        "is_echo",
        rolling_agg(F.count, "price", add_present).alias("n_bars"),
        rolling_agg(F.sum, "volume", add_present).alias("trailing_volume"),
        rolling_agg(F.max, "price", F.greatest).alias("trailing_high"),
        rolling_agg(F.min, "price", F.least).alias("trailing_low"),
    )
    return rolling_df.filter(~F.col("is_echo")).drop("is_echo")


def compute_hourly_profile(silver: DataFrame) -> DataFrame:
    """Compute the bar count, total and median volume, and volume share per asset and UTC hour."""
    group_keys = ["asset", "hour_of_day"]
    bars = clean_bars(silver, "price", "volume").withColumn(
        "hour_of_day", utc_hour("timestamp")
    )
    ranked_df = rank_values(bars, group_keys, "volume")
    hourly_df = ranked_df.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_bars"),
        F.sum(F.col("volume") * F.col("n_rows")).alias("total_volume"),
        median_of_ranked("volume").alias("median_volume"),
    )
    asset_volume = F.sum("total_volume").over(Window.partitionBy("asset"))
    return hourly_df.withColumn(
        "volume_share", F.try_divide("total_volume", asset_volume)
    )


def daily_vwap_twap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily VWAP and TWAP, for comparison with the gold layer's unweighted mean."""
    return compute_vwap_twap(read_dataset(spark, inputs, "silver_bars"))


def daily_market_share(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each asset's daily turnover rank and market share from `silver_bars`."""
    return compute_turnover_shares(read_dataset(spark, inputs, "silver_bars"))


def rolling_24h_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the rolling 24-hour volume, high and low per bar; source volume covers only one bar."""
    return trailing(read_dataset(spark, inputs, "silver_bars"))


def intraday_volume_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the volume distribution by hour of day for each asset in `silver_bars`."""
    return compute_hourly_profile(read_dataset(spark, inputs, "silver_bars"))
