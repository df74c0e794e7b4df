"""Approximate aggregates over raw records. Each group shuffles a fixed-size sketch, not rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_finite
from ticklake.operators.records import BAR_KEY
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import ParquetTable

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14

# Tracking this many tickers keeps the count error below 0.1% of the day's rows.
TRACKED_TICKERS = 4_000

DAY_SKETCHES_SCHEMA = "n_rows bigint, bars binary, assets binary, business_date date"


def estimate_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of each ticker's finite closes and volumes."""
    unpivoted = ticks.unpivot(
        "asset_ticker", ["price_close", "volume_24h"], "measure", "value"
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivoted.filter(F.isnotnull("asset_ticker") & is_finite("value"))
        .groupBy("asset_ticker", "measure")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def write_day_sketches(ticks: DataFrame, target: Location) -> ParquetTable:
    """Write HyperLogLog sketches of each date's bars and assets, overwriting its partition."""
    table = ParquetTable(target, DAY_SKETCHES_SCHEMA, partition_by=["business_date"])
    table.overwrite(
        ticks.dropna(subset=list(BAR_KEY))
        .groupBy("business_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), REGISTER_BITS).alias("bars"),
            F.hll_sketch_agg(F.xxhash64("asset_ticker"), REGISTER_BITS).alias("assets"),
        )
    )
    return table


def estimate_distinct_counts(day_sketches: DataFrame) -> DataFrame:
    """Estimate distinct bars and assets per day, per week and overall by merging daily sketches."""

    def build_period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("start"))

    periods = F.array(
        build_period("day", F.col("business_date")),
        build_period("week", F.trunc("business_date", "week")),
        build_period("all", F.lit(None).cast("date")),
    )
    return (
        day_sketches.select("*", F.inline(periods))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("business_date")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
            F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("approx_assets"),
        )
        .drop("start")
    )


def find_heavy_hitters(ticks: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Find tickers estimated to account for at least `min_share` of a business date's records.

    The default includes every ticker with at least 2% of the records and none with under 1.5%.
    """
    # Request twice as many tickers as could reach `min_share`, so top-k truncation drops none.
    n_candidates = math.ceil(2 / min_share)
    candidates = F.call_function(
        "approx_top_k",
        F.col("asset_ticker"),
        F.lit(n_candidates),
        F.lit(TRACKED_TICKERS),
    )
    daily_top_k = (
        ticks.filter(F.isnotnull("asset_ticker"))
        .groupBy("business_date")
        .agg(candidates.alias("candidates"), F.count("*").alias("day_rows"))
    )
    return daily_top_k.select(
        "business_date",
        F.inline("candidates").alias("asset_ticker", "approx_rows"),
        "day_rows",
    ).filter(F.col("approx_rows") >= min_share * F.col("day_rows"))


def approx_price_volume_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report approximate close and volume quantiles per ticker, for setting validation limits."""
    return estimate_quantiles(read_dataset(spark, inputs, "bronze_ticks"))


def approx_distinct_bars(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report rows and estimated distinct bars per day, week and overall, to measure duplication."""
    ticks = read_dataset(spark, inputs, "bronze_ticks")
    return estimate_distinct_counts(
        write_day_sketches(ticks, create_workspace(spark) / "sketches").read()
    )


def frequent_tickers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each day's most frequent tickers with their approximate record counts."""
    return find_heavy_hitters(read_dataset(spark, inputs, "bronze_ticks"))
