"""Audits of conflicting duplicate bars and the sensitivity of gold metrics to deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_finite, has_multiple_values
from ticklake.operators.records import BAR_KEY
from ticklake.schemas import BRONZE_NUMERIC_FIELDS
from ticklake.sources.datasets import Inputs, read_dataset

_BOUND_AGGS = {"least": F.min, "most": F.max}


def find_conflicting_duplicates(ticks: DataFrame) -> DataFrame:
    """Find bars with conflicting duplicates, where the record retained affects silver and gold.

    Each variant collects its snapshot timestamps. The size of that set is bounded by the number
    of snapshots for the date, not by the number of duplicates.
    """
    bar_keys = ["business_date", *BAR_KEY]
    # Spark sorts by these keys, so putting a price first short-circuits most comparisons.
    variants = ticks.groupBy(*BRONZE_NUMERIC_FIELDS, *bar_keys).agg(
        F.count("*").alias("copies"), F.collect_set("snapshot_at").alias("snapshots")
    )
    exploded = variants.select(
        "*", F.posexplode("snapshots").alias("nth", "snapshot_at")
    )
    # Count each variant only once, even if it appears in several snapshots.
    is_first_occurrence = F.col("nth") == 0
    finite_close = F.when(is_finite("price_close"), F.col("price_close"))
    snapshot_stats = exploded.groupBy(*bar_keys, "snapshot_at").agg(
        F.sum(F.when(is_first_occurrence, F.col("copies"))).alias("n_rows"),
        F.count_if(is_first_occurrence).alias("n_variants"),
        (F.count("*") > 1).alias("disagrees"),
        F.min(finite_close).alias("min_close"),
        F.max(finite_close).alias("max_close"),
    )
    return (
        snapshot_stats.groupBy(*bar_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_variants").alias("n_variants"),
            F.count("*").alias("n_snapshots"),
            F.bool_or("disagrees").alias("within_snapshot"),
            F.min("min_close").alias("min_close"),
            F.max("max_close").alias("max_close"),
        )
        .filter(F.col("n_variants") > 1)
    )


def compute_metric_bounds(ticks: DataFrame) -> DataFrame:
    """Compute lower and upper bounds of each daily metric across all deduplication outcomes.

    A lake that retains an arbitrary duplicate can only be validated against such bounds. They are
    unrounded, cover records with a finite close and volume, and are returned only for dates and
    assets with conflicting duplicates.
    """
    valid_ticks = ticks.filter(is_finite("price_close") & is_finite("volume_24h"))
    bar_bounds = valid_ticks.groupBy("business_date", *BAR_KEY).agg(
        (has_multiple_values("price_close") | has_multiple_values("volume_24h")).alias(
            "is_disputed"
        ),
        *(
            agg_fn("price_close").alias(f"{bound}_price")
            for bound, agg_fn in _BOUND_AGGS.items()
        ),
        *(
            agg_fn("volume_24h").alias(f"{bound}_volume")
            for bound, agg_fn in _BOUND_AGGS.items()
        ),
    )
    # Every metric is non-decreasing in each bar's value, so per-bar bounds give the daily bounds.
    metrics = {
        "avg_price": (F.avg, "price"),
        "max_price": (F.max, "price"),
        "min_price": (F.min, "price"),
        "total_volume": (F.sum, "volume"),
    }
    daily_bounds = bar_bounds.groupBy(
        "business_date", F.col("asset_ticker").alias("asset")
    ).agg(
        F.count("*").alias("n_bars"),
        F.count_if("is_disputed").alias("n_disputed"),
        *(
            agg_fn(f"{bound}_{measure}").alias(f"{bound}_{name}")
            for name, (agg_fn, measure) in metrics.items()
            for bound in _BOUND_AGGS
        ),
    )
    return daily_bounds.filter(F.col("n_disputed") > 0)


def duplicate_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report bars in `bronze_ticks` that have conflicting duplicates."""
    return find_conflicting_duplicates(read_dataset(spark, inputs, "bronze_ticks"))


def duplicate_sensitivity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how much each gold metric can vary depending on how `bronze_ticks` is deduplicated."""
    return compute_metric_bounds(read_dataset(spark, inputs, "bronze_ticks"))
