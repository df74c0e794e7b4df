"""The five gold metrics, built from partial aggregates that can be merged before rounding.

Price metrics use the close only, not the bar's high or low. Nulls are ignored. NaN sorts highest
and propagates through means and sums. The tick count excludes rows with an unparseable timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numbers import EXACT_SUM_TYPE, exact_sum, merge_sums, round_sum
from ticklake.schemas import DAY_COLUMNS, PRICE_DECIMALS, VOLUME_DECIMALS

TOTALS_SCHEMA = f"""price_sum {EXACT_SUM_TYPE}, n_prices bigint, highest double, lowest double,
    volume_sum {EXACT_SUM_TYPE}, n_ticks bigint"""


def build_total_aggs() -> list[Column]:
    """Return expressions that aggregate silver rows into mergeable totals."""
    return [
        exact_sum("price").alias("price_sum"),
        F.count("price").alias("n_prices"),
        F.max("price").alias("highest"),
        F.min("price").alias("lowest"),
        exact_sum("volume").alias("volume_sum"),
        F.count("timestamp").alias("n_ticks"),
    ]


def build_merge_aggs() -> list[Column]:
    """Return expressions that merge the `build_total_aggs` results of several groups."""
    return [
        merge_sums("price_sum").alias("price_sum"),
        F.sum("n_prices").alias("n_prices"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
        merge_sums("volume_sum").alias("volume_sum"),
        F.sum("n_ticks").alias("n_ticks"),
    ]


def build_metric_columns() -> list[Column]:
    """Return the published metric columns, derived from `build_total_aggs` results."""
    return [
        round_sum("price_sum", PRICE_DECIMALS, F.col("n_prices")).alias(
            "avg_daily_price"
        ),
        F.col("highest").alias("max_daily_price"),
        F.col("lowest").alias("min_daily_price"),
        round_sum("volume_sum", VOLUME_DECIMALS).alias("total_daily_volume"),
        F.col("n_ticks").alias("total_ticks_processed"),
    ]


def summarise_days(silver: DataFrame) -> DataFrame:
    """Aggregate silver to gold, with one row per business date and asset."""
    daily_totals = silver.groupBy("asset", *DAY_COLUMNS).agg(*build_total_aggs())
    return daily_totals.select("asset", *build_metric_columns(), *DAY_COLUMNS)
