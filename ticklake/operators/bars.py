"""Build clean price series from silver data, which is typed but not validated or deduplicated."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.functions.numbers import is_non_negative, is_positive
from ticklake.functions.times import utc_date


def filter_valid_rows(silver: DataFrame, *value_cols: str) -> DataFrame:
    """Keep rows with a non-null asset and timestamp and finite `value_cols` (prices > 0, volume >= 0)."""
    checks = [
        is_non_negative(name) if name == "volume" else is_positive(name)
        for name in value_cols
    ]
    return silver.filter(
        reduce(and_, checks, F.isnotnull("asset") & F.isnotnull("timestamp"))
    )


def clean_bars(silver: DataFrame, *value_cols: str) -> DataFrame:
    """Return valid bars with the given `value_cols`, deduplicated by asset and timestamp.

    Keep the row with the latest business date, breaking ties by the highest value of each column
    in order. Silver timestamps are whole seconds, so an asset has at most 86,400 bars per day
    after deduplication, however many were delivered.
    """
    latest_record = F.max(F.struct(business_date().alias("delivered"), *value_cols))
    bars = (
        filter_valid_rows(silver, *value_cols)
        .groupBy("timestamp", "asset")
        .agg(latest_record.alias("best"))
    )
    return bars.select("asset", "timestamp", *(f"best.{name}" for name in value_cols))


def get_period_closes(silver: DataFrame, period: Column) -> DataFrame:
    """Return the `price` of the last clean bar per asset and period, using a single aggregation."""
    last_bar = F.max(F.struct("timestamp", business_date().alias("delivered"), "price"))
    return (
        filter_valid_rows(silver, "price")
        .groupBy("asset", period)
        .agg(last_bar["price"].alias("price"))
    )


def compute_daily_returns(silver: DataFrame) -> DataFrame:
    """Compute each asset's simple close-to-close returns between consecutive calendar days.

    The result has at most one row per asset and UTC `bar_date`, which limits downstream skew.
    """
    closes_df = get_period_closes(silver, utc_date("timestamp").alias("bar_date"))
    asset_window = Window.partitionBy("asset").orderBy("bar_date")
    return (
        closes_df.withColumn(
            "before", F.lag(F.struct("bar_date", "price")).over(asset_window)
        )
        .filter(F.datediff("bar_date", "before.bar_date") == 1)
        .select(
            "asset",
            "bar_date",
            F.col("price").alias("daily_close"),
            (F.col("price") / F.col("before.price") - 1).alias("daily_return"),
        )
    )
