"""Data skew tests: work must be distributed across tasks even if all bars belong to one asset."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE, utc_date
from ticklake.market.indicators import macd, price_bands, relative_strength
from ticklake.market.resampling import fill_minutes
from ticklake.market.returns import compute_price_paths
from ticklake.market.volume import trailing
from ticklake.operators.records import with_day_partitions
from ticklake.quality.prices import frozen_stretches

N_BARS = 120_000


@pytest.fixture(scope="module")
def numbers(spark) -> DataFrame:
    session = spark.newSession()
    # AQE would otherwise coalesce these small partitions and hide the row distribution.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(N_BARS).withColumn("asset", F.lit("BUSY"))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    # Hash all columns so Spark cannot prune the computations under test.
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    row_counts = [n_rows for _, n_rows, _ in partition_stats]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    "operator",
    [fill_minutes, frozen_stretches, macd, price_bands, relative_strength, trailing],
)
def test_long_bar_series_is_split_across_partitions(numbers, operator):
    bars_df = numbers.select(
        "asset",
        F.timestamp_seconds(F.col("id") * MINUTE).alias("timestamp"),
        (2 + F.sin(F.floor(F.col("id") / 7))).alias("price"),
        F.lit(1.0).alias("volume"),
    )
    assert (
        max_partition_share(
            operator(with_day_partitions(bars_df, utc_date("timestamp")))
        )
        < 1 / 3
    )


def test_single_day_of_dense_steps_is_split_across_partitions(numbers):
    steps_df = numbers.withColumns(
        {
            "step_at": F.timestamp_millis(F.col("id") * 500),
            "step_return": F.sin("id") / 100,
        }
    )
    assert max_partition_share(compute_price_paths(steps_df)) < 1 / 3
