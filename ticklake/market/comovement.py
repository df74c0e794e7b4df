"""Pairs and groups of assets with correlated daily returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.bars import compute_daily_returns
from ticklake.operators.components import find_connected_components
from ticklake.operators.correlation import CorrelationSearch, build_return_series
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

DEFAULT_CORRELATION_SEARCH = CorrelationSearch(min_days=20, min_correlation=0.8)


def find_correlated_pairs(
    silver: DataFrame, search: CorrelationSearch = DEFAULT_CORRELATION_SEARCH
) -> DataFrame:
    """Return all asset pairs whose daily returns meet the search thresholds; none are missed."""
    return search.pairs(
        build_return_series(compute_daily_returns(silver), search.min_days)
    )


def find_correlated_groups(
    silver: DataFrame, search: CorrelationSearch = DEFAULT_CORRELATION_SEARCH
) -> DataFrame:
    """Return the connected components of `find_correlated_pairs`, named after their first asset."""
    series = build_return_series(compute_daily_returns(silver), search.min_days)
    local_groups = materialise(search.local_groups(series))
    degrees = local_groups.groupBy("asset").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(
        local_groups, ("asset", "root")
    ).withColumnRenamed("node", "asset")
    # Materialise so the final join reads plain shuffles, which AQE can split for a skewed group.
    group_sizes = materialise(
        roots.groupBy(F.col("root").alias("group_id")).agg(
            F.count("*").alias("n_others")
        )
    )
    return (
        series.join(roots, "asset", "left")
        .join(degrees, "asset", "left")
        .withColumn("group_id", F.coalesce("root", "asset"))
        .join(group_sizes, "group_id", "left")
        .select(
            "asset",
            "group_id",
            (F.zeroifnull("n_others") + 1).alias("group_size"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )


def correlated_asset_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the asset pairs in `silver_bars` with a daily return correlation of at least 0.8."""
    return find_correlated_pairs(read_dataset(spark, inputs, "silver_bars"))


def comovement_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the groups of assets in `silver_bars` connected by highly correlated returns."""
    return find_correlated_groups(read_dataset(spark, inputs, "silver_bars"))
