"""Momentum portfolios rebalanced daily on trailing returns, ignoring transaction costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import magnitude_band
from ticklake.functions.times import utc_date
from ticklake.operators.bars import get_period_closes
from ticklake.operators.running import with_running_totals, running_count
from ticklake.sources.datasets import Inputs, read_dataset


def build_momentum_portfolios(
    silver: DataFrame, n_portfolios: int = 5, lookback: int = 7
) -> DataFrame:
    """Assign each date's assets to quantile portfolios by ascending `lookback`-day return.

    Reports each portfolio's mean next-day return, turnover (the fraction of new constituents)
    and cumulative growth. The ranking for a single date is distributed across tasks.
    """
    asset_window = Window.partitionBy("asset").orderBy(F.unix_date("formed_on"))
    past_price, next_price = (
        F.max("price").over(asset_window.rangeBetween(n, n)) for n in (-lookback, 1)
    )
    candidates = (
        get_period_closes(silver, utc_date("timestamp").alias("formed_on"))
        .withColumns(
            {"past": F.col("price") / past_price, "next": next_price / F.col("price")}
        )
        .filter(F.isnotnull("past"))
        .drop("price")
    )
    rank_aggs = {"rank": running_count(), "n_ranked": running_count().overall()}
    ranked = with_running_totals(
        candidates,
        rank_aggs,
        ["formed_on"],
        ["past", "asset"],
        magnitude_band("past", 256),
    )
    portfolio = 1 + F.call_function(
        "div", n_portfolios * (F.col("rank") - 1), F.col("n_ranked")
    )
    is_retained = (
        F.max("portfolio")
        .over(asset_window.rangeBetween(-1, -1))
        .eqNullSafe(F.col("portfolio"))
    )
    cumulative_window = Window.partitionBy("portfolio").orderBy("formed_on")
    return (
        ranked.withColumn("portfolio", portfolio.cast("int"))
        .withColumn("is_new", ~is_retained)
        .groupBy("formed_on", "portfolio")
        .agg(
            F.count("*").alias("n_assets"),
            F.count("next").alias("n_priced"),
            (F.avg("next") - 1).alias("next_return"),
            (F.count_if("is_new") / F.count("*")).alias("turnover"),
        )
        .withColumn(
            "growth", F.product(1 + F.zeroifnull("next_return")).over(cumulative_window)
        )
    )


def momentum_portfolios(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build daily quintile portfolios on trailing 7-day returns to measure the momentum effect."""
    return build_momentum_portfolios(read_dataset(spark, inputs, "silver_bars"))
