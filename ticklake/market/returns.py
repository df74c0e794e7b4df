"""Compounded price paths, an equal-weighted market index and daily top movers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_finite
from ticklake.functions.times import MINUTE, time_bucket_index
from ticklake.operators.bars import compute_daily_returns
from ticklake.operators.running import with_running_totals, running_max, running_product
from ticklake.sources.datasets import Inputs, read_dataset

BASE_LEVEL = 100.0


def compute_price_paths(
    steps: DataFrame, base: float = BASE_LEVEL, block_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compound `step_return` from `base` to get each asset's price at every timestamp.

    A null or non-finite return leaves the price unchanged. After a return of -1 the price stays at
    zero, even if the product overflows elsewhere. Unlike bars, steps can have sub-second spacing,
    so each asset's series is partitioned into blocks of `block_seconds`.
    """
    factor = 1 + F.when(is_finite("step_return"), F.col("step_return")).otherwise(0)
    step_factors = (
        steps.filter(F.isnotnull("asset") & F.isnotnull("step_at"))
        .groupBy("asset", "step_at")
        .agg(
            F.count("*").alias("n_steps"),
            F.product(factor).alias("factor"),
            F.bool_or(factor == 0).alias("wipes_out"),
        )
    )
    totals = {
        "growth": running_product("factor"),
        "wiped_out": running_max("wipes_out"),
    }
    price = F.when(F.col("wiped_out"), 0.0).otherwise(base * F.col("growth"))
    paths = with_running_totals(
        step_factors,
        totals,
        order=["step_at"],
        block=time_bucket_index("step_at", block_seconds),
    )
    return paths.select("asset", "step_at", "n_steps", price.alias("price"))


def compute_equal_weight_index(
    silver: DataFrame, base: float = BASE_LEVEL
) -> DataFrame:
    """Compound the mean daily return of all assets from `base`, with advance/decline counts."""
    returns = compute_daily_returns(silver)
    daily_stats = returns.groupBy("bar_date").agg(
        F.count("*").alias("n_assets"),
        F.count_if(F.col("daily_return") > 0).alias("n_up"),
        F.count_if(F.col("daily_return") < 0).alias("n_down"),
        F.avg("daily_return").alias("mean_return"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    growth = F.product(1 + F.col("mean_return")).over(Window.orderBy("bar_date"))
    return daily_stats.withColumn("index_level", base * growth)


def find_top_movers(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local `top_n`."""
    side = F.when(F.col("daily_return") > 0, "gainer").otherwise("loser")
    abs_return = F.abs("daily_return")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        abs_return.desc(), "asset"
    )
    return (
        compute_daily_returns(silver)
        .filter(F.col("daily_return") != 0)
        .withColumn("side", side)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("bar_date", "side", "place", "asset", "daily_close", "daily_return")
    )


def compound_returns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a base-100 price path for each asset in `step_returns`, which has no prices."""
    return compute_price_paths(read_dataset(spark, inputs, "step_returns"))


def market_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute an equal-weighted index of the assets in `silver_bars`."""
    return compute_equal_weight_index(read_dataset(spark, inputs, "silver_bars"))


def daily_top_movers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each day's top five gainers and losers in `silver_bars` by close-to-close return."""
    return find_top_movers(read_dataset(spark, inputs, "silver_bars"))
