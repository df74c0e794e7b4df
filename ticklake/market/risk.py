"""Risk metrics: realized volatility, maximum drawdown and value at risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.times import utc_date
from ticklake.operators.bars import clean_bars, compute_daily_returns
from ticklake.operators.running import with_running_totals, running_max
from ticklake.sources.datasets import Inputs, read_dataset


def compute_daily_volatility(silver: DataFrame) -> DataFrame:
    """Compute volatility per asset and UTC day as the root sum of squared intraday log returns."""
    day_window = Window.partitionBy("asset", "bar_date").orderBy("timestamp")
    log_return = F.col("log_return")
    return (
        clean_bars(silver, "price")
        .withColumn("bar_date", utc_date("timestamp"))
        .withColumn(
            "log_return", F.ln(F.col("price") / F.lag("price").over(day_window))
        )
        .filter(log_return.isNotNull())
        .groupBy("asset", "bar_date")
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def compute_max_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery timestamps.

    Bars are grouped into episodes by the most recent prior bar at the running peak. An episode
    contains the bars below that peak plus the recovery bar, so a single aggregation yields both
    the trough and the recovery.
    """
    negated_micros = (-F.unix_micros("timestamp")).alias("earliness")
    peaks = {
        "first_peak": running_max(F.struct("price", negated_micros)).before(),
        "last_peak": running_max(F.struct("price", "timestamp")).before(),
    }
    drawdown = 1 - F.col("price") / F.col("last_peak.price")
    episodes = (
        with_running_totals(clean_bars(silver, "price"), peaks)
        .groupBy(
            "asset",
            F.timestamp_micros(-F.col("first_peak.earliness")).alias("peak_at"),
            F.col("last_peak.timestamp").alias("left_at"),
        )
        .agg(
            F.max(
                F.when(drawdown > 0, F.struct(drawdown.alias("depth"), negated_micros))
            ).alias("trough"),
            F.min(F.when(drawdown <= 0, F.col("timestamp"))).alias("recovered_at"),
        )
    )
    worst_episode = F.max(
        F.when(F.isnotnull("trough"), F.struct("trough", "peak_at", "recovered_at"))
    )
    return episodes.groupBy("asset").agg(
        F.coalesce(worst_episode["trough"]["depth"], F.lit(0.0)).alias("max_drawdown"),
        worst_episode["peak_at"].alias("peak_at"),
        F.timestamp_micros(-worst_episode["trough"]["earliness"]).alias("trough_at"),
        worst_episode["recovered_at"].alias("recovered_at"),
    )


def compute_tail_losses(
    silver: DataFrame, confidence: int = 95, min_returns: int = 20
) -> DataFrame:
    """Compute each asset's historical daily VaR and expected shortfall at `confidence` percent."""
    asset_window = Window.partitionBy("asset")
    tail_size = F.ceil(F.col("n_returns") * (100 - confidence) / 100)
    min_tail_loss = -F.max("daily_return")
    return (
        compute_daily_returns(silver)
        .withColumn("n_returns", F.count("*").over(asset_window))
        .withColumn("place", F.row_number().over(asset_window.orderBy("daily_return")))
        .filter((F.col("n_returns") >= min_returns) & (F.col("place") <= tail_size))
        .groupBy("asset", "n_returns")
        .agg(
            min_tail_loss.alias(f"var_{confidence}"),
            F.greatest(-F.avg("daily_return"), min_tail_loss).alias(
                "expected_shortfall"
            ),
        )
    )


def realized_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each asset's daily realized volatility (not annualised) from `silver_bars`."""
    return compute_daily_volatility(read_dataset(spark, inputs, "silver_bars"))


def max_drawdown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each asset's maximum drawdown from `silver_bars`, with peak, trough and recovery."""
    return compute_max_drawdowns(read_dataset(spark, inputs, "silver_bars"))


def value_at_risk(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each asset's historical one-day 95% value at risk and expected shortfall."""
    return compute_tail_losses(read_dataset(spark, inputs, "silver_bars"))
