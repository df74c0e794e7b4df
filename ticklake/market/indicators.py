"""Trend indicators over each asset's full history, with no reset at gaps or day boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ticklake.operators.bars import clean_bars
from ticklake.operators.lookback import with_lookback
from ticklake.operators.running import (
    with_running_totals,
    number_bars,
    running_max,
    with_previous_price,
)
from ticklake.operators.smoothing import (
    Smoothing,
    exponential_moving_average,
    with_smoothed_levels,
)
from ticklake.sources.datasets import Inputs, read_dataset


def price_bands(
    silver: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the `length`-bar mean close +/- `deviations` standard deviations."""

    def add_rolling_stats(bars: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - length, 0)
        return bars.withColumns(
            {
                "mean": F.avg("price").over(frame),
                "spread": F.stddev_pop("price").over(frame),
            }
        )

    # For constant prices the mean picks up rounding error, but the standard deviation is exactly 0.
    mean = F.when(F.col("spread") == 0, F.col("price")).otherwise(F.col("mean"))
    moving_avg = F.when(F.col("bar_no") >= length, mean)
    return with_lookback(
        number_bars(clean_bars(silver, "price")), length - 1, add_rolling_stats
    ).select(
        "asset",
        "timestamp",
        "price",
        moving_avg.alias("moving_avg"),
        (moving_avg + deviations * F.col("spread")).alias("upper_band"),
        (moving_avg - deviations * F.col("spread")).alias("lower_band"),
    )


def macd(
    silver: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    An EMA of an EMA is a fixed linear combination of the two single EMAs of the close, so the
    signal line needs no second pass over the series.
    """
    if signal in (fast, slow):
        raise ValueError("the signal's span must differ from the other two")
    emas = {
        f"ema_{span}": exponential_moving_average("price", span)
        for span in (fast, slow, signal)
    }

    def signal_component(span: int) -> Column:
        """Return the signal-span EMA of `ema_<span>`, omitting a term common to both spans."""
        return (
            (F.col(f"ema_{span}") - F.col(f"ema_{signal}"))
            * (span - 1)
            / (span - signal)
        )

    return with_smoothed_levels(number_bars(clean_bars(silver, "price")), emas).select(
        "asset",
        "timestamp",
        f"ema_{fast}",
        f"ema_{slow}",
        (F.col(f"ema_{fast}") - F.col(f"ema_{slow}")).alias("macd"),
        (signal_component(fast) - signal_component(slow)).alias("macd_signal"),
    )


def relative_strength(silver: DataFrame, period: int = 14) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, defaulting to 50 until the price first changes.

    Average gain and loss are seeded with the simple mean of the first `period` changes, so warm-up
    bars are dropped. Flat bars decay both averages equally and would eventually underflow a double,
    so the previous RSI is forward-filled over them.
    """
    decay = (period - 1) / period
    seed_bar_no = period + 1
    # Scale up the warm-up changes to offset the decay applied to them by the first output row.
    warmup_scale = F.pow(decay, F.least(F.col("bar_no") - seed_bar_no, F.lit(0)))

    def smooth_positive_part(change: Column) -> Smoothing:
        return Smoothing(F.greatest(change, F.lit(0.0)) / period * warmup_scale, decay)

    change = F.col("price") - F.col("previous.price")
    bars = with_previous_price(clean_bars(silver, "price")).select(
        "asset", "timestamp", "bar_no", change.alias("change")
    )
    averages = {
        "gain": smooth_positive_part(F.col("change")),
        "loss": smooth_positive_part(-F.col("change")),
    }
    gain_ratio = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(0.5)
    )
    should_update = (F.col("change") != 0) | (F.col("bar_no") == seed_bar_no)
    rsi_update = F.when(
        should_update, F.struct("bar_no", (100 * gain_ratio).alias("rsi"))
    )
    rsi_updates = (
        with_smoothed_levels(bars, averages)
        .filter(F.col("bar_no") >= seed_bar_no)
        .select("asset", "timestamp", rsi_update.alias("reading"))
    )
    forward_filled = with_running_totals(
        rsi_updates, {"latest": running_max("reading")}
    )
    return forward_filled.select("asset", "timestamp", "latest.rsi")


def rolling_price_bands(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations for `silver_bars`."""
    return price_bands(read_dataset(spark, inputs, "silver_bars"))


def ema_macd(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs, MACD and 9-bar signal line for `silver_bars`."""
    return macd(read_dataset(spark, inputs, "silver_bars"))


def relative_strength_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the 14-bar relative strength index for each asset in `silver_bars`."""
    return relative_strength(read_dataset(spark, inputs, "silver_bars"))
