"""Exit outcomes for a long trade entered at each bar: profit target, stop loss or time limit.

Joining every bar to all bars in its holding period would be quadratic for a heavily traded asset.
Instead, a task takes one day of an asset plus the next day and advances all its trades together by
binary lifting, skipping ranges of halving length whose highs and lows trigger no exit.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import DAY, MICROS_PER_SECOND, time_bucket_index
from ticklake.operators.bars import clean_bars
from ticklake.operators.chunks import map_chunks
from ticklake.operators.partitioning import spread
from ticklake.sources.datasets import Inputs, read_dataset

_TRADE_COLUMN_TYPES = {
    "entry_micros": "bigint",
    "entry_price": "double",
    "exit_micros": "bigint",
    "exit_price": "double",
    "bars_held": "bigint",
}


def find_first_exits(
    silver: DataFrame,
    target: float = 1.02,
    stop: float = 0.99,
    limit_seconds: int = DAY,
) -> DataFrame:
    """Find each bar's exit: the first later close reaching `target` or `stop` times its price.

    If there is none within the time limit, the `outcome` is 'timeout' at the last bar within the
    limit, or 'no_bar' if no later bar falls within it.
    """
    time_bucket = time_bucket_index("timestamp", limit_seconds)
    bars = clean_bars(silver, "price").withColumn(
        "chunk", F.explode(F.array(time_bucket - 1, time_bucket))
    )
    bar = F.struct(F.unix_micros("timestamp").alias("micros"), "price")
    chunks = (
        spread(bars, "asset", "chunk")
        .groupBy("asset", "chunk")
        .agg(
            F.sort_array(F.collect_list(bar)).alias("bars"),
            F.min(time_bucket).alias("first_slot"),
        )
        .filter(F.col("first_slot") == F.col("chunk"))
        .select("asset", "chunk", "bars.micros", "bars.price")
    )
    simulate = partial(
        _simulate_trades, target, stop, limit_seconds * MICROS_PER_SECOND
    )
    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _TRADE_COLUMN_TYPES.items()
    )
    trades = map_chunks(chunks, simulate, schema).select(
        "asset", F.inline(F.arrays_zip(*_TRADE_COLUMN_TYPES))
    )

    has_exit = F.col("bars_held") > 0
    ratio = F.col("exit_price") / F.col("entry_price")
    outcome = (
        F.when(ratio >= target, "target")
        .when(ratio <= stop, "stop")
        .otherwise("timeout")
    )
    return trades.select(
        "asset",
        F.timestamp_micros("entry_micros").alias("entry_at"),
        "entry_price",
        F.when(has_exit, outcome).otherwise("no_bar").alias("outcome"),
        F.when(has_exit, F.timestamp_micros("exit_micros")).alias("exit_at"),
        F.when(has_exit, F.col("exit_price")).alias("exit_price"),
        "bars_held",
    )


def _simulate_trades(
    target: float, stop: float, limit_micros: int, chunk
) -> tuple[np.ndarray, ...]:
    times, prices = chunk.micros, chunk.price
    (entries,) = np.nonzero(times // limit_micros == chunk.chunk)
    timeout_indices = (
        np.searchsorted(times, times[entries] + limit_micros, side="right") - 1
    )

    # Sparse table of the max and min price over the 1, 2, 4, ... bars starting at each bar.
    sparse_table, width = [(1, prices, prices)], 1
    while 2 * width <= (timeout_indices - entries).max():
        _, highs, lows = sparse_table[-1]
        highs = np.maximum(highs[:-width], highs[width:])
        lows = np.minimum(lows[:-width], lows[width:])
        width *= 2
        sparse_table.append((width, highs, lows))

    held_until, entry_prices = entries.copy(), prices[entries]
    with np.errstate(over="ignore"):
        for width, highs, lows in reversed(sparse_table):
            high, low = (
                extrema.take(held_until + 1, mode="clip") / entry_prices
                for extrema in (highs, lows)
            )
            held_until += width * (
                (held_until + width <= timeout_indices) & (high < target) & (low > stop)
            )
    exits = np.minimum(held_until + 1, timeout_indices)
    return times[entries], entry_prices, times[exits], prices[exits], exits - entries


def stop_target_outcomes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return whether a trade entered at each bar first gains 2%, loses 1% or times out at 24h."""
    return find_first_exits(read_dataset(spark, inputs, "silver_bars"))
