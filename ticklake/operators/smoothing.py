"""Parallel exponential smoothing over whole series, computed entirely in the JVM.

The recurrence `level[i] = decay * level[i - 1] + impulse[i]` can be written as a weighted running
sum. Each series is split into chunks, and each impulse is weighted by its decay to the end of its
chunk. A chunk's weighted sum is carried forward to later chunks, and a prefix sum divided by the
current bar's weight gives the chunk's contribution to that bar's level.
"""

import math
import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.partitioning import repartition_and_aggregate

# Chunks are sized to keep weights above this value, well clear of floating-point underflow.
_MIN_WEIGHT = 1e-100

# Log of the decay factor at which even the largest double underflows to zero.
_LOG_UNDERFLOW_THRESHOLD = math.log(math.ulp(0.0)) - math.log(sys.float_info.max)


class Smoothing(NamedTuple):
    """A recurrence that multiplies the level by `decay`, in (0, 1), and adds `impulse` at each bar."""

    impulse: Column
    decay: float


def exponential_moving_average(value_column: str, span: int) -> Smoothing:
    """Define an EMA with smoothing factor 2 / (span + 1), seeded with the first value."""
    alpha = 2 / (span + 1)
    return Smoothing(
        F.col(value_column) * F.when(F.col("bar_no") == 1, 1.0).otherwise(alpha),
        1 - alpha,
    )


def with_smoothed_levels(
    numbered_bars: DataFrame, levels: dict[str, Smoothing]
) -> DataFrame:
    """Add the named smoothed levels to bars numbered by `number_bars`."""
    if not all(0 < level.decay < 1 for level in levels.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    chunk_size = math.ceil(
        math.log(_MIN_WEIGHT, min(level.decay for level in levels.values()))
    )
    bars_to_end = F.pmod(-F.col("bar_no"), F.lit(chunk_size))
    weights = {name: F.pow(level.decay, bars_to_end) for name, level in levels.items()}
    weighted_impulses = {
        name: level.impulse * weights[name] for name, level in levels.items()
    }

    chunks, chunk_sums = repartition_and_aggregate(
        numbered_bars.withColumn("_chunk", F.floor((F.col("bar_no") - 1) / chunk_size)),
        ["asset", "_chunk"],
        [F.sum(value).alias(name) for name, value in weighted_impulses.items()],
    )
    initial_levels = chunk_sums.select(
        "asset",
        "_chunk",
        *(
            _level_before_chunk(name, level.decay**chunk_size).alias(
                f"_entering_{name}"
            )
            for name, level in levels.items()
        ),
    )

    chunk_window = Window.partitionBy("asset", "_chunk").orderBy("bar_no")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_level_column(name: str, level: Smoothing) -> Column:
        weight = weights[name]
        local_term = (
            F.coalesce(
                F.sum(weighted_impulses[name]).over(preceding_window), F.lit(0.0)
            )
            / weight
        )
        carried_term = F.col(f"_entering_{name}") * (level.decay**chunk_size / weight)
        return (level.impulse + local_term + carried_term).alias(name)

    return chunks.join(initial_levels, ["asset", "_chunk"], "left").select(
        *numbered_bars.columns,
        *(build_level_column(name, level) for name, level in levels.items()),
    )


def _level_before_chunk(sum_column: str, chunk_decay: float) -> Column:
    """Fold preceding chunk sums into an initial level, skipping those old enough to underflow to zero."""
    lookback_chunks = math.ceil(_LOG_UNDERFLOW_THRESHOLD / math.log(chunk_decay)) + 1
    preceding_window = (
        Window.partitionBy("asset").orderBy("_chunk").rowsBetween(-lookback_chunks, -1)
    )
    chunk_sums = F.collect_list(sum_column).over(preceding_window)
    return F.aggregate(chunk_sums, F.lit(0.0), lambda acc, x: acc * chunk_decay + x)
