"""Lookback windows over a fixed number of bars, spanning day boundaries and gaps."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK_BARS = 8_192


def with_lookback(
    numbered_bars: DataFrame,
    lookback_bars: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    chunk_bars: int = CHUNK_BARS,
) -> DataFrame:
    """Apply `add_columns` over a window that can look back up to `lookback_bars` bars.

    Bars numbered by `number_bars` are split into equal-sized chunks. Each chunk includes the last
    `lookback_bars` bars of the previous one, and this overlap is dropped afterwards. The result
    matches a window over the whole series, but no task holds more than a chunk of it.
    """
    chunk_size = max(chunk_bars, lookback_bars)
    primary_chunk = F.floor((F.col("bar_no") - 1) / chunk_size)
    last_chunk = F.floor((F.col("bar_no") - 1 + lookback_bars) / chunk_size)
    chunks = numbered_bars.withColumn(
        "_chunk", F.explode(F.sequence(primary_chunk, last_chunk))
    )
    window = Window.partitionBy("asset", "_chunk").orderBy("bar_no")
    return (
        add_columns(chunks, window)
        .filter(F.col("_chunk") == primary_chunk)
        .drop("_chunk")
    )
