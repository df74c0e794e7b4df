"""Parallel, chunked evaluation of recurrences that window functions cannot express.

There are three steps: summarise each chunk's effect on an arbitrary initial state, scan those
small summaries with `propagate_chunk_state` to get the actual initial states, then compute each
chunk from its initial state. Python receives whole chunks as NumPy arrays, never individual bars.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_chunks(
    numbered_df: DataFrame, columns: list[str], chunk_bars: int
) -> DataFrame:
    """Collect each column into an array per asset and `chunk` of at most `chunk_bars` bars.

    The input must be numbered by `number_bars`. The arrays preserve that order.
    """
    chunk_id = F.floor((F.col("bar_no") - 1) / chunk_bars).alias("chunk")
    sorted_bars = F.sort_array(F.collect_list(F.struct("bar_no", *columns)))
    packed_df = numbered_df.groupBy("asset", chunk_id).agg(sorted_bars.alias("bars"))
    return packed_df.select("asset", "chunk", *(f"bars.{name}" for name in columns))


def map_chunks(
    chunks_df: DataFrame, chunk_fn: Callable[[Any], tuple], schema: str
) -> DataFrame:
    """Apply `chunk_fn` to each chunk as a named tuple, returning `asset`, `chunk` and `schema` columns."""

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [
                (row.asset, row.chunk, *chunk_fn(row)) for row in batch.itertuples()
            ]
            if results:
                yield pd.DataFrame(results)

    return chunks_df.mapInPandas(map_partition, f"asset string, chunk bigint, {schema}")


def propagate_chunk_state(
    summaries_df: DataFrame,
    update_state: Callable[[tuple | None, Any], tuple],
    schema: str,
) -> DataFrame:
    """Return the initial state of every chunk except each asset's first.

    `update_state` takes the previous state (None for the first chunk) and a chunk's summary, and
    returns the state after that chunk. Summaries are streamed through each task in order, so no
    full series is held in memory.
    """

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_asset = state = None
        for batch in batches:
            initial_states = []
            for summary in batch.itertuples():
                if summary.asset == current_asset:
                    initial_states.append((current_asset, summary.chunk, *state))
                else:
                    current_asset, state = summary.asset, None
                state = update_state(state, summary)
            if initial_states:
                yield pd.DataFrame(initial_states)

    sorted_df = summaries_df.repartition("asset").sortWithinPartitions("asset", "chunk")
    return sorted_df.mapInPandas(
        scan_partition, f"asset string, chunk bigint, {schema}"
    )
