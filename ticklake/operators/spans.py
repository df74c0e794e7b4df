"""Point-in-time aggregates over validity spans, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_active_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate the spans that are active at each distinct `start` of a key.

    `spans` holds partial aggregates, one row per key, start and end. An end is another span's
    start, or null for an open span. `merge_aggs` must preserve their input column names.

    Min and max cannot be subtracted from a running aggregate, and exploding each span to every
    time point it covers would be quadratic in the number of points. Each span is instead split
    into aligned blocks of 1, 2, 4, ... points (dyadic intervals), at most two of each width.
    Identical blocks are merged before being exploded to their time points.
    """
    indexed_spans = _index_span_bounds(spans.repartition(*keys), keys, start, end)

    first = F.col("_first")
    stop = F.col("_stop")
    width = F.col("_width")
    widths = F.transform(
        F.sequence(F.lit(0), F.ceil(F.log2(stop - first))),
        lambda level: F.pow(2, level).cast("bigint"),
    )
    # Among a span's blocks of a given width, only the first and last can lack the sibling needed
    # to form a parent block of twice that width.
    left = F.ceil(first / width)
    right = F.floor(stop / width)
    unpaired_blocks = F.array(
        F.when(left % 2 == 1, left), F.when(right % 2 == 1, right - 1)
    )
    block_start = F.col("_block") * width
    blocks = (
        indexed_spans.withColumn("_width", F.explode(widths))
        .filter(left < right)
        .withColumn("_block", F.explode(F.array_compact(unpaired_blocks)))
        .groupBy(*keys, "_width", "_block")
        .agg(
            F.max(F.when(block_start == F.col("_first"), F.col(start))).alias(start),
            *merge_aggs
        )
    )
    return (
        blocks.withColumn(
            "_moment", F.explode(F.sequence(block_start, block_start + width - 1))
        )
        .groupBy(*keys, "_moment")
        .agg(
            F.max(F.when(block_start == F.col("_moment"), F.col(start))).alias(start),
            *merge_aggs
        )
        .drop("_moment")
    )


def _index_span_bounds(
    spans: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Index each key's time points from 0 and add each span's half-open range [`_first`, `_stop`)."""
    key_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_edge"))
    span_window = Window.partitionBy(*keys, start, end).orderBy("_first")
    return (
        spans.withColumn("_edge", F.explode(F.array(start, end)))
        .withColumn("_first", F.dense_rank().over(key_window) - 1)
        .withColumn("_stop", F.lead("_first").over(span_window))
        .filter(F.isnotnull("_stop"))
    )
