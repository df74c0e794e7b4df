"""Merge adjacent intervals of an asset's series into runs (gaps and islands).

An interval is a row with `asset`, `first_at`, `last_at` and `n_rows` that lies within one UTC day.
Intervals are merged per day, in parallel. Only a day's first and last runs can cross midnight, so
the task that merges an asset's runs across days receives at most two rows per day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.times import DAY, time_bucket_index

# Tests whether the current interval extends a run, given the run's `last_at` and grouping columns.
ContinuationPredicate = Callable[[Column], Column]


def merge_runs_within_days(
    intervals: DataFrame,
    continues_run: ContinuationPredicate,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals into runs within each UTC day. `group_columns` are constant within a run."""
    return _merge_intervals(
        intervals, time_bucket_index("first_at", DAY), continues_run, group_columns
    ).drop("_part")


def merge_runs(
    intervals: DataFrame,
    continues_run: ContinuationPredicate,
    group_columns: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Merge intervals into runs across days, keeping runs of at least `min_rows` rows."""
    day_window = Window.partitionBy("asset", "_part").orderBy("first_at")
    is_boundary_run = F.isnull(F.lag("first_at").over(day_window)) | F.isnull(
        F.lead("first_at").over(day_window)
    )
    has_min_rows = F.col("n_rows") >= min_rows
    day_runs = (
        _merge_intervals(
            intervals, time_bucket_index("first_at", DAY), continues_run, group_columns
        )
        .withColumn("_at_edge", is_boundary_run)
        .filter(F.col("_at_edge") | has_min_rows)
    )

    def continues_across_days(prev: Column) -> Column:
        return (
            time_bucket_index(prev["last_at"], DAY) < time_bucket_index("first_at", DAY)
        ) & continues_run(prev)

    # Interior runs stay in their day's partition; boundary runs of all days share the null partition.
    partition_key = F.when(~F.col("_at_edge"), F.col("_part"))
    runs = _merge_intervals(
        day_runs, partition_key, continues_across_days, group_columns
    )
    return runs.filter(has_min_rows).drop("_part")


def _merge_intervals(
    intervals: DataFrame,
    partition_key: Column,
    continues_run: ContinuationPredicate,
    group_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy("asset", "_part").orderBy("first_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    starts_run = F.when(continues_run(F.col("_before")), 0).otherwise(1)
    return (
        intervals.withColumn("_part", partition_key)
        .withColumn(
            "_before", F.max(F.struct("last_at", *group_columns)).over(preceding_window)
        )
        .withColumn("_run", F.sum(starts_run).over(window))
        .groupBy("asset", "_part", "_run", *group_columns)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("_run")
    )
