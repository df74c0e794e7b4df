"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numbers import magnitude_band
from ticklake.operators.running import with_running_totals, running_sum


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's distinct non-null values with their frequency (`n_rows`) and rank.

    Spark's built-in `median` collects a group's values in one task's memory. This instead counts
    equal values first, then ranks the counts within narrow magnitude buckets.
    """
    counts = (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n_rows"))
    )
    return rank_counts(counts, keys, value_column)


def rank_counts(counts: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Rank pre-aggregated value counts as in `rank_values`. Nulls do not count towards ranks."""
    cumulative_count = running_sum(F.when(F.isnotnull(value_column), F.col("n_rows")))
    ranks = {"last_rank": cumulative_count, "group_rows": cumulative_count.overall()}
    return with_running_totals(
        counts, ranks, keys, order=[value_column], block=magnitude_band(value_column)
    )


def median_of_ranked(value_column: str) -> Column:
    """Aggregate `rank_values` output to its median: the middle value or mean of the middle two."""
    last_rank = F.col("last_rank")
    total = F.col("group_rows")
    n_below = last_rank - F.col("n_rows")
    return F.avg(
        F.when((2 * n_below <= total) & (2 * last_rank >= total), F.col(value_column))
    )
