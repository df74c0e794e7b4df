"""Partitioning and grouping helpers for steps whose cost Spark cannot estimate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into at least as many partitions as there are cores.

    Spark sizes tasks by input bytes, so it would coalesce a small input into a single task even
    if each row takes seconds to process or explodes into thousands of rows.
    """
    spark = df.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, n_shuffle_partitions), *keys
    )


def group_by_hash(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, with their hash as the leading grouping column `_hash`.

    Spark uses sort-based aggregation for structs and strings, and only the first key is cheap to
    compare. A ticker or minute ties on most rows in a task, whereas a hash ties only on duplicates.
    """
    return df.groupBy(F.hash(*keys).alias("_hash"), *keys)


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return `df` repartitioned by `keys` and its per-key aggregates, using a single shuffle.

    Spark reuses an exchange across two branches only if both need the same columns. To prevent
    column pruning, the aggregate branch also hashes every column and applies an always-true filter
    to that hash.
    """
    partitioned = df.repartition(*keys)
    totals = partitioned.groupBy(*keys).agg(
        F.max(F.hash("*")).alias("_hash"), *aggregates
    )
    return partitioned, totals.filter(F.isnotnull("_hash")).drop("_hash")
