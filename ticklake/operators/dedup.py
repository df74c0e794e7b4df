"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.partitioning import group_by_hash

# Named sort keys in priority order; the row that sorts lowest is kept.
DedupOrder = dict[str, Column]


def prefer_lowest(*columns: str) -> DedupOrder:
    """Prefer the lowest value of each column in turn; NaN sorts after numbers, null after NaN."""
    return {
        name: key
        for column in columns
        for name, key in (
            (f"{column}_is_null", F.isnull(column)),
            (column, F.col(column)),
        )
    }


def prefer_latest(column: str) -> DedupOrder:
    """Prefer the latest value of a non-null date or timestamp column."""
    return {f"{column}_age": -F.unix_micros(F.col(column).cast("timestamp"))}


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: DedupOrder, count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key according to `order`, treating null keys as equal.

    If set, `count_as` names an extra column holding the number of input rows per key.

    Columns not in `order` break any remaining ties, so the result never depends on input order.
    Partial aggregation shuffles only one row per key and task, however many duplicates a key has.
    """
    tie_breakers = {
        name: F.col(name)
        for name in df.columns
        if name not in keys and name not in order
    }
    sort_struct = F.struct(
        *(key.alias(name) for name, key in (order | tie_breakers).items())
    )
    count_columns = [count_as] if count_as else []
    deduplicated = group_by_hash(df, *keys).agg(
        F.min(sort_struct).alias("_survivor"),
        *(F.count("*").alias(name) for name in count_columns),
    )
    return deduplicated.select("_survivor.*", *keys, *count_columns).select(
        *df.columns, *count_columns
    )


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal. `order` must not leave ties.

    Spark also reduces each key to its first row before the shuffle. This is faster than
    `deduplicate`, which packs every row into a struct. Sorting by the hash first avoids most key
    comparisons.
    """
    key_window = Window.partitionBy("_hash", *keys).orderBy(*order)
    ranked = df.withColumn("_hash", F.hash(*keys)).withColumn(
        "_n", F.row_number().over(key_window)
    )
    return ranked.filter(F.col("_n") == 1).select(*df.columns)


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no matching key in `other`, using null-safe equality."""
    other_keys = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, "left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` applied, replacing rows that match on `keys` and adding the rest."""
    return anti_join_null_safe(target, updates, keys).unionByName(updates)
