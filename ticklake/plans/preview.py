"""Dry-run a reload to preview its effect on gold without writing to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import refine, with_day_partitions
from ticklake.schemas import DAY_COLUMNS, GOLD_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset

_KEY = ("asset", *DAY_COLUMNS)
_METRICS = tuple(name for name in GOLD_COLUMNS if name not in _KEY)


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that differ between two gold versions: 'added', 'removed' or 'restated'."""
    versions = (
        old.select(*_KEY, F.struct(*_METRICS).alias("old"))
        .unionByName(
            new.select(*_KEY, F.struct(*_METRICS).alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("restated")
    )
    metric_columns = [
        F.col(version)[metric].alias(f"{version}_{metric}")
        for metric in _METRICS
        for version in ("old", "new")
    ]
    changed_rows = versions.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_rows.select(*_KEY, change_type.alias("change"), *metric_columns)


def preview_reload(silver: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the gold diff that would result if `ticks` overwrote their business dates in silver."""
    # One row per date, so it is safe to broadcast.
    loaded_days = F.broadcast(
        with_day_partitions(ticks.select("business_date").distinct())
    )
    replaced_rows = silver.join(loaded_days, list(DAY_COLUMNS), "left_semi")
    return diff_gold(
        summarise_days(replaced_rows),
        summarise_days(refine(with_day_partitions(ticks))),
    )


def gold_reload_preview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the gold changes from loading `bronze_ticks` over `silver_bars`."""
    silver = read_dataset(spark, inputs, "silver_bars")
    return preview_reload(silver, read_dataset(spark, inputs, "bronze_ticks"))
