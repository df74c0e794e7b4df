"""Row-level corrections to silver, as opposed to the daily job's full partition overwrites."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.functions.times import parse_bar_time, utc_date
from ticklake.operators.dedup import deduplicate, prefer_latest, prefer_lowest
from ticklake.operators.records import (
    SILVER_TIE_BREAKERS,
    to_silver_schema,
    drop_superseded_records,
    with_day_partitions,
)
from ticklake.plans.landing import lake_of_bars
from ticklake.schemas import DAY_COLUMNS, SILVER_SCHEMA, SILVER_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import collect_partition_dates
from ticklake.sources.lake import SILVER_SORT_COLUMNS, Lake, DeduplicationStrategy
from ticklake.sources.storage import Location, materialise, scratch, create_workspace
from ticklake.sources.tables import DayTable

log = logging.getLogger(__name__)

MERGE_KEY = ["asset", "timestamp", *DAY_COLUMNS]


def merge_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert bars, replacing all existing rows with the same key, and add `merge_action`."""
    existing_keys = (
        existing.select(*MERGE_KEY)
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    upserted = updates.join(existing_keys, MERGE_KEY, "left").fillna(
        {"merge_action": "inserted"}
    )
    unchanged = existing.join(updates, MERGE_KEY, "left_anti").withColumn(
        "merge_action", F.lit("kept")
    )
    return unchanged.unionByName(upserted)


def upsert_silver(lake: Lake, ticks: DataFrame) -> DayTable:
    """Upsert the latest version of each bronze bar with a valid key into silver.

    Only affected dates are rewritten, and the rewrite is crash-safe. Their files gain a
    `merge_action` column, visible through the returned table but not to regular silver readers.
    Corrections survive a rebuild only if the lake uses `DeduplicationStrategy.LATEST`.
    """
    if lake.survivor() is not DeduplicationStrategy.LATEST:
        log.warning(
            "a rebuild will undo these corrections, unless the lake is set to keep latest"
        )
    table = DayTable(
        lake.silver.root, f"{SILVER_SCHEMA}, merge_action string", SILVER_SORT_COLUMNS
    )
    has_key = F.isnotnull("asset_ticker") & F.isnotnull(parse_bar_time("timestamp"))
    bars = to_silver_schema(drop_superseded_records(ticks.filter(has_key))).select(
        *SILVER_COLUMNS
    )
    with scratch(ticks.sparkSession) as scratch_dir:
        updates = materialise(bars, scratch_dir)
        table.rewrite(
            lambda: merge_bars(
                lake.silver.read(collect_partition_dates(updates)), updates
            )
        )
    return table


def repartition_by_bar_date(silver: DataFrame) -> DataFrame:
    """Partition bars by the UTC date of their timestamp, deduplicating to the latest delivery.

    Rows with a null timestamp cannot be deduplicated or dated, so they all stay in their
    original partition.
    """
    bars = silver.withColumn("delivered_date", business_date()).drop(*DAY_COLUMNS)
    preference = prefer_latest("delivered_date") | prefer_lowest(*SILVER_TIE_BREAKERS)
    deduplicated = deduplicate(
        bars.filter(F.isnotnull("timestamp")), ["asset", "timestamp"], preference
    )
    combined = deduplicated.unionByName(bars.filter(F.isnull("timestamp")))
    return with_day_partitions(
        combined, F.coalesce(utc_date("timestamp"), "delivered_date")
    )


def write_by_bar_date(silver: DataFrame, target: Location) -> DayTable:
    """Write the result of `repartition_by_bar_date` to a new table."""
    table = DayTable(
        target, f"{SILVER_SCHEMA}, delivered_date date", SILVER_SORT_COLUMNS
    )
    table.create(repartition_by_bar_date(silver))
    return table


def silver_upsert(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert `bronze_ticks` into `silver_bars` and return the stored table."""
    lake = lake_of_bars(spark, inputs)
    merged = upsert_silver(lake, read_dataset(spark, inputs, "bronze_ticks"))
    return merged.read().fillna({"merge_action": "kept"})


def silver_refile_by_bar_date(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Repartition `silver_bars` by each bar's UTC date and return the new table."""
    silver = read_dataset(spark, inputs, "silver_bars")
    return write_by_bar_date(silver, create_workspace(spark) / "refiled").read()
