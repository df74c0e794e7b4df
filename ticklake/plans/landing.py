"""Ingest bars into bronze from the feed, a table of records, or delivered files."""

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.operators.records import (
    SNAPSHOT_KEY,
    format_records,
    with_snapshot_partitions,
)
from ticklake.schemas import BRONZE_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.storage import materialise
from ticklake.sources.tables import unshuffled, well_sized

log = logging.getLogger(__name__)


def filter_final_attempts(feed: DataFrame) -> DataFrame:
    """Keep only each snapshot's highest `attempt`, since a retry refetches the whole snapshot."""
    final_attempts = materialise(
        feed.groupBy(*SNAPSHOT_KEY).agg(F.max("attempt").alias("attempt"))
    )
    return feed.join(final_attempts, [*SNAPSHOT_KEY, "attempt"], "left_semi")


def land_records(lake: Lake, records: DataFrame) -> int:
    """Write records to bronze by `business_date` and `snapshot_at`, and return the record count."""
    # Add partition columns after the shuffle for parallelism: the read may use only a few tasks.
    n_records = lake.bronze.land(
        with_snapshot_partitions(well_sized(records, SNAPSHOT_KEY)), unshuffled
    )
    log.info("bronze: landed %d records", n_records)
    return n_records


def land_feed(lake: Lake, feed: DataFrame) -> int:
    """Format and land each snapshot's final attempt, and return the record count."""
    return land_records(lake, format_records(filter_final_attempts(feed)))


def count_snapshot_records(records: DataFrame) -> DataFrame:
    """Count the total and all-null records in each stored snapshot."""
    is_all_null = reduce(and_, map(F.isnull, BRONZE_COLUMNS))
    return records.groupBy(business_date().alias("business_date"), "snapshot").agg(
        F.count("*").alias("n_records"), F.count_if(is_all_null).alias("n_blank")
    )


def lake_of_ticks(spark: SparkSession, inputs: Inputs) -> Lake:
    """Create a temporary lake with the `bronze_ticks` snapshots in bronze."""
    lake = Lake.temporary(spark)
    land_records(lake, read_dataset(spark, inputs, "bronze_ticks"))
    return lake


def create_lake_from_files(spark: SparkSession, inputs: Inputs) -> Lake:
    """Create a temporary lake with `snapshot_files` in bronze, including any corrupt data."""
    lake = Lake.temporary(spark)
    lake.bronze.store_files(read_dataset(spark, inputs, "snapshot_files"))
    return lake


def lake_of_bars(spark: SparkSession, inputs: Inputs) -> Lake:
    """Create a temporary lake with `silver_bars` in silver."""
    lake = Lake.temporary(spark)
    lake.silver.overwrite(read_dataset(spark, inputs, "silver_bars"))
    return lake


def format_ticks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Format the feed bars from all attempts as bronze records."""
    return format_records(read_dataset(spark, inputs, "feed_bars"))


def bronze_land(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Land the feed as named JSON snapshots and return the resulting bronze records."""
    lake = Lake.temporary(spark)
    land_feed(lake, read_dataset(spark, inputs, "feed_bars"))
    return lake.bronze.read().drop("file_path")


def bronze_day_snapshots(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count records per snapshot in a bronze table that mixes landed folders and delivered files."""
    lake = create_lake_from_files(spark, inputs)
    land_feed(lake, read_dataset(spark, inputs, "feed_bars"))
    return count_snapshot_records(lake.bronze.read())


def bronze_json_scan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the delivered files in permissive mode and return each record with its file and date."""
    return create_lake_from_files(spark, inputs).bronze.read().drop("snapshot")
