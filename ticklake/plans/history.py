"""Point-in-time history of bar corrections and the resulting daily metric restatements."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_finite
from ticklake.functions.times import parse_moment
from ticklake.operators.dedup import deduplicate, prefer_lowest
from ticklake.operators.metrics import (
    build_merge_aggs,
    build_metric_columns,
    build_total_aggs,
)
from ticklake.operators.records import (
    BAR_KEY,
    SNAPSHOT_KEY,
    to_silver_schema,
    drop_superseded_records,
    prefer_latest_snapshot,
)
from ticklake.operators.spans import aggregate_active_spans
from ticklake.plans.landing import lake_of_ticks
from ticklake.schemas import LOAD_ID, SILVER_SCHEMA
from ticklake.sources.bronze import BronzeTable
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.lake import SILVER_SORT_COLUMNS
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import DayTable, ParquetTable, unshuffled

REVISIONS_SCHEMA = """asset string, timestamp timestamp, version int, price double, volume double,
    valid_from timestamp, valid_to timestamp"""

_STATE_COLUMNS = (LOAD_ID, "price_close", "volume_24h")


def get_latest_versions(ticks: DataFrame) -> DataFrame:
    """Return the latest version of each bar per business date, with its count as `n_copies`."""
    return deduplicate(
        ticks,
        [*BAR_KEY, "business_date"],
        prefer_latest_snapshot(),
        count_as="n_copies",
    )


def write_silver_as_of(
    bronze: BronzeTable,
    moment: datetime | str,
    target: Location,
    days: Collection[date] | None = None,
) -> DayTable:
    """Write a new silver table from the snapshots taken at or before `moment`.

    Each bar comes from its latest such snapshot. Later snapshots are pruned by path and not read.
    """
    records_as_of = bronze.read_deliveries(days).filter(
        F.col("snapshot_at") <= parse_moment(moment)
    )
    table = DayTable(target, SILVER_SCHEMA, SILVER_SORT_COLUMNS)
    table.create(to_silver_schema(drop_superseded_records(records_as_of)))
    return table


def build_revision_history(ticks: DataFrame) -> DataFrame:
    """Return every version of each bar's close and volume with its validity period (SCD Type 2)."""
    states = to_silver_schema(_get_snapshot_states(ticks, *BAR_KEY)).dropna(
        subset=["asset", "timestamp"]
    )
    bar_window = Window.partitionBy("asset", "timestamp").orderBy("snapshot_at")
    state = F.struct("price", "volume")
    return (
        states.withColumn("unchanged", state.eqNullSafe(F.lag(state).over(bar_window)))
        .filter(~F.col("unchanged"))
        .select(
            "asset",
            "timestamp",
            F.row_number().over(bar_window).alias("version"),
            "price",
            "volume",
            F.col("snapshot_at").alias("valid_from"),
            F.lead("snapshot_at").over(bar_window).alias("valid_to"),
        )
    )


def write_revisions(ticks: DataFrame, target: Location) -> ParquetTable:
    """Write the revision history to a new table, sorted for lookups by asset and timestamp."""
    table = ParquetTable(target, REVISIONS_SCHEMA, sort_by=("asset", "timestamp"))
    table.create(build_revision_history(ticks), unshuffled)
    return table


def count_changes_per_snapshot(ticks: DataFrame) -> DataFrame:
    """Count the new, repeated and corrected bars in each snapshot of a business date.

    A bar is corrected if its close or volume differs from the previous snapshot that contained it.
    """
    key_columns = [*BAR_KEY, "business_date"]
    state = F.struct("price_close", "volume_24h")
    previous_state = F.col("before")
    relative_change = F.abs(
        F.try_divide("price_close", previous_state["price_close"]) - 1
    )
    return (
        _get_snapshot_states(ticks, *key_columns)
        .withColumn(
            "before",
            F.lag(state).over(Window.partitionBy(*key_columns).orderBy("snapshot_at")),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count_if(previous_state.isNull()).alias("n_new"),
            F.count_if(state == previous_state).alias("n_repeated"),
            F.count_if(state != previous_state).alias("n_corrected"),
            F.max(F.when(is_finite(relative_change), relative_change)).alias(
                "max_close_shift"
            ),
        )
    )


def compute_restatements(ticks: DataFrame) -> DataFrame:
    """Compute each asset's daily metrics as of every snapshot that contains the asset.

    Bars with the same validity period are pre-aggregated, which avoids exploding each bar into
    one row per snapshot in that period.
    """
    key_columns = [*BAR_KEY, "business_date"]
    superseded_at = F.lead("snapshot_at").over(
        Window.partitionBy(*key_columns).orderBy("snapshot_at")
    )
    versions = to_silver_schema(
        _get_snapshot_states(ticks, *key_columns).withColumn(
            "superseded_at", superseded_at
        )
    )
    group_keys = ["business_date", "asset"]
    spans = versions.groupBy(*group_keys, "snapshot_at", "superseded_at").agg(
        *build_total_aggs()
    )
    active_totals = aggregate_active_spans(
        spans, group_keys, "snapshot_at", "superseded_at", build_merge_aggs()
    )
    return active_totals.select(
        "business_date", "snapshot_at", "asset", *build_metric_columns()
    )


def _get_snapshot_states(ticks: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate to one row per bar and snapshot, bounding the size of per-bar windows."""
    dedup_keys = [*key_columns, "snapshot_at"]
    return deduplicate(
        ticks.select(*dedup_keys, *_STATE_COLUMNS),
        dedup_keys,
        prefer_lowest(*_STATE_COLUMNS),
    )


def dedup_latest_snapshot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate `bronze_ticks`, keeping each bar's record from its latest snapshot."""
    return get_latest_versions(read_dataset(spark, inputs, "bronze_ticks"))


def silver_as_of(
    spark: SparkSession, inputs: Inputs, moment: str = "2026-03-11 20:42:02"
) -> DataFrame:
    """Land `bronze_ticks`, rebuild silver as of `moment`, and return that table."""
    cutoff = parse_moment(moment)
    target = create_workspace(spark) / "silver"
    return write_silver_as_of(
        lake_of_ticks(spark, inputs).bronze, cutoff, target
    ).read()


def bar_revision_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return the revision history of `bronze_ticks` for point-in-time lookups."""
    ticks = read_dataset(spark, inputs, "bronze_ticks")
    return write_revisions(ticks, create_workspace(spark) / "revisions").read()


def snapshot_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the changes in each snapshot of `bronze_ticks` to show whether it requires a rerun."""
    return count_changes_per_snapshot(read_dataset(spark, inputs, "bronze_ticks"))


def gold_restatements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the daily metrics as restated by each snapshot of `bronze_ticks`."""
    return compute_restatements(read_dataset(spark, inputs, "bronze_ticks"))
