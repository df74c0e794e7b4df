"""Delete assets that are not on the ticker list from all layers of a lake."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.text import normalise_ticker
from ticklake.plans.landing import lake_of_bars, land_records
from ticklake.plans.refresh import refresh_gold, run_date_range
from ticklake.plans.tally import run_with_row_counts
from ticklake.sources.bronze import BronzeTable
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import day_of_path
from ticklake.sources.lake import LAYERS, Lake
from ticklake.sources.storage import materialise, scratch
from ticklake.sources.tables import DayTable

# Matches snapshot paths whose names round-trip unchanged through a read and rewrite.
_PLAIN_SNAPSHOT = re.compile(r".*/snapshot=[\w.+ -]+")


def purge_unlisted(
    lake: Lake, tickers: DataFrame, days: Collection[date] | None = None
) -> dict[str, list[date]]:
    """Delete rows whose normalised asset matches no `ticker`; return each layer's changed dates.

    Rows without an asset are kept. Only affected snapshots and dates are rewritten, and rewrites
    are crash-safe. Bronze is purged first so that a rerun cannot restore an asset. A delivered
    file is superseded by a landed snapshot of its remaining records, but is not itself deleted.
    """
    lake.recover()
    listed_tickers = tickers.select(normalise_ticker("ticker").alias("_listed"))
    return {
        layer: _purge_table(getattr(lake, layer), listed_tickers, days)
        for layer in LAYERS
    }


def _purge_table(
    table: BronzeTable | DayTable,
    listed_tickers: DataFrame,
    days: Collection[date] | None,
) -> list[date]:
    is_bronze = isinstance(table, BronzeTable)
    asset_column = "asset_ticker" if is_bronze else "asset"
    partition_columns = list(table.partition_by)
    with scratch(table.root.spark) as scratch_dir:
        asset_partitions = (
            table.read(days).select(asset_column, *partition_columns).distinct()
        )
        non_blank = asset_partitions.filter(normalise_ticker(asset_column) != "")
        unlisted = non_blank.join(
            listed_tickers,
            normalise_ticker(asset_column) == F.col("_listed"),
            "left_anti",
        )
        delete_keys = materialise(unlisted, scratch_dir)
        partitions = table.partitions_of(delete_keys)
        if is_bronze and not all(map(_PLAIN_SNAPSHOT.fullmatch, partitions)):
            raise ValueError(
                "a snapshot with unlisted assets has a name that cannot be landed"
            )
        changed_days = sorted(set(map(day_of_path, partitions)))
        if changed_days:
            stored_table = table if is_bronze else table.as_stored(changed_days)
            # Join on snapshots and assets separately: each is broadcastable far longer than their pairs.
            affected_rows = stored_table.read(changed_days)
            if is_bronze:
                snapshots = materialise(
                    delete_keys.select(*partition_columns).distinct(), scratch_dir
                )
                affected_rows = affected_rows.join(
                    snapshots, partition_columns, "left_semi"
                )
            assets_to_delete = materialise(
                delete_keys.select(asset_column).distinct(), scratch_dir
            )
            retained_rows = affected_rows.join(
                assets_to_delete, asset_column, "left_anti"
            )
            stored_table.rewrite(
                lambda: retained_rows, replacing=partitions, in_stored_order=True
            )
    return changed_days


def unlisted_asset_purge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Purge assets missing from `ticker_list` from all layers; return counts per layer and date."""
    lake = lake_of_bars(spark, inputs)
    run_date_range(lake.silver.days(), refresh_gold, lake)
    lake.bronze.compress()
    land_records(lake, read_dataset(spark, inputs, "bronze_ticks"))
    tickers = read_dataset(spark, inputs, "ticker_list")
    counts = run_with_row_counts(
        lake, lambda: purge_unlisted(lake, tickers), normalise_ticker("asset")
    )
    return counts.groupBy("layer", "business_date").agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.count_if(F.col("rows_after") == 0).alias("assets_deleted"),
    )
