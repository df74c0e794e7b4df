"""Daily jobs: bronze to silver, silver to gold, and the end-to-end run from the feed.

Each job takes one business date, or a range if `last` is given, and validates the dates before
writing. A single date must have input. For a range, dates without input are skipped and reported,
and the job fails only if none has input. Dates outside the request are neither read nor written.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import (
    DateArgument,
    date_range,
    partition_values_from_path,
    parse_date,
)
from ticklake.operators.records import refine, with_day_partitions
from ticklake.plans.landing import (
    lake_of_bars,
    create_lake_from_files,
    lake_of_ticks,
    land_feed,
    land_records,
)
from ticklake.plans.stages import (
    Stage,
    build_gold_stage,
    logged_failure,
    build_silver_stage,
)
from ticklake.plans.tally import run_with_row_counts
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import DatePartitionedTable, collect_partition_dates
from ticklake.sources.lake import Lake
from ticklake.sources.object_store import get_configured_or_temporary_lake

log = logging.getLogger(__name__)


class MissingDayError(LookupError):
    """Raised when none of the requested business dates has input."""


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: dates processed, dates with no input, and rows written per layer."""

    days: list[date]
    missing_days: list[date]
    rows_written: dict[str, int]


def refresh_silver(
    lake: Lake,
    first: DateArgument,
    last: DateArgument | None = None,
    reproducible: bool = True,
) -> RunReport:
    """Overwrite each date's silver with deduplicated, typed records from all its snapshots."""
    return _run_stages(
        lake, [build_silver_stage(lake, reproducible)], date_range(first, last)
    )


def refresh_gold(
    lake: Lake, first: DateArgument, last: DateArgument | None = None
) -> RunReport:
    """Overwrite each date's gold with daily metrics computed from stored silver."""
    return _run_stages(lake, [build_gold_stage(lake)], date_range(first, last))


def rebuild(
    lake: Lake, first: DateArgument, last: DateArgument | None = None
) -> RunReport:
    """Refresh silver and then gold, to rerun a date or backfill a range."""
    return _run_stages(
        lake,
        [build_silver_stage(lake), build_gold_stage(lake)],
        date_range(first, last),
    )


def ingest(
    lake: Lake,
    first: DateArgument,
    last: DateArgument | None = None,
    *,
    feed: DataFrame,
) -> RunReport:
    """Run the scheduled job: land the feed for the given dates, then rebuild silver and gold."""
    days = date_range(first, last)
    with logged_failure("bronze", days):
        n_landed = land_feed(
            lake, feed.filter(F.col("business_date").between(days[0], days[-1]))
        )
    report = rebuild(lake, first, last)
    return replace(report, rows_written={"bronze": n_landed, **report.rows_written})


def find_available_days(
    source: DatePartitionedTable, requested_days: list[date]
) -> list[date]:
    """Return the requested dates present in the source, or raise `MissingDayError` if none are."""
    days = source.days(requested_days)
    if not days:
        range_label = " to ".join(
            map(str, sorted({requested_days[0], requested_days[-1]}))
        )
        raise MissingDayError(f"{source.root.uri} holds nothing for {range_label}")
    return days


def find_missing_days(
    requested_days: list[date], available_days: list[date]
) -> list[date]:
    """Return the requested dates that are unavailable, logging a warning if there are any."""
    missing_days = sorted(set(requested_days).difference(available_days))
    if missing_days:
        log.warning("no input for %s", ", ".join(map(str, missing_days)))
    return missing_days


def _run_stages(
    lake: Lake, stages: list[Stage], requested_days: list[date]
) -> RunReport:
    lake.recover()
    days, rows_written = requested_days, {}
    for stage in stages:
        days = find_available_days(stage.source, days)
        rows_written[stage.name] = stage.build(days)
    return RunReport(days, find_missing_days(requested_days, days), rows_written)


def run_date_range(
    days: list[date], job: Callable[..., RunReport], lake: Lake, **options
) -> list[date]:
    """Run a job over the range spanned by `days`, if any, and return the dates it processed."""
    return job(lake, min(days), max(days), **options).days if days else []


def _ingest_all(lake: Lake, feed: DataFrame) -> None:
    run_date_range(
        collect_partition_dates(
            with_day_partitions(feed.select("business_date").distinct())
        ),
        ingest,
        lake,
        feed=feed,
    )


def bronze_to_silver(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the silver job for every date in `bronze_ticks` and return the silver table."""
    lake = lake_of_ticks(spark, inputs)
    run_date_range(lake.bronze.days(), refresh_silver, lake, reproducible=False)
    return lake.silver.read()


def snapshot_files_to_silver(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the silver job on the raw delivered files and return the silver table."""
    lake = create_lake_from_files(spark, inputs)
    run_date_range(lake.bronze.days(), refresh_silver, lake)
    return lake.silver.read()


def silver_to_gold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the gold job for every date in `silver_bars` and return the gold table."""
    lake = lake_of_bars(spark, inputs)
    run_date_range(lake.silver.days(), refresh_gold, lake)
    return lake.gold.read()


def feed_to_gold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process every date in the feed through all three layers and return the gold table."""
    lake = Lake.temporary(spark)
    _ingest_all(lake, read_dataset(spark, inputs, "feed_bars"))
    return lake.gold.read()


def delivered_snapshot_retry(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a lake from delivered files, then ingest the feed, replacing same-named snapshots.

    Returns the counts before and after ingestion for each business date and asset.
    """
    lake = get_configured_or_temporary_lake(spark)
    feed = read_dataset(spark, inputs, "feed_bars")
    files = read_dataset(spark, inputs, "snapshot_files")
    lake.bronze.store_files(files)
    delivered_days = collect_partition_dates(
        files.withColumns(partition_values_from_path("file_path"))
    )
    run_date_range(lake.bronze.days(delivered_days), rebuild, lake)
    counts = run_with_row_counts(lake, lambda: _ingest_all(lake, feed), F.col("asset"))
    metric_sources = {
        "records_before": ("bronze", "rows_before"),
        "records_after": ("bronze", "rows_after"),
        "bars_before": ("silver", "rows_before"),
        "bars_after": ("silver", "rows_after"),
        "ticks_after": ("gold", "ticks_after"),
    }
    return counts.groupBy("business_date", "asset").agg(
        *(
            F.sum(
                F.when(F.col("layer") == layer, F.col(count_column)).otherwise(0)
            ).alias(metric)
            for metric, (layer, count_column) in metric_sources.items()
        )
    )


def lake_backfill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild silver and gold for every date in `bronze_ticks` and return the gold table."""
    lake = lake_of_ticks(spark, inputs)
    run_date_range(lake.bronze.days(), rebuild, lake)
    return lake.gold.read()


def single_day_rerun(
    spark: SparkSession, inputs: Inputs, day: str = "2026-02-14"
) -> DataFrame:
    """Rerun one date from bronze in a lake seeded with `silver_bars`, and return all gold rows."""
    rerun_day = parse_date(day)
    lake = lake_of_bars(spark, inputs)
    run_date_range(lake.silver.days(), refresh_gold, lake)
    land_records(lake, read_dataset(spark, inputs, "bronze_ticks"))
    rebuild(lake, rerun_day)
    return lake.gold.read()


def silver_partition_overwrite(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load `bronze_ticks` over `silver_bars`, overwriting only the incoming date partitions."""
    lake = lake_of_bars(spark, inputs)
    n_rows = lake.silver.overwrite(
        refine(with_day_partitions(read_dataset(spark, inputs, "bronze_ticks")))
    )
    log.info("silver: loaded %d rows", n_rows)
    return lake.silver.read()


def object_store_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Land `bronze_ticks` in the session's object store, refresh its dates and return their gold.

    See `get_configured_lake` for how to configure the store and its buckets. If none is
    configured, the layers are stored in the shared folder, which may itself be a bucket.
    """
    lake = get_configured_or_temporary_lake(spark)
    ticks = read_dataset(spark, inputs, "bronze_ticks")
    land_records(lake, ticks)
    first, last = ticks.agg(F.min("business_date"), F.max("business_date")).first()
    return lake.gold.read(rebuild(lake, first, last).days if first else [])
