"""Incrementally refresh a lake after late-arriving snapshots or an interrupted run."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import DateArgument, business_date, date_range, parse_date
from ticklake.functions.times import utc_date
from ticklake.plans.landing import lake_of_ticks, land_records
from ticklake.plans.refresh import (
    RunReport,
    find_available_days,
    find_missing_days,
    rebuild,
    run_date_range,
)
from ticklake.plans.stages import build_gold_stage, build_silver_stage
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.storage import materialise

# A snapshot is late if it is taken more than this many days after its business date.
DELIVERY_GRACE_DAYS = 1


def catch_up(
    lake: Lake, first: DateArgument, last: DateArgument | None = None
) -> RunReport:
    """Rebuild only the missing or stale silver and gold partitions in the date range.

    The result matches a full `rebuild`, and a second call is a no-op.
    """
    requested_days = date_range(first, last)
    available_days = find_available_days(lake.bronze, requested_days)
    report = rebuild_stale_layers(lake, available_days)
    return replace(
        report, missing_days=find_missing_days(requested_days, available_days)
    )


def rebuild_stale_layers(
    lake: Lake, days: Collection[date], days_per_batch: int = 31
) -> RunReport:
    """Rebuild the layers that have no valid build receipt for the given bronze dates.

    Work is committed every `days_per_batch` dates, so an interruption loses at most one batch.
    """
    lake.recover()
    silver_stage = build_silver_stage(lake)
    gold_stage = build_gold_stage(lake)
    fresh_silver_days = silver_stage.up_to_date(days)
    stale_days = sorted(set(days) - gold_stage.up_to_date(fresh_silver_days))

    rows_written = {silver_stage.name: 0, gold_stage.name: 0}
    for batch in batched(stale_days, days_per_batch):
        rows_written[silver_stage.name] += silver_stage.build(
            set(batch) - fresh_silver_days
        )
        rows_written[gold_stage.name] += gold_stage.build(batch)
    return RunReport(stale_days, [], rows_written)


def adopt(
    lake: Lake, first: DateArgument, last: DateArgument | None = None
) -> RunReport:
    """Register dates built by another tool, so that `catch_up` need not rebuild the full history.

    A layer is trusted if it is newer than its input; no rows are read. The report lists the dates
    now considered up to date. Use this only on a lake whose last run completed.
    """
    requested_days = date_range(first, last)
    available_days = find_available_days(lake.bronze, requested_days)
    trusted_days = set(available_days)
    for stage in (build_silver_stage(lake), build_gold_stage(lake)):
        stage.adopt(trusted_days)
        trusted_days = stage.up_to_date(trusted_days)
    return RunReport(
        sorted(trusted_days), find_missing_days(requested_days, available_days), {}
    )


def count_layer_rows(lake: Lake, days: Collection[date] | None = None) -> DataFrame:
    """Return the silver and gold row counts and gold's tick total for each business date."""
    date_column = business_date().alias("business_date")
    n_ticks = F.sum("total_ticks_processed").alias("total_ticks")
    silver_counts = (
        lake.silver.read(days)
        .groupBy(date_column)
        .agg(F.count("*").alias("silver_rows"))
    )
    gold_counts = (
        lake.gold.read(days)
        .groupBy(date_column)
        .agg(F.count("*").alias("gold_rows"), n_ticks)
    )
    return silver_counts.join(gold_counts, "business_date", "full").fillna(0)


def late_snapshot_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the lake from on-time snapshots, then land the late ones and run `catch_up`.

    Returns the gold rows for the rebuilt dates, each with its previous tick count.
    """
    lake = Lake.temporary(spark)
    ticks = read_dataset(spark, inputs, "bronze_ticks")
    is_late = F.datediff(utc_date("snapshot_at"), "business_date") > DELIVERY_GRACE_DAYS
    land_records(lake, ticks.filter(~is_late))
    run_date_range(lake.bronze.days(), rebuild, lake)
    join_keys = ["asset", *DAY_COLUMNS]
    gold_before = materialise(
        lake.gold.read().select(*join_keys, "total_ticks_processed")
    )

    land_records(lake, ticks.filter(is_late))
    gold_after = lake.gold.read(run_date_range(lake.bronze.days(), catch_up, lake))
    join_condition = [gold_after[key].eqNullSafe(gold_before[key]) for key in join_keys]
    return gold_after.join(gold_before, join_condition, "left").select(
        gold_after["*"], gold_before["total_ticks_processed"].alias("ticks_before")
    )


def resume_after_stop(
    spark: SparkSession, inputs: Inputs, stop_at: str = "2026-03-01"
) -> DataFrame:
    """Interrupt a backfill between one date's silver and gold, resume it, and return row counts."""
    stop_day = parse_date(stop_at)
    lake = lake_of_ticks(spark, inputs)
    days = lake.bronze.days()
    build_silver_stage(lake).build([day for day in days if day <= stop_day])
    build_gold_stage(lake).build([day for day in days if day < stop_day])

    run_date_range(days, catch_up, lake)
    return count_layer_rows(lake)
