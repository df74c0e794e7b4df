"""Compact small files within each date partition without changing the data."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.plans.stages import (
    compute_fingerprint_deltas,
    build_gold_stage,
    build_silver_stage,
)
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import summarize_files_by_date
from ticklake.sources.lake import Lake
from ticklake.sources.storage import materialise
from ticklake.sources.tables import TASK_COLUMN, DayTable, unshuffled

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """The compacted dates, plus before and after file listings for all dates considered."""

    days: list[date]
    files_before: DataFrame
    files_after: DataFrame


def compact(
    table: DayTable,
    days: Collection[date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Compact date partitions that have more files than `target_bytes` requires.

    All such partitions are rewritten in a single Spark plan, and the rewrite is crash-safe.
    """
    table.recover()
    files_before = table.files(days)
    target_file_counts = {}
    for day_stats in summarize_files_by_date(files_before).collect():
        target_count = max(1, math.ceil(day_stats.n_bytes / target_bytes))
        if target_count < day_stats.n_files:
            target_file_counts[day_stats.business_date] = target_count
    if target_file_counts:
        # Materialise the listing first: it cannot be evaluated once its files are deleted.
        files_before = materialise(files_before)
        stored_table = table.as_stored(target_file_counts)
        stored_table.rewrite(
            lambda: _repartition_by_file_count(
                stored_table.read(target_file_counts), target_file_counts
            ),
            n_tasks=sum(target_file_counts.values()),
        )
    return CompactionResult(sorted(target_file_counts), files_before, table.files(days))


def compact_silver(
    lake: Lake,
    days: Collection[date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Compact silver and update stage fingerprints so that up-to-date dates are not rebuilt."""
    result = compact(lake.silver, days, target_bytes)
    stages = [
        stage
        for stage in (build_silver_stage(lake), build_gold_stage(lake))
        if stage.has_receipts()
    ]
    if result.days and stages:
        replaced_files = result.files_before.filter(
            F.col("business_date").isin(result.days)
        )
        deltas = compute_fingerprint_deltas(
            replaced_files, lake.silver.files(result.days)
        )
        for stage in stages:
            stage.exchange_files(deltas)
    return result


def _repartition_by_file_count(
    df: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Assign each date one dedicated write task per target file, which caps its file count.

    Rows are distributed by a hash of their source Parquet file name and row index. This avoids
    skew from duplicate rows and is deterministic across task retries.
    """
    *task_offsets, _ = accumulate(file_counts.values(), initial=0)
    task_ranges = pa.table(
        {
            "task_date": list(file_counts),
            "first_task": task_offsets,
            "n_tasks": list(file_counts.values()),
        }
    )
    # One row per date, so it is safe to broadcast.
    task_ranges_df = F.broadcast(df.sparkSession.createDataFrame(task_ranges))
    return (
        df.withColumn("place", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(task_ranges_df, business_date() == F.col("task_date"))
        .withColumn(
            TASK_COLUMN, (F.col("first_task") + F.pmod("place", "n_tasks")).cast("int")
        )
    )


def silver_compaction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write `silver_bars` as several files per date, compact it, and return per-date statistics."""
    lake = Lake.temporary(spark)
    bars = read_dataset(spark, inputs, "silver_bars")
    n_writers = max(3, spark.sparkContext.defaultParallelism // 2)
    lake.silver.overwrite(bars.repartition(n_writers), unshuffled)

    result = compact_silver(lake)
    before = summarize_files_by_date(result.files_before)
    after = summarize_files_by_date(result.files_after)
    file_counts = before.select(
        "business_date", F.col("n_files").alias("files_before")
    ).join(
        after.select("business_date", F.col("n_files").alias("files_after")),
        "business_date",
    )
    return (
        lake.silver.read()
        .groupBy(*DAY_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("asset").alias("n_assets"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .join(file_counts, business_date() == F.col("business_date"))
        .drop("business_date")
    )
