"""Daily gold metrics and period rollups, computed directly from an input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.operators.metrics import (
    build_merge_aggs,
    build_metric_columns,
    summarise_days,
    build_total_aggs,
)
from ticklake.operators.records import deduplicate_records, refine, with_day_partitions
from ticklake.schemas import DAY_COLUMNS, parse_column_names
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import ParquetTable

PERIODS = ("week", "month", "year")

ROLLUP_SCHEMA = """asset string, period string, period_start date, avg_price double, max_price double,
    min_price double, total_volume double, total_ticks bigint"""


def summarise_periods(silver_df: DataFrame) -> DataFrame:
    """Compute gold metrics per asset for each week (from Monday), month and year of business dates.

    Silver is aggregated once, by day. The rollups merge those unrounded partial aggregates, so
    they match the underlying rows and avoid an average of averages.
    """
    daily_totals_df = silver_df.groupBy("asset", *DAY_COLUMNS).agg(*build_total_aggs())
    return (
        daily_totals_df.select("*", F.inline(F.array(*map(_period_struct, PERIODS))))
        .groupBy("asset", "period", "period_start")
        .agg(*build_merge_aggs())
        .select("asset", "period", "period_start", *build_metric_columns())
        .toDF(*parse_column_names(ROLLUP_SCHEMA))
    )


def write_periods(silver_df: DataFrame, target: Location) -> ParquetTable:
    """Write the output of `summarise_periods` to a table partitioned by period type."""
    table = ParquetTable(
        target,
        ROLLUP_SCHEMA,
        partition_by=["period"],
        sort_by=["period_start", "asset"],
    )
    table.overwrite(summarise_periods(silver_df))
    return table


def _period_struct(kind: str) -> Column:
    period_start = F.trunc(business_date(), kind)
    return F.struct(F.lit(kind).alias("period"), period_start.alias("period_start"))


def dedup_ticks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate `bronze_ticks` as the silver job does, without casting or renaming columns."""
    return deduplicate_records(
        with_day_partitions(read_dataset(spark, inputs, "bronze_ticks"))
    )


def daily_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute gold metrics from `bronze_ticks` in a single plan, without writing any data."""
    return summarise_days(
        refine(with_day_partitions(read_dataset(spark, inputs, "bronze_ticks")))
    )


def gold_period_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the weekly, monthly and yearly metrics for `silver_bars` and return the table."""
    silver_df = read_dataset(spark, inputs, "silver_bars")
    return write_periods(silver_df, create_workspace(spark) / "periods").read()
