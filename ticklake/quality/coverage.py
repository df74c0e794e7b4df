"""Completeness checks for each asset against the expected grid of 1,440 minutes per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.dates import DateArgument, business_date, parse_date
from ticklake.functions.times import (
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from ticklake.operators.bars import filter_valid_rows
from ticklake.operators.partitioning import spread
from ticklake.operators.records import to_silver_schema
from ticklake.operators.running import with_running_totals, running_max
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset


def build_minute_grid(ticker_list_df: DataFrame, day: DateArgument) -> DataFrame:
    """Return a complete snapshot's expected bars: one row per list entry and minute of a UTC day."""
    day_start_minute = (
        F.unix_date(F.lit(parse_date(day))).cast("bigint") * MINUTES_PER_DAY
    )
    minutes = F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1)))
    return (
        spread(ticker_list_df, "entry_id")
        .select(
            "entry_id", F.col("ticker").alias("asset"), minutes.alias("minute_of_day")
        )
        .withColumn(
            "minute",
            time_bucket_start(day_start_minute + F.col("minute_of_day"), MINUTE),
        )
    )


def compute_daily_coverage(silver_df: DataFrame) -> DataFrame:
    """Compute the fraction of minutes present per asset and day, from its first bar date to its last.

    Days without bars have zero coverage. Days outside the table's business date range are excluded.
    """
    date_bounds = F.struct(
        F.min(business_date()).alias("first"), F.max(business_date()).alias("last")
    )
    date_range = silver_df.select(*DAY_COLUMNS).distinct().agg(date_bounds).scalar()
    next_trade_date = F.lead("traded_on").over(
        Window.partitionBy("asset").orderBy("traded_on")
    )
    intervals_df = _count_traded_minutes(silver_df).withColumns(
        {
            "start": F.greatest("traded_on", date_range["first"]),
            "end": F.least(
                F.coalesce(F.date_sub(next_trade_date, 1), "traded_on"),
                date_range["last"],
            ),
        }
    )
    dates = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))
    minutes_present = F.when(
        F.col("bar_date") == F.col("traded_on"), F.col("minutes")
    ).otherwise(0)
    return intervals_df.withColumn("bar_date", F.explode(dates)).select(
        "asset",
        "bar_date",
        minutes_present.alias("minutes_present"),
        (minutes_present / MINUTES_PER_DAY).alias("coverage"),
        (minutes_present == MINUTES_PER_DAY).alias("is_complete"),
    )


def compute_grid_completeness(
    ticker_list_df: DataFrame, ticks_df: DataFrame
) -> DataFrame:
    """Compute the fraction of the listed tickers' minute grid delivered for each business date.

    A bar counts only if it falls on its business date and its ticker exactly matches a list entry.
    """
    listed_df = ticker_list_df.select(F.col("ticker").alias("asset")).distinct()
    same_day_bars_df = to_silver_schema(ticks_df).filter(
        utc_date("timestamp") == F.col("business_date")
    )
    coverage_df = (
        _count_traded_minutes(same_day_bars_df)
        .join(listed_df, "asset")
        .groupBy(F.col("traded_on").alias("business_date"))
        .agg(
            F.count("*").alias("n_delivered"),
            F.count_if(F.col("minutes") == MINUTES_PER_DAY).alias("n_complete"),
            F.sum("minutes").alias("minutes_present"),
        )
    )
    dates_df = ticks_df.select("business_date").distinct()
    completeness = F.try_divide("minutes_present", F.col("n_listed") * MINUTES_PER_DAY)
    return (
        dates_df.withColumn("n_listed", listed_df.agg(F.count("*")).scalar())
        .join(coverage_df, "business_date", "left")
        .fillna(0)
        .withColumn("completeness", completeness)
    )


def _count_traded_minutes(silver_df: DataFrame) -> DataFrame:
    """Count distinct minutes per asset and day, using hourly bitmasks to reduce shuffle size."""
    minute_of_hour = F.pmod(time_bucket_index("timestamp", MINUTE), F.lit(60)).cast(
        "int"
    )
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), minute_of_hour)
    return (
        filter_valid_rows(silver_df)
        .groupBy("asset", time_bucket_index("timestamp", HOUR).alias("hour_no"))
        .agg(F.bit_or(minute_bit).alias("minute_bits"))
        .groupBy(
            "asset", utc_date(time_bucket_start("hour_no", HOUR)).alias("traded_on")
        )
        .agg(F.sum(F.bit_count("minute_bits")).cast("int").alias("minutes"))
    )


def find_gaps(silver_df: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between an asset's consecutive bars, including across midnight."""
    minutes_df = filter_valid_rows(silver_df).select(
        "asset", time_bucket_index("timestamp", MINUTE).alias("minute")
    )
    minute = F.col("minute")
    prev_minute = F.col("before")
    lagged_df = with_running_totals(
        minutes_df.distinct(),
        {"before": running_max("minute").before()},
        order=["minute"],
        block=F.floor(minute / MINUTES_PER_DAY),
    )
    n_missing = F.coalesce(minute - prev_minute - 1, F.lit(0))
    return lagged_df.filter(n_missing > 0).select(
        "asset",
        time_bucket_start(prev_minute + 1, MINUTE).alias("gap_start"),
        time_bucket_start(minute - 1, MINUTE).alias("gap_end"),
        n_missing.alias("missing_minutes"),
    )


def minute_grid(
    spark: SparkSession, inputs: Inputs, day: str = "2026-03-15"
) -> DataFrame:
    """Return the bars expected in a complete snapshot of `ticker_list` for one business date."""
    return build_minute_grid(read_dataset(spark, inputs, "ticker_list"), day)


def minute_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report daily minute coverage for each asset in `silver_bars`."""
    return compute_daily_coverage(read_dataset(spark, inputs, "silver_bars"))


def snapshot_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the completeness of each date in `bronze_ticks` against the `ticker_list` minute grid."""
    return compute_grid_completeness(
        read_dataset(spark, inputs, "ticker_list"),
        read_dataset(spark, inputs, "bronze_ticks"),
    )


def missing_minute_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the minutes missing from `silver_bars` as ranges to backfill."""
    return find_gaps(read_dataset(spark, inputs, "silver_bars"))
