"""Row-level validation of bronze records. The silver job itself does not reject any records."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_finite, is_non_negative, is_positive
from ticklake.functions.times import parse_bar_time
from ticklake.schemas import (
    BRONZE_NUMERIC_FIELDS,
    BRONZE_PRICE_FIELDS,
    DELIVERED_SCHEMA,
)
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Tables and row counts for valid records and for rejected records with their `reason`."""

    accepted: ParquetTable
    quarantine: ParquetTable
    n_accepted: int
    n_rejected: int


def flag_ohlc(records: DataFrame) -> DataFrame:
    """Add `ohlc_ok`: true if all four prices are finite and open and close are in [low, high]."""
    return records.withColumn(
        "ohlc_ok", _all_true(*map(is_finite, BRONZE_PRICE_FIELDS), _is_ohlc_in_range())
    )


def rejection_reason() -> Column:
    """Return the first check that a bronze record fails, or null if it is valid."""
    return (
        F.when(~_all_true(F.trim("asset_ticker") != ""), "no_ticker")
        .when(F.isnull(parse_bar_time("timestamp")), "bad_timestamp")
        .when(~_all_true(*map(is_positive, BRONZE_PRICE_FIELDS)), "bad_price")
        .when(~_is_ohlc_in_range(), "bad_range")
        .when(~_all_true(is_non_negative("volume_24h")), "bad_volume")
    )


def validate_records(ticks: DataFrame, target: Location) -> ValidationResult:
    """Split records into new accepted and quarantine tables under `target`.

    Raises RuntimeError if their row counts do not add up to the input row count.
    """
    accepted = ParquetTable(target / "accepted", DELIVERED_SCHEMA, ["business_date"])
    quarantine = ParquetTable(
        target / "quarantine", f"{DELIVERED_SCHEMA}, reason string"
    )
    validated = ticks.withColumn("reason", rejection_reason())
    observation = Observation()
    n_accepted = accepted.create(
        validated.observe(observation, F.count("*")).filter(F.isnull("reason"))
    )
    n_rejected = quarantine.create(validated.filter(F.isnotnull("reason")))
    summary = f"{n_accepted} accepted and {n_rejected} rejected"
    if n_accepted + n_rejected != (n_records := sum(observation.get.values())):
        raise RuntimeError(
            f"{summary} do not add up to the input's {n_records} records"
        )
    log.info("screening: %s", summary)
    return ValidationResult(accepted, quarantine, n_accepted, n_rejected)


def profile_numeric_fields(ticks: DataFrame) -> DataFrame:
    """Count invalid values and summarise finite ones, per business date and numeric field."""
    unpivoted = ticks.unpivot(
        "business_date", list(BRONZE_NUMERIC_FIELDS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("business_date", "column_name", "value").count()
    finite_value = F.when(is_finite("value"), F.col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    mean = F.try_divide(
        F.sum(finite_value * F.col("count")), count_rows_where(is_finite("value"))
    )
    return value_counts.groupBy("business_date", "column_name").agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(F.isnull("value")).alias("n_null"),
        count_rows_where(~is_finite("value")).alias("n_not_finite"),
        count_rows_where(finite_value <= 0).alias("n_not_positive"),
        F.count(finite_value).alias("n_distinct"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        mean.alias("mean_value"),
    )


def classify_time_defects(ticks: DataFrame) -> DataFrame:
    """Count timestamps that are malformed or not minute-aligned, per business date and `defect`.

    Silver keeps 'off_minute' timestamps. All other defects become null in silver and are excluded
    from the gold tick count.
    """
    raw_time = F.col("timestamp")
    parsed_time = F.col("time")
    defect = (
        F.when(~_all_true(F.trim(raw_time) != ""), "missing")
        .when(parsed_time.isNotNull(), "off_minute")
        .when(parse_bar_time(F.trim(raw_time)).isNotNull(), "padded")
        .when(raw_time.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), "impossible")
        .when(raw_time.rlike(r"\A\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"), "unpadded")
        .when(raw_time.rlike(r"\d:\d\d"), "other_layout")
        .otherwise("junk")
    )
    return (
        ticks.withColumn("time", parse_bar_time(raw_time))
        .filter(parsed_time.isNull() | ~raw_time.endswith(":00"))
        .groupBy("business_date", defect.alias("defect"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("asset_ticker").alias("n_assets"),
            F.min(raw_time).alias("example"),
        )
    )


def _is_ohlc_in_range() -> Column:
    open_close = ("price_open", "price_close")
    return (F.col("price_high") >= F.greatest(*open_close)) & (
        F.col("price_low") <= F.least(*open_close)
    )


def _all_true(*conditions: Column) -> Column:
    """Combine the conditions with AND, treating null as false."""
    return F.coalesce(reduce(and_, conditions), F.lit(False))


def ohlc_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return `bronze_ticks` with a flag for whether open and close lie between low and high."""
    return flag_ohlc(read_dataset(spark, inputs, "bronze_ticks"))


def bronze_quarantine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the valid records of `bronze_ticks` and return the rejected ones with their reason."""
    return validate_records(
        read_dataset(spark, inputs, "bronze_ticks"), create_workspace(spark)
    ).quarantine.read()


def timestamp_defects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify malformed timestamps in `bronze_ticks` so they can be reported upstream."""
    return classify_time_defects(read_dataset(spark, inputs, "bronze_ticks"))


def bronze_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the numeric columns of `bronze_ticks` per day to detect bad deliveries early."""
    return profile_numeric_fields(read_dataset(spark, inputs, "bronze_ticks"))
