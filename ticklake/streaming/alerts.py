"""Alerts on close price jumps between consecutive minutes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.functions.numbers import magnitude_band
from ticklake.functions.times import MINUTE, shift_time, utc_date
from ticklake.operators.bars import filter_valid_rows
from ticklake.operators.records import with_day_partitions, with_hour_partitions
from ticklake.schemas import DAY_COLUMNS, DAY_PARTITION_SCHEMA, HOUR_PARTITION_SCHEMA
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import day_of_path
from ticklake.sources.storage import (
    Location,
    WorkFolder,
    materialise,
    scratch,
    create_workspace,
)
from ticklake.sources.tables import DayTable, HourPartitionedTable
from ticklake.streaming.job import StreamJob, build_time_range_filter
from ticklake.streaming.replay import replay

_CLOSE_FIELDS = "asset string, timestamp timestamp, price double"
_CLOSES_SCHEMA = f"{_CLOSE_FIELDS}, batch string, {HOUR_PARTITION_SCHEMA}"
_ALERTS_SCHEMA = (
    f"{_CLOSE_FIELDS}, prev_price double, ratio double, {DAY_PARTITION_SCHEMA}"
)
_ALERT_KEY = ["asset", "timestamp", "price", "prev_price"]

# Each price band is about 0.1% wide, well below any practical alert threshold.
_BANDS_PER_DOUBLING = 512


class JumpAlerts(StreamJob):
    """Alert on each pair of an asset's closes, one minute apart, that differ by more than `jump`.

    Close prices are kept in a state table, so they may arrive out of order and arbitrarily late.
    New alerts are deduplicated against stored ones, so reprocessing a batch is safe.
    """

    input_columns = ("asset", "timestamp", "price")

    def __init__(self, root: Location, jump: float = 0.02) -> None:
        self.closes = HourPartitionedTable(
            root / "closes", _CLOSES_SCHEMA, sort_by=("timestamp",)
        )
        self.alerts = DayTable(root / "alerts", _ALERTS_SCHEMA)
        self.jump = jump

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_rows(stream_df, "price")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return with_hour_partitions(batch_df.distinct(), "timestamp")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.closes.append(batch_df.withColumn("batch", F.lit(batch_label)))
        timestamps = F.array(
            *(shift_time("timestamp", offset) for offset in (-MINUTE, 0, MINUTE))
        )
        join_keys_df = batch_df.select(
            "asset", F.explode(timestamps).alias("timestamp")
        )
        hours = self.closes.partitions_of(
            with_hour_partitions(join_keys_df, "timestamp")
        )
        time_filter = build_time_range_filter(batch_df, MINUTE)
        closes_df = (
            self.closes.read(hours)
            .filter(time_filter)
            .join(join_keys_df, join_keys_df.columns, "left_semi")
            .withColumn("is_new", F.col("batch") == batch_label)
        )
        existing_df = self.alerts.read(set(map(day_of_path, hours))).filter(time_filter)
        with scratch(batch_df.sparkSession) as workspace:
            new_df = _find_new_jumps(closes_df, self.jump, workspace).join(
                existing_df, _ALERT_KEY, "left_anti"
            )
            self.alerts.append(with_day_partitions(new_df, utc_date("timestamp")))

    def result(self) -> DataFrame:
        return self.alerts.read().drop(*DAY_COLUMNS)


def _find_new_jumps(
    closes_df: DataFrame, threshold: float, workspace: WorkFolder
) -> DataFrame:
    """Return distinct pairs of closes, at least one new, whose relative change exceeds `threshold`.

    A timestamp may have many conflicting closes, so joining them all would be quadratic. Prices
    are first bucketed into narrow bands, and only band pairs whose min/max prices breach the
    threshold are joined back to individual closes. Closes and bands are materialized so that Spark
    can split skewed timestamps in the joins.
    """
    band = magnitude_band("price", _BANDS_PER_DOUBLING).alias("band")
    deduped_df = closes_df.groupBy("asset", "timestamp", "price").agg(
        F.max("is_new").alias("is_new")
    )
    prices_df = materialise(deduped_df.select("*", band), workspace)
    bands_df = prices_df.groupBy("asset", "timestamp", "band", "is_new").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    bands_df = materialise(bands_df, workspace)

    def exceeds_threshold(price_col: str, prev_price_col: str) -> Column:
        return ~(F.col(price_col) / F.col(prev_price_col)).between(
            1 - threshold, 1 + threshold
        )

    return (
        bands_df.join(_shift_forward_one_minute(bands_df), ["asset", "timestamp"])
        .filter(F.col("is_new") | F.col("prev_is_new"))
        .filter(
            exceeds_threshold("high", "prev_low")
            | exceeds_threshold("low", "prev_high")
        )
        .join(prices_df, ["asset", "timestamp", "band", "is_new"])
        .join(
            _shift_forward_one_minute(prices_df),
            ["asset", "timestamp", "prev_band", "prev_is_new"],
        )
        .filter(exceeds_threshold("price", "prev_price"))
        .select(*_ALERT_KEY)
        .distinct()
        .withColumn("ratio", F.col("price") / F.col("prev_price"))
    )


def _shift_forward_one_minute(df: DataFrame) -> DataFrame:
    """Shift timestamps forward by one minute and prefix the non-key columns with `prev_`."""
    value_columns = df.drop("asset", "timestamp").columns
    return df.select(
        "asset",
        shift_time("timestamp", MINUTE).alias("timestamp"),
        *(F.col(name).alias(f"prev_{name}") for name in value_columns),
    )


def stream_price_jump_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `silver_bars` and alert when a close price changes by more than 2% in one minute."""
    silver_df = read_dataset(spark, inputs, "silver_bars")
    return replay(JumpAlerts(create_workspace(spark)), silver_df, business_date())
