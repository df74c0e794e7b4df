"""Streaming hourly window aggregations that handle arbitrarily late bars."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.functions.times import HOUR, floor_time
from ticklake.operators.bars import filter_valid_rows
from ticklake.operators.records import to_silver_schema, with_hour_partitions
from ticklake.schemas import DAY_COLUMNS, HOUR_COLUMNS, HOUR_PARTITION_SCHEMA
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import DayTable, HourPartitionedTable
from ticklake.streaming.follower import IncrementalSilverAggregator
from ticklake.streaming.job import StreamJob
from ticklake.streaming.replay import replay, replay_silver

_VERSIONS_SCHEMA = f"""asset string, timestamp timestamp, hour_start timestamp, snapshot_at timestamp,
    price double, volume double, {HOUR_PARTITION_SCHEMA}"""

_CANDLES_SCHEMA = f"""asset string, hour_start timestamp, first_price double, last_price double,
    max_price double, min_price double, volume double, n_bars bigint, {HOUR_PARTITION_SCHEMA}"""

# Each window also stores partial sums per business date, so that a date can be retracted.
_WINDOWS_SCHEMA = f"""asset string, window_start timestamp, n_rows bigint, volume double, vwap double,
    shares array<struct<business_date date, n_rows bigint, volume double, turnover double>>,
    {HOUR_PARTITION_SCHEMA}"""
_WINDOW_KEY = ("asset", "window_start")
_WINDOW_SUM_COLUMNS = ("n_rows", "volume", "turnover")

# Columns compared in order to find a bar's latest version; higher values take precedence.
_PRECEDENCE_COLUMNS = ("snapshot_at", "price", "volume")


class HourlyCandles(StreamJob):
    """Builds hourly candles from bronze records, applying corrections from later snapshots.

    A superseded high or low cannot be retracted from a candle, so every version of a bar is kept.
    The hours affected by a batch are recomputed from the latest version of each bar.
    """

    input_columns = (
        "asset_ticker",
        "timestamp",
        "price_close",
        "volume_24h",
        "snapshot_at",
    )

    def __init__(self, root: Location) -> None:
        self.versions = HourPartitionedTable(root / "versions", _VERSIONS_SCHEMA)
        self.candles = HourPartitionedTable(
            root / "candles", _CANDLES_SCHEMA, sort_by=("asset", "hour_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bars_df = filter_valid_rows(to_silver_schema(stream_df), "price", "volume")
        hour_start = floor_time("timestamp", HOUR).alias("hour_start")
        return bars_df.select("asset", hour_start, "timestamp", *_PRECEDENCE_COLUMNS)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return with_hour_partitions(_get_latest_versions(batch_df), "hour_start")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        existing_df = self.versions.read(self.versions.partitions_of(batch_df))
        # A retried batch appends duplicates, which does not change any bar's latest version.
        self.versions.append(batch_df)
        bars_df = _get_latest_versions(batch_df.unionByName(existing_df))
        candles_df = bars_df.groupBy("asset", "hour_start").agg(
            F.min_by("price", "timestamp").alias("first_price"),
            F.max_by("price", "timestamp").alias("last_price"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_bars"),
        )
        self.candles.overwrite(with_hour_partitions(candles_df, "hour_start"))

    def result(self) -> DataFrame:
        return self.candles.read().drop(*HOUR_COLUMNS)


class SlidingVwap(IncrementalSilverAggregator):
    """Computes the volume-weighted average price (VWAP) of silver rows over sliding windows.

    Rows are not deduplicated.
    """

    input_columns = ("asset", "timestamp", "price", "volume", "file_path", *DAY_COLUMNS)

    def __init__(
        self,
        silver: DayTable,
        root: Location,
        length: str = "60 minutes",
        step: str = "15 minutes",
    ) -> None:
        super().__init__(
            silver, HourPartitionedTable(root, _WINDOWS_SCHEMA, sort_by=_WINDOW_KEY)
        )
        self.length, self.step = length, step

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        traded_df = filter_valid_rows(stream_df, "price", "volume").filter(
            F.col("volume") > 0
        )
        return traded_df.withColumn("turnover", F.col("price") * F.col("volume"))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        window_start = F.window("timestamp", self.length, self.step)["start"]
        windowed_df = batch_df.withColumns(
            {"window_start": window_start, "n_rows": F.lit(1)}
        )
        grouped = windowed_df.groupBy(
            *_WINDOW_KEY, "file_path", business_date().alias("business_date")
        )
        return with_hour_partitions(grouped.agg(*_build_window_sums()), "window_start")

    def add(
        self,
        batch_df: DataFrame,
        partitions: set[str],
        reset_dates: list[date],
        batch_label: str,
    ) -> None:
        def merge_windows() -> DataFrame:
            existing_df = self.sums.read(partitions).select(
                *_WINDOW_KEY, F.inline("shares")
            )
            partial_sums = F.struct("business_date", *_WINDOW_SUM_COLUMNS)
            vwap_df = (
                batch_df.select(existing_df.columns)
                .union(existing_df.filter(~F.col("business_date").isin(reset_dates)))
                .groupBy(*_WINDOW_KEY, "business_date")
                .agg(*_build_window_sums())
                .groupBy(*_WINDOW_KEY)
                .agg(
                    *_build_window_sums(), F.collect_list(partial_sums).alias("shares")
                )
                .withColumn("vwap", F.col("turnover") / F.col("volume"))
            )
            return with_hour_partitions(vwap_df, "window_start")

        self.sums.rewrite(merge_windows, batch_label, replacing=partitions)

    def result(self) -> DataFrame:
        return self.sums.read().drop("shares", *HOUR_COLUMNS)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    key_columns = ["timestamp", "asset", "hour_start"]
    latest_df = versions_df.groupBy(*key_columns).agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner")
    )
    return latest_df.select(*key_columns, "winner.*")


def _build_window_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WINDOW_SUM_COLUMNS]


def stream_hourly_candles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `bronze_ticks` into hourly candles, and return the stored table."""
    ticks_df = read_dataset(spark, inputs, "bronze_ticks")
    return replay(HourlyCandles(create_workspace(spark)), ticks_df, "snapshot_at")


def stream_sliding_vwap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `silver_bars` and return the VWAP over one-hour windows sliding every 15 minutes."""
    job = SlidingVwap(Lake.temporary(spark).silver, create_workspace(spark) / "spans")
    return replay_silver(job, read_dataset(spark, inputs, "silver_bars"))
