"""Streaming jobs that monitor the feed's latest prices and outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_positive
from ticklake.functions.times import (
    DAY,
    MINUTE,
    shift_time,
    time_bucket_index,
    utc_date,
)
from ticklake.operators.dedup import upsert
from ticklake.operators.records import with_day_partitions
from ticklake.operators.runs import merge_runs, merge_runs_within_days
from ticklake.schemas import DAY_PARTITION_SCHEMA
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import collect_partition_dates
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import DayTable, ParquetTable
from ticklake.streaming.job import StreamJob
from ticklake.streaming.replay import replay

_LATEST_PRICES_SCHEMA = """asset string, bar_time timestamp, price double, snapshot_at timestamp, attempt int,
    shard int"""
_SESSIONS_SCHEMA = f"asset string, first_at timestamp, last_at timestamp, n_rows bigint, {DAY_PARTITION_SCHEMA}"

# Columns compared in order to find an asset's latest bar; higher values are newer.
_RECENCY_COLUMNS = ("bar_time", "snapshot_at", "attempt", "price")


class LatestPrices(StreamJob):
    """Maintains the latest close price per asset. An older bar never replaces a newer one.

    Batches are compared against the table itself, so retries are idempotent. The table is
    hash-partitioned by asset into `shards` partitions, and a batch rewrites only those it affects.
    Do not change `shards` for an existing table.
    """

    input_columns = ("ticker", "bar_time", "close_px", "snapshot_at", "attempt")

    def __init__(self, root: Location, shards: int = 8) -> None:
        self.prices = ParquetTable(
            root, _LATEST_PRICES_SCHEMA, partition_by=["shard"], sort_by=["asset"]
        )
        self.shards = shards

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bars_df = _extract_valid_bars(stream_df).withColumnRenamed("close_px", "price")
        return bars_df.filter(is_positive("price"))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        # Without this, every read of the cached batch runs one task per shuffle partition, even
        # with few assets. This setting only affects the batch's own session.
        conf = batch_df.sparkSession.conf
        conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
        return (
            batch_df.groupBy("asset")
            .agg(F.max(F.struct(*_RECENCY_COLUMNS)).alias("newest"))
            .select("asset", "newest.*")
            .withColumn(
                "shard", F.pmod(F.xxhash64("asset"), F.lit(self.shards)).cast("int")
            )
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        shards = [row.shard for row in batch_df.select("shard").distinct().collect()]

        def upsert_prices() -> DataFrame:
            existing_df = self.prices.read().filter(F.col("shard").isin(shards))
            is_stale = [
                batch_df["asset"] == existing_df["asset"],
                _build_recency_key(batch_df) <= _build_recency_key(existing_df),
            ]
            return upsert(
                existing_df,
                batch_df.join(existing_df, is_stale, "left_anti"),
                ["asset"],
            )

        self.prices.rewrite(upsert_prices)

    def result(self) -> DataFrame:
        return self.prices.read().drop("attempt", "shard")


class FeedSessions(StreamJob):
    """Groups each asset's bars into sessions with gaps of at most `max_pause_seconds`.

    Stored sessions are split at midnight, so a late bar that bridges two sessions rewrites only
    one date partition. `result` merges sessions across dates.
    """

    input_columns = ("ticker", "bar_time")

    def __init__(self, root: Location, max_pause_seconds: int = 5 * MINUTE) -> None:
        self.pieces = DayTable(root, _SESSIONS_SCHEMA, sort_by=("asset", "first_at"))
        self.max_pause_seconds = max_pause_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _extract_valid_bars(stream_df)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        # Bars in a bucket no wider than the maximum gap share a session, so pre-aggregate them.
        time_buckets = [
            time_bucket_index("bar_time", seconds)
            for seconds in (DAY, self.max_pause_seconds)
        ]
        intervals_df = batch_df.groupBy("asset", *time_buckets).agg(
            F.min("bar_time").alias("first_at"),
            F.max("bar_time").alias("last_at"),
            F.count("*").alias("n_rows"),
        )
        return with_day_partitions(intervals_df, utc_date("first_at")).select(
            *self.pieces.columns
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        def merge_sessions() -> DataFrame:
            intervals_df = self.pieces.read(
                collect_partition_dates(batch_df)
            ).unionByName(batch_df)
            return with_day_partitions(
                merge_runs_within_days(intervals_df, self._continues),
                utc_date("first_at"),
            )

        self.pieces.rewrite(merge_sessions, batch_label)

    def result(self) -> DataFrame:
        return merge_runs(self.pieces.read(), self._continues)

    def _continues(self, session: Column) -> Column:
        return F.col("first_at") <= shift_time(
            session["last_at"], self.max_pause_seconds
        )


def _extract_valid_bars(feed_df: DataFrame) -> DataFrame:
    bars_df = feed_df.withColumnRenamed("ticker", "asset")
    return bars_df.filter(F.isnotnull("asset") & F.isnotnull("bar_time"))


def _build_recency_key(bars_df: DataFrame) -> Column:
    return F.struct(*(bars_df[name] for name in _RECENCY_COLUMNS))


def stream_latest_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `feed_bars` and return the latest price for each asset."""
    feed_df = read_dataset(spark, inputs, "feed_bars")
    return replay(
        LatestPrices(create_workspace(spark) / "prices"), feed_df, "snapshot_at"
    )


def stream_feed_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `feed_bars` into per-asset sessions. Gaps between sessions indicate outages."""
    feed_df = read_dataset(spark, inputs, "feed_bars")
    return replay(
        FeedSessions(create_workspace(spark) / "sessions"), feed_df, "snapshot_at"
    )
