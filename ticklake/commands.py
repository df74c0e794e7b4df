"""CLI command handlers, called after the arguments are validated and Spark has started.

Each handler returns a report to print, or None.
"""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticklake.catalog import QUERIES
from ticklake.plans.compaction import compact_silver
from ticklake.plans.corrections import upsert_silver
from ticklake.plans.history import write_silver_as_of
from ticklake.plans.purge import purge_unlisted
from ticklake.plans.refresh import RunReport, find_available_days, ingest
from ticklake.plans.salvage import salvage
from ticklake.quality.validation import validate_records
from ticklake.schemas import FEED_SCHEMA
from ticklake.sources.datasets import LakeInputs
from ticklake.sources.lake import Lake, DeduplicationStrategy
from ticklake.sources.storage import Location
from ticklake.streaming.alerts import JumpAlerts
from ticklake.streaming.job import StreamJob
from ticklake.streaming.layers import (
    GoldUpdater,
    SilverAppender,
    SilverUpserter,
    SnapshotLoader,
)
from ticklake.streaming.monitors import FeedSessions, LatestPrices
from ticklake.streaming.windows import HourlyCandles, SlidingVwap

# A streaming job paired with the method that opens its source stream.
StreamSpec = tuple[StreamJob, Callable[..., DataFrame]]


def _silver_stream(lake: Lake) -> StreamSpec:
    if lake.survivor() is DeduplicationStrategy.LATEST:
        return SilverUpserter(lake), lake.bronze.stream_deliveries
    return SilverAppender(lake), lake.bronze.stream


LAYER_STREAMS: dict[str, Callable[[Lake], StreamSpec]] = {
    "silver": _silver_stream,
    "gold": lambda lake: (GoldUpdater(lake), lake.silver.stream),
}
LAKE_STREAMS: dict[str, Callable[[Lake, Location], StreamSpec]] = {
    "files": lambda lake, output: (SnapshotLoader(output), lake.bronze.stream_lines),
    "candles": lambda lake, output: (
        HourlyCandles(output),
        lake.bronze.stream_deliveries,
    ),
    "vwap": lambda lake, output: (SlidingVwap(lake.silver, output), lake.silver.stream),
    "jumps": lambda lake, output: (JumpAlerts(output), lake.silver.stream),
}
FEED_STREAMS = {"prices": LatestPrices, "sessions": FeedSessions}


def configure_object_store(spark: SparkSession, options: Namespace) -> None:
    """Configure the object store for every bucket in the options, resolving URIs in place."""
    resolve = partial(options.store.resolve, spark)
    options.layers = options.layers and list(map(resolve, options.layers))
    for name in ("feed", "tickers", "output", "checkpoint", "data_dir"):
        if uri := getattr(options, name, None):
            setattr(options, name, resolve(uri))


def run_daily_job(
    job: Callable[..., RunReport], spark: SparkSession, options: Namespace
) -> dict:
    return asdict(job(_open_lake(spark, options), options.first, options.last))


def run_ingest(spark: SparkSession, options: Namespace) -> dict:
    lake = _open_lake(spark, options)
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    return asdict(ingest(lake, options.first, options.last, feed=feed_df))


def run_keep(spark: SparkSession, options: Namespace) -> dict:
    _open_lake(spark, options).keep(options.survivor)
    return {"survivor": options.survivor}


def run_as_of(spark: SparkSession, options: Namespace) -> dict:
    bronze = _open_lake(spark, options).bronze
    days = find_available_days(bronze, options.days)
    write_silver_as_of(bronze, options.moment, Location(spark, options.output), days)
    return {"days": days}


def run_purge(spark: SparkSession, options: Namespace) -> dict:
    tickers_df = spark.read.parquet(options.tickers)
    return {
        "days": purge_unlisted(_open_lake(spark, options), tickers_df, options.days)
    }


def run_compact(spark: SparkSession, options: Namespace) -> dict:
    return {"days": compact_silver(_open_lake(spark, options), options.days).days}


def run_upsert(spark: SparkSession, options: Namespace) -> dict:
    lake = _open_lake(spark, options)
    days = find_available_days(lake.bronze, options.days)
    upsert_silver(lake, lake.bronze.read_deliveries(days))
    return {"days": days}


def run_screen(spark: SparkSession, options: Namespace) -> dict:
    bronze = _open_lake(spark, options).bronze
    days = find_available_days(bronze, options.days)
    result = validate_records(
        bronze.read_deliveries(days), Location(spark, options.output)
    )
    return {"days": days, "accepted": result.n_accepted, "rejected": result.n_rejected}


def run_salvage(spark: SparkSession, options: Namespace) -> dict:
    bronze = _open_lake(spark, options).bronze
    days = find_available_days(bronze, options.days)
    result = salvage(bronze.read_files(days), Location(spark, options.output))
    return {
        "days": days,
        "records": result.n_records,
        "damaged_files": result.n_damaged_files,
    }


def run_follow(spark: SparkSession, options: Namespace) -> None:
    _run_stream(*LAYER_STREAMS[options.job](_open_lake(spark, options)), options)


def run_watch(spark: SparkSession, options: Namespace) -> None:
    lake = _open_lake(spark, options)
    output = Location(spark, options.output)
    _run_stream(*LAKE_STREAMS[options.job](lake, output), options)


def run_watch_feed(spark: SparkSession, options: Namespace) -> None:
    open_stream = partial(spark.readStream.load, options.feed, "parquet", FEED_SCHEMA)
    _run_stream(
        FEED_STREAMS[options.job](Location(spark, options.output)), open_stream, options
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    inputs = options.data_dir
    if options.layers:
        inputs = LakeInputs(_open_lake(spark, options), options.days, options.data_dir)
    result_df = QUERIES[options.name](spark, inputs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, *options.layers)


def _run_stream(
    job: StreamJob, open_stream: Callable[..., DataFrame], options: Namespace
) -> None:
    stream = open_stream(maxBytesPerTrigger=options.batch_bytes)
    checkpoint = Location(stream.sparkSession, options.checkpoint)
    job.start(stream, checkpoint, options.every).awaitTermination()
