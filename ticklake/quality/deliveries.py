"""Snapshot delivery audits: row counts, latency and ticker coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numbers import has_multiple_values
from ticklake.functions.text import normalise_ticker
from ticklake.functions.times import MINUTE, time_bucket_index, utc_date
from ticklake.operators.medians import median_of_ranked, rank_counts
from ticklake.operators.records import BAR_KEY, SNAPSHOT_KEY, with_parsed_time
from ticklake.sources.datasets import Inputs, read_dataset


def count_deliveries(ticks_df: DataFrame) -> DataFrame:
    """Count rows, assets and first-seen bars per snapshot, plus total rows for its business date."""
    bar_key = ["business_date", *BAR_KEY]
    delivery_key = [*SNAPSHOT_KEY, "asset_ticker"]
    is_bar = F.isnull("snapshot_at")
    # A single scan yields one row per bar (with its first snapshot) and one per snapshot and asset.
    return (
        ticks_df.withColumn("taken_at", F.col("snapshot_at"))
        .groupingSets([bar_key, delivery_key], *bar_key, "snapshot_at")
        .agg(F.min("taken_at").alias("taken_at"), F.count("*").alias("n_rows"))
        .groupBy("business_date", "taken_at")
        .agg(
            F.sum(F.when(~is_bar, F.col("n_rows"))).alias("n_rows"),
            F.count(F.when(~is_bar, F.col("asset_ticker"))).alias("n_assets"),
            F.count_if(is_bar).alias("n_new"),
        )
        .withColumnRenamed("taken_at", "snapshot_at")
        .withColumn(
            "day_rows", F.sum("n_rows").over(Window.partitionBy("business_date"))
        )
    )


def measure_lateness(ticks_df: DataFrame) -> DataFrame:
    """Compute bar counts and arrival delays per business date and its offset from the bar date.

    `days_late` is negative when the business date precedes the bar date. Both `days_late` and the
    delays are null for unparseable timestamps.
    """
    days_late = F.datediff("business_date", utc_date("timestamp")).alias("days_late")
    delays_df = with_parsed_time(ticks_df).select(
        F.struct("business_date", days_late).alias("filing"),
        (F.unix_seconds("snapshot_at") - F.unix_seconds("timestamp")).alias("delay"),
        "asset_ticker",
    )
    # A single scan yields one row per delay and one per asset. Assets are counted under a null delay.
    counts_df = (
        delays_df.groupingSets(
            [["filing", "delay"], ["filing", "asset_ticker"]], *delays_df.columns
        )
        .agg((F.count("*") * F.grouping("asset_ticker")).alias("n_rows"))
        .groupBy("filing", "delay")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("asset_ticker").alias("n_assets"))
    )
    metrics = {
        "n_rows": F.sum("n_rows"),
        "n_assets": F.sum("n_assets"),
        "median_delay_s": median_of_ranked("delay"),
        "max_delay_s": F.max("delay"),
    }
    return (
        rank_counts(counts_df, ["filing"], "delay")
        .groupBy("filing.business_date", "filing.days_late")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def audit_tickers(ticker_list_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Count list entries, delivered rows and distinct spellings per normalised ticker."""
    listed_df = ticker_list_df.groupBy(normalise_ticker("ticker").alias("ticker")).agg(
        F.count("*").alias("n_entries")
    )
    raw_tickers_df = ticks_df.groupBy("asset_ticker").agg(
        F.count("*").alias("n_rows"), F.max("business_date").alias("last_delivered")
    )
    ticker = F.nullif(normalise_ticker("asset_ticker"), F.lit(""))
    delivered_df = raw_tickers_df.groupBy(ticker.alias("ticker")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_spellings"),
        F.max("last_delivered").alias("last_delivered"),
    )
    status = (
        F.when(F.col("n_entries") == 0, "unlisted")
        .when(F.col("n_rows") == 0, "silent")
        .when(F.col("n_entries") > 1, "repeated")
        .otherwise("ok")
    )
    tickers_df = listed_df.join(delivered_df, "ticker", "full").filter(
        F.col("ticker") != ""
    )
    return tickers_df.fillna(0).withColumn("status", status)


def compare_attempts(feed_df: DataFrame) -> DataFrame:
    """Compare the final attempt of each retried snapshot with its earlier attempts.

    Bars are keyed by ticker and minute. A bar is gained if it appears only in the final attempt,
    revised if it also appears earlier with a different close, and lost if it appears only earlier.
    """
    bars_df = feed_df.groupBy(
        *SNAPSHOT_KEY, "ticker", time_bucket_index("bar_time", MINUTE)
    ).agg(
        F.max("attempt").alias("last_attempt"),
        has_multiple_values("attempt").alias("fetched_again"),
        has_multiple_values("close_px").alias("closes_differ"),
    )
    attempts_df = bars_df.groupBy(*SNAPSHOT_KEY, "last_attempt").agg(
        F.count("*").alias("n_bars"),
        F.count_if(~F.col("fetched_again")).alias("n_gained"),
        F.count_if(F.col("fetched_again") & F.col("closes_differ")).alias("n_revised"),
    )
    count_columns = ("n_bars", "n_gained", "n_revised")
    snapshots_df = attempts_df.groupBy(*SNAPSHOT_KEY).agg(
        F.max("last_attempt").alias("final_attempt"),
        *(F.max_by(name, "last_attempt").alias(name) for name in count_columns),
        (F.sum("n_bars") - F.max_by("n_bars", "last_attempt")).alias("n_lost"),
    )
    return snapshots_df.filter(F.col("final_attempt") > 1)


def feed_retry_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the bars gained, revised and lost when retries in `feed_bars` overwrite a snapshot."""
    return compare_attempts(read_dataset(spark, inputs, "feed_bars"))


def landed_row_count(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the records in `bronze_ticks` per snapshot and per business date."""
    return count_deliveries(read_dataset(spark, inputs, "bronze_ticks"))


def delivery_lateness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report arrival delays in `bronze_ticks` and count bars stored in another date's partition."""
    return measure_lateness(read_dataset(spark, inputs, "bronze_ticks"))


def ticker_list_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag tickers that are listed more than once, never delivered, unlisted or inconsistently spelt."""
    return audit_tickers(
        read_dataset(spark, inputs, "ticker_list"),
        read_dataset(spark, inputs, "bronze_ticks"),
    )
