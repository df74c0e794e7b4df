"""Transformations from fetched bars to bronze records, and from bronze to silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName
from ticklake.functions.dates import date_partition_values
from ticklake.functions.times import (
    MINUTE,
    floor_time,
    format_bar_time,
    parse_bar_time,
    format_snapshot_name,
    utc_date,
    utc_hour,
)
from ticklake.operators.dedup import (
    DedupOrder,
    deduplicate_by_order,
    deduplicate,
    prefer_latest,
    prefer_lowest,
)
from ticklake.schemas import (
    BRONZE_COLUMNS,
    DAY_COLUMNS,
    LOAD_ID,
    PRICE_DECIMALS,
    SILVER_NAMES,
    VOLUME_DECIMALS,
)

SNAPSHOT_KEY = ("business_date", "snapshot_at")

# Deduplication key within a business date. The timestamp is still a raw string at this stage.
BAR_KEY = ("asset_ticker", "timestamp")

# The load id is a random tag, not a version: this order only makes reruns deterministic.
TIE_BREAKERS = (
    LOAD_ID,
    "price_close",
    "volume_24h",
    "price_open",
    "price_high",
    "price_low",
)
SILVER_TIE_BREAKERS = tuple(SILVER_NAMES.get(name, name) for name in TIE_BREAKERS)


def prefer_latest_snapshot() -> DedupOrder:
    """Prefer the bronze record from the latest snapshot."""
    return prefer_latest("snapshot_at") | prefer_lowest(*TIE_BREAKERS)


def format_records(feed: DataFrame) -> DataFrame:
    """Convert fetched bars to bronze, truncating times to the minute and rounding values half up."""
    return feed.select(
        format_bar_time(floor_time("bar_time", MINUTE)).alias("timestamp"),
        F.col("ticker").alias("asset_ticker"),
        *(
            F.round(f"{field}_px", PRICE_DECIMALS).alias(f"price_{field}")
            for field in ("open", "high", "low", "close")
        ),
        F.round("volume", VOLUME_DECIMALS).alias("volume_24h"),
        F.col("load_id").alias(LOAD_ID),
        *SNAPSHOT_KEY,
    )


def with_day_partitions(
    df: DataFrame, day: ColumnOrName = "business_date"
) -> DataFrame:
    """Add `year`, `month` and `day` partition columns from the given date."""
    return df.withColumns(date_partition_values(day))


def with_hour_partitions(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Add UTC `year`, `month`, `day` and `hour` partition columns from the given timestamp."""
    hour = F.lpad(utc_hour(timestamp).cast("string"), 2, "0")
    return df.withColumns({**date_partition_values(utc_date(timestamp)), "hour": hour})


def with_snapshot_partitions(records: DataFrame) -> DataFrame:
    """Add the date and `snapshot` partition columns used to land each record."""
    return with_day_partitions(records).withColumn(
        "snapshot", format_snapshot_name("snapshot_at")
    )


def with_silver_names(records: DataFrame) -> DataFrame:
    """Rename the ticker, close and bar volume columns to `asset`, `price` and `volume`."""
    return records.withColumnsRenamed(SILVER_NAMES)


def with_parsed_time(records: DataFrame) -> DataFrame:
    """Parse the `timestamp` string. Unparseable values become null and their rows are kept."""
    return records.withColumn("timestamp", parse_bar_time("timestamp"))


def to_silver_schema(records: DataFrame) -> DataFrame:
    """Convert bronze records to silver column names and types. Other columns pass through."""
    return with_silver_names(with_parsed_time(records))


def deduplicate_records(records: DataFrame, reproducible: bool = True) -> DataFrame:
    """Keep one bronze record per `year`, `month`, `day`, ticker and raw timestamp string.

    The key includes the date, so processing a range gives the same rows as processing each date
    separately. If `reproducible` is false, an arbitrary duplicate is kept, which lets Spark hash
    the records instead of sorting them.
    """
    records = records.select(*BRONZE_COLUMNS, *DAY_COLUMNS)
    keys = [*BAR_KEY, *DAY_COLUMNS]
    if reproducible:
        return deduplicate(records, keys, prefer_lowest(*TIE_BREAKERS))
    return records.dropDuplicates(keys)


def refine(records: DataFrame, reproducible: bool = True) -> DataFrame:
    """Transform bronze records to silver.

    Deduplication runs before parsing, so each distinct malformed timestamp keeps its own row.
    """
    return to_silver_schema(deduplicate_records(records, reproducible))


def drop_superseded_records(ticks: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_records`, per `business_date`, keeping the latest `snapshot_at`."""
    records = ticks.select(*BRONZE_COLUMNS, *SNAPSHOT_KEY)
    order = [F.desc_nulls_first("snapshot_at"), *map(F.asc_nulls_last, TIE_BREAKERS)]
    return with_day_partitions(
        deduplicate_by_order(records, [*BAR_KEY, "business_date"], order)
    ).drop(*SNAPSHOT_KEY)
