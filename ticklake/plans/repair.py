"""Repair records with a malformed but recoverable timestamp or ticker.

The silver job does not clean either field: a malformed timestamp becomes null, and a malformed
ticker is treated as a separate asset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.text import normalise_ticker
from ticklake.functions.times import format_bar_time, parse_bar_time, utc_date
from ticklake.sources.datasets import Inputs, read_dataset

# (pattern, replacement) pairs, applied in order: strip surrounding whitespace and the UTC suffix,
# replace the T separator, add missing leading zeros, and add missing seconds.
_TIMESTAMP_REPLACEMENTS = (
    (r"\A\s+|Z?\s*\z", ""),
    (r"(?<=\d)T(?=\d)", " "),
    (r"(?<!\d)(\d)(?!\d)", "0$1"),
    (r"( \d\d:\d\d)\z", "$1:00"),
)
_SLASHED_DATE = r"\A(\d\d)/(\d\d)/(\d{4})"


def repair_records(ticks: DataFrame) -> DataFrame:
    """Normalise timestamps and tickers, keeping the originals as `raw_timestamp` and `raw_ticker`.

    Timestamps that still cannot be parsed are left unchanged. Numeric fields are never modified.
    """
    raw_timestamp = F.col("timestamp")
    repaired = F.when(
        F.isnull(parse_bar_time(raw_timestamp)),
        format_bar_time(_resolve_ambiguous_time(raw_timestamp)),
    )
    return ticks.withColumns(
        {
            "timestamp": F.coalesce(repaired, raw_timestamp),
            "asset_ticker": normalise_ticker("asset_ticker"),
            "raw_timestamp": raw_timestamp,
            "raw_ticker": F.col("asset_ticker"),
        }
    )


def _resolve_ambiguous_time(text: Column) -> Column:
    """Normalise and parse a timestamp string.

    An ambiguous date such as 02/03/2026 is parsed as day-first or month-first, whichever is closer
    to the business date.
    """
    for pattern, replacement in _TIMESTAMP_REPLACEMENTS:
        text = F.regexp_replace(text, pattern, replacement)

    def build_sort_key(timestamp: Column) -> Column:
        distance = F.abs(F.datediff(utc_date(timestamp), "business_date"))
        return F.when(
            timestamp.isNotNull(),
            F.struct(distance.alias("distance"), timestamp.alias("time")),
        )

    date_templates = F.lit(["$3-$2-$1", "$3-$1-$2"])
    candidates = F.transform(
        date_templates, lambda template: F.regexp_replace(text, _SLASHED_DATE, template)
    )
    timestamps = F.transform(candidates, parse_bar_time)
    return F.array_min(F.transform(timestamps, build_sort_key))["time"]


def bronze_repair(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the `bronze_ticks` records changed by repair, with their raw and repaired values."""
    records = repair_records(read_dataset(spark, inputs, "bronze_ticks"))
    is_timestamp_unchanged = F.equal_null("timestamp", "raw_timestamp")
    return records.filter(
        ~(is_timestamp_unchanged & F.equal_null("asset_ticker", "raw_ticker"))
    )
