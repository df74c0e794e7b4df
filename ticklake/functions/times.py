"""Parsing, formatting and bucketing of bar timestamps, always in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName, as_column

# Time bucket widths, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTES_PER_DAY = DAY // MINUTE
MICROS_PER_SECOND = 1_000_000

# yyyy-MM-dd HH:mm:ss, the only accepted format for bronze timestamps.
_BAR_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The yyyyMMddTHHmmss prefix of a snapshot name, and the start position and width of each field.
_SNAPSHOT_NAME_PATTERN = r"\A(?!0000)\d{8}T\d{4}[0-5]\d"
_SNAPSHOT_FIELDS = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))


def parse_moment(argument: datetime | str | None) -> datetime:
    """Parse a timestamp argument, defaulting to UTC. Raises `ValueError` if missing or invalid."""
    timestamp = (
        datetime.fromisoformat(argument) if isinstance(argument, str) else argument
    )
    if not isinstance(timestamp, datetime):
        raise ValueError(
            f"expected a moment such as 2026-03-11 20:42:02, got {argument!r}"
        )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _ntz_to_utc(timestamp_ntz: Column) -> Column:
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("bigint"))


def parse_bar_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC. Other formats and invalid timestamps yield null."""
    text = as_column(text)
    return _ntz_to_utc(
        F.when(text.rlike(_BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    )


def format_bar_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return (_epoch() + F.unix_seconds(timestamp).cast("interval second")).cast("string")


def format_snapshot_name(snapshot_time: ColumnOrName) -> Column:
    """Format a timestamp as a snapshot name, such as `20260316T100000`."""
    digits = F.replace(
        F.replace(format_bar_time(snapshot_time), F.lit("-")), F.lit(":")
    )
    return F.replace(digits, F.lit(" "), F.lit("T"))


def parse_snapshot_time(name: ColumnOrName) -> Column:
    """Parse the timestamp prefix of a snapshot name, or return null if it has no valid prefix."""
    name = as_column(name)
    fields = (
        name.substr(start, width).cast("int") for start, width in _SNAPSHOT_FIELDS
    )
    return _ntz_to_utc(
        F.when(name.rlike(_SNAPSHOT_NAME_PATTERN), F.try_make_timestamp_ntz(*fields))
    )


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(
    bucket_index: ColumnOrName, bucket_seconds: int | Column
) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return F.timestamp_seconds(as_column(bucket_index) * bucket_seconds)


def floor_time(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def shift_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add the given number of elapsed seconds to a timestamp."""
    micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")
