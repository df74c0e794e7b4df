"""Builders for small test rows and files, with sensible defaults for unspecified fields."""

import json
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import records
from ticklake.functions.dates import partition_path
from ticklake.schemas import parse_column_names
from ticklake.sources.datasets import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

# Test datetimes are timezone-naive and represent UTC.
START = datetime(2026, 3, 7)
DAY_1, DAY_2, DAY_3 = (START.date() + timedelta(days=n) for n in range(3))


def time_at(minutes: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of `DAY_1`."""
    return START + timedelta(minutes=minutes, **offset)


def partition_values(day: date) -> dict:
    return {"year": f"{day:%Y}", "month": f"{day:%m}", "day": f"{day:%d}"}


def make_bar(
    asset, timestamp, price=10.0, volume=1.0, filed: date | None = None, **others
) -> dict:
    """Build a silver row, partitioned by its timestamp's date unless `filed` overrides it."""
    return {
        "timestamp": timestamp,
        "asset": asset,
        **dict.fromkeys(("price_open", "price_high", "price_low", "price"), price),
        "volume": volume,
        "engine_metadata_load_id": 100_000,
        **partition_values(filed or timestamp or DAY_1),
        **others,
    }


def make_bar_series(
    asset: str, prices: Iterable[float], minutes_apart: float = 1
) -> list[dict]:
    """Build evenly spaced silver rows from the start of `DAY_1`."""
    return [
        make_bar(asset, time_at(i * minutes_apart), float(price))
        for i, price in enumerate(prices)
    ]


def record(
    ticker, timestamp, close=10.0, volume=1.0, load_id=100_000, **others
) -> dict:
    """Build a bronze record, converting a datetime timestamp to the expected string format."""
    return {
        "timestamp": str(timestamp) if isinstance(timestamp, datetime) else timestamp,
        "asset_ticker": ticker,
        **dict.fromkeys(
            ("price_open", "price_high", "price_low", "price_close"), close
        ),
        "volume_24h": volume,
        "engine_metadata_load_id": load_id,
        **others,
    }


def as_snapshot_rows(
    business_date: date, rows: Iterable[dict], hours_late: int = 0
) -> list[dict]:
    """Add the business date and snapshot time to rows. Snapshots are due at 10:00 the next day."""
    snapshot_at = datetime.combine(business_date, time(10)) + timedelta(
        days=1, hours=hours_late
    )
    return [
        {**row, "business_date": business_date, "snapshot_at": snapshot_at}
        for row in rows
    ]


def make_feed_bar(ticker, bar_time, close=10.0, volume=1.0, attempt=1) -> dict:
    """Build a feed bar without snapshot metadata; use `as_snapshot_rows` to add it."""
    return {
        "bar_time": bar_time,
        "ticker": ticker,
        **dict.fromkeys(("open_px", "high_px", "low_px", "close_px"), close),
        "volume": volume,
        "load_id": 100_000,
        "attempt": attempt,
    }


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    columns = parse_column_names(schema)
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, SCHEMAS["silver_bars"], rows)


def create_ticks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, SCHEMAS["bronze_ticks"], rows)


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, SCHEMAS["feed_bars"], rows)


def snapshot_files(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    """Create a `snapshot_files` DataFrame from a mapping of file path to contents."""
    rows = [(path, START, body) for path, body in bodies.items()]
    return create_df(spark, SCHEMAS["snapshot_files"], rows)


def write_snapshot_file(
    lake_root: Path, day: date, rows: list[dict], name: str = "a"
) -> None:
    """Write a bronze snapshot in the collector's format: one file with a single-line JSON array."""
    path = lake_root / "bronze" / partition_path(day) / f"snapshot_{name}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(rows))


def data_files(table_root: Path, day: date) -> dict[Path, int]:
    """Map each Parquet file in a date partition to its modification time."""
    paths = (table_root / partition_path(day)).glob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in paths}


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_snapshot_bodies(data_dir: str) -> dict[str, str]:
    return {
        row["file_path"]: row["body"]
        for row in read_input_rows(data_dir, "snapshot_files")
    }
