"""Input tables for the named queries, read from a data directory or directly from a lake."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticklake.schemas import (
    DELIVERED_SCHEMA,
    FEED_SCHEMA,
    SILVER_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from ticklake.sources.lake import Lake

SCHEMAS = {
    "bronze_ticks": DELIVERED_SCHEMA,
    "silver_bars": SILVER_SCHEMA,
    "feed_bars": FEED_SCHEMA,
    "snapshot_files": SNAPSHOT_FILE_SCHEMA,
    "step_returns": "asset string, step_at timestamp, step_return double",
    "ticker_list": "entry_id bigint, ticker string",
    "run_requests": "run_id bigint, requested_at timestamp, date_arg string",
}


class MissingTableError(LookupError):
    """Raised when a query requires a table that is missing from its inputs."""


@dataclass(frozen=True)
class LakeInputs:
    """Input tables read directly from a lake, optionally filtered by business date.

    Tables that are not stored in a lake, such as the ticker list, are read from `data_dir`.
    """

    lake: Lake
    days: Collection[date] | None = None
    data_dir: str | None = None


# A string is the path or URI of a data directory containing one `<name>.parquet` per table.
Inputs = str | LakeInputs


def read_dataset(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    if not isinstance(inputs, LakeInputs):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{inputs}/{name}.parquet")
    lake_readers = {
        "bronze_ticks": inputs.lake.bronze.read_deliveries,
        "snapshot_files": inputs.lake.bronze.read_files,
        "silver_bars": inputs.lake.silver.read,
    }
    if name in lake_readers:
        return lake_readers[name](inputs.days)
    if inputs.data_dir is None:
        raise MissingTableError(
            f"a lake has no table {name}; name a data folder that holds it"
        )
    return read_dataset(spark, inputs.data_dir, name)
