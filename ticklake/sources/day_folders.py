"""The `year=/month=/day=` partition layout shared by all three layers."""

import re
from collections.abc import Collection, Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ticklake.functions.dates import (
    business_date,
    partition_path,
    partition_values_from_path,
    month_folder,
    table_relative_path,
)
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.storage import Location

# Spark's hidden metadata columns for a row's source file and its modification time.
FILE_URI = "_metadata.file_path"
FILE_MODIFICATION_TIME = "_metadata.file_modification_time"

_MONTH_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]"
_DAY_GLOB = "day=[0-9][0-9]"
_FILE_LISTING_SCHEMA = (
    "business_date date, file_path string, n_bytes bigint, modified_at timestamp"
)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


def collect_partition_dates(df: DataFrame) -> list[date]:
    """Collect the distinct partition dates, sorted. At most one row per day reaches the driver."""
    return sorted(
        date(*map(int, row)) for row in df.select(*DAY_COLUMNS).distinct().collect()
    )


def get_relative_paths(locations: Iterable[Location]) -> list[str]:
    """Return each location's table-relative path, starting at its `year=` directory."""
    return [f"year={location.uri.rpartition('/year=')[2]}" for location in locations]


def day_of_path(path: str) -> date:
    """Parse the partition date from a path that starts with `year=`."""
    return date(*map(int, re.findall(r"=(\d+)", path)[:3]))


def summarize_files_by_date(files_df: DataFrame) -> DataFrame:
    """Aggregate a file listing into file count and total size per business date."""
    return files_df.groupBy("business_date").agg(
        F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )


class DatePartitionedTable:
    """A date-partitioned table whose data files match the `data_files` glob."""

    root: Location
    data_files: str

    def days(self, candidates: Collection[date] | None = None) -> list[date]:
        """Return the sorted partition dates, optionally restricted to `candidates`."""
        return [
            day
            for day in self._list_months(candidates)
            if candidates is None or day in candidates
        ]

    def files(self, days: Collection[date] | None = None) -> DataFrame:
        """List the dates' data files as of this call, one row per file, without opening them."""
        spark = self.root.spark
        paths = self._folders(days)
        if not paths:
            return create_empty_df(spark, _FILE_LISTING_SCHEMA)
        files_df = self._file_reader().format("binaryFile").load(paths)
        return (
            files_df.coalesce(spark.sparkContext.defaultParallelism)
            .withColumns(partition_values_from_path("path"))
            .select(
                business_date().alias("business_date"),
                table_relative_path("path").alias("file_path"),
                F.col("_metadata.file_size").alias("n_bytes"),
                F.col(FILE_MODIFICATION_TIME).alias("modified_at"),
            )
        )

    def entries(self, days: Collection[date] | None = None) -> list[str]:
        """List the paths directly under the date partitions, using one listing per month."""
        if days is None:
            return get_relative_paths(self.root.glob(f"{_MONTH_GLOB}/{_DAY_GLOB}/*"))
        locations = []
        for month, month_days in groupby(sorted(days), month_folder):
            day_numbers = ",".join(f"{day:%d}" for day in month_days)
            locations += self.root.glob(f"{month}/day={{{day_numbers}}}/*")
        return get_relative_paths(locations)

    def _list_months(self, days: Collection[date] | None) -> list[date]:
        """List the partition dates in the months containing `days`, or in all months if None."""
        months = [_MONTH_GLOB] if days is None else sorted(set(map(month_folder, days)))
        day_dirs = (
            day_dir
            for month in months
            for day_dir in self.root.glob(f"{month}/{_DAY_GLOB}")
        )
        return list(map(day_of_path, get_relative_paths(day_dirs)))

    def _folders(self, days: Collection[date] | None) -> list[str]:
        """Return the directory URIs for these dates, using one URI per fully selected month."""
        stored_days = self._list_months(days)
        selected_days = set(stored_days if days is None else days).intersection(
            stored_days
        )
        partial_months = {
            month_folder(day) for day in stored_days if day not in selected_days
        }
        # Read the latest month by day so that a concurrently added partition is not included.
        partial_months.update(map(month_folder, stored_days[-1:]))
        paths = {
            (
                partition_path(day)
                if month_folder(day) in partial_months
                else month_folder(day)
            )
            for day in selected_days
        }
        return [(self.root / path).uri for path in sorted(paths)]

    def _file_reader(self) -> DataFrameReader:
        reader = self.root.spark.read
        return reader.options(recursiveFileLookup=True, pathGlobFilter=self.data_files)

    def _stream_reader(self) -> DataStreamReader:
        self.root.make_folder()
        # By default, Spark ignores files that are over a week older than the newest file.
        reader = self.root.spark.readStream.option("maxFileAge", "36500d")
        return reader.options(recursiveFileLookup=True, pathGlobFilter=self.data_files)
