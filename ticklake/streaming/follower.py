"""Incremental aggregation of a silver table whose date partitions may be rewritten mid-stream.

A compaction, correction or rebuild replaces all files of a date, and the stream then redelivers
all of its rows. To detect this, the aggregator tracks a source file for each date. If that file no
longer exists, it discards the date's previous contribution and recomputes it. No row is lost or
double-counted, regardless of which job rewrote the date or whether its old files had been read.
"""

from abc import abstractmethod
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.dates import partition_values_from_path
from ticklake.schemas import DAY_PARTITION_SCHEMA
from ticklake.sources.day_folders import day_of_path
from ticklake.sources.storage import Location
from ticklake.sources.tables import DayTable, ParquetTable, unshuffled
from ticklake.streaming.job import StreamJob

# A tracked source file, and the first batch in which its date contributed to an output partition.
_SOURCE_FILES_SCHEMA = (
    f"file_path string, partition string, batch string, {DAY_PARTITION_SCHEMA}"
)


class IncrementalSilverAggregator(StreamJob):
    """Base class for jobs that maintain a table of partial aggregates from `silver.stream`.

    Each row returned by `condense` must come from a single business date, and include one of its
    source `file_path` values and the partition columns of `sums`.
    """

    def __init__(self, silver: DayTable, sums: ParquetTable) -> None:
        self.silver, self.sums = silver, sums

    @abstractmethod
    def add(
        self,
        batch_df: DataFrame,
        partitions: set[str],
        reset_dates: list[date],
        batch_label: str,
    ) -> None:
        """Merge a batch into `partitions`, discarding previous contributions from `reset_dates`."""

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: Location,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        # Tracked files are part of the checkpoint state, so a new checkpoint resets every date.
        self._witnesses = DayTable(checkpoint / "witnesses", _SOURCE_FILES_SCHEMA)
        return super().start(stream_df, checkpoint, trigger_interval)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        source_dir = F.substring_index("file_path", "/", 3)
        partition = self.sums.partition()
        batch_rows = (
            batch_df.groupBy(source_dir, partition).agg(F.min("file_path")).collect()
        )
        batch_files = {
            (day_of_path(path), partition): path for _, partition, path in batch_rows
        }
        days = {day for day, _ in batch_files}
        if not days:
            return
        existing_files = set(self.silver.entries(days))
        tracked_rows = (
            self._witnesses.read(days).filter(F.col("batch") != batch_label).collect()
        )
        tracked_files = [
            (day_of_path(row.file_path), row.partition, row.file_path)
            for row in tracked_rows
        ]
        valid_keys = {
            (day, partition)
            for day, partition, path in tracked_files
            if path in existing_files
        }
        reset_dates = days - {day for day, _ in valid_keys}

        self._note(
            {key: path for key, path in batch_files.items() if key not in valid_keys},
            batch_label,
        )
        stale_partitions = {
            partition for day, partition, _ in tracked_files if day in reset_dates
        }
        self.add(
            batch_df,
            stale_partitions | {partition for _, partition in batch_files},
            sorted(reset_dates),
            batch_label,
        )

    def _note(
        self, source_files: dict[tuple[date, str], str], batch_label: str
    ) -> None:
        if source_files:
            rows = [
                {"file_path": path, "partition": partition, "batch": batch_label}
                for (_, partition), path in sorted(source_files.items())
            ]
            files_df = self.silver.root.spark.createDataFrame(
                pa.Table.from_pylist(rows)
            )
            self._witnesses.append(
                files_df.withColumns(partition_values_from_path("file_path")),
                unshuffled,
            )
