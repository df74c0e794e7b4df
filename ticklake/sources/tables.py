"""Tables with partition-level overwrites. Each table supports one writer at a time."""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.functions.dates import (
    partition_path,
    partition_values_from_path,
    table_relative_path,
)
from ticklake.schemas import DAY_COLUMNS, HOUR_COLUMNS
from ticklake.sources.day_folders import (
    FILE_URI,
    DatePartitionedTable,
    create_empty_df,
    get_relative_paths,
)
from ticklake.sources.storage import Location

log = logging.getLogger(__name__)

# Column that a rewrite can use to assign each row to a write task.
TASK_COLUMN = "_task"

# Distributes rows across write tasks, which determines the number of files per partition.
Layout = Callable[[DataFrame], DataFrame]


def unshuffled(rows: DataFrame) -> DataFrame:
    """Return rows unchanged, avoiding a shuffle when they all belong to one table partition."""
    return rows


def well_sized(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns; Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def _is_clustered_for_write(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Check whether writing stored rows unshuffled yields few files per partition or task."""
    files_df = rows.select(
        F.spark_partition_id().alias(TASK_COLUMN), *partition_by
    ).distinct()
    counts_df = files_df.agg(
        F.count("*"), F.count_distinct(TASK_COLUMN), F.count_distinct(*partition_by)
    )
    n_files, n_tasks, n_partitions = counts_df.first()
    return n_files <= 3 * (n_tasks + n_partitions)


def write_and_count(
    rows: DataFrame,
    root: Location,
    file_format: str,
    mode: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Write and count rows in one pass. Overwrites replace only the partitions in `rows`."""
    observation = Observation()
    rows = rows.observe(observation, F.count("*").alias("n_rows"))
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.options(partitionOverwriteMode="dynamic", **options)
    writer.save(root.uri, file_format, mode, list(partition_by))
    return observation.get["n_rows"]


class _RewriteManifest(NamedTuple):
    """Metadata needed to commit a rewrite from its staged rows."""

    label: str | None
    emptied: list[str]
    n_tasks: int | None
    gathered: bool = False


class PartitionedTable:
    """A file-based table with a fixed schema, sorted within each file by `sort_by`.

    A partition is identified by its relative path, such as `year=2026/month=03/day=07`.
    """

    file_format: str

    def __init__(
        self,
        root: Location,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.root = root
        self.schema = schema
        self.columns = tuple(StructType.fromDDL(schema).fieldNames())
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def partition(self) -> Column:
        """Return a column expression for each row's partition path."""
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.partition_by)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition paths of `rows`."""
        return {path for (path,) in rows.select(self.partition()).distinct().collect()}

    def create(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Write a new table and return the row count. Fail if its directory already exists."""
        return self._write(rows.select(*self.columns), "errorifexists", layout)

    def append(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Append rows and return the row count."""
        self.recover()
        return self._write(rows.select(*self.columns), "append", layout)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite only the partitions present in `rows` and return the row count."""
        self.recover()
        return self._write(rows.select(*self.columns), "overwrite", layout)

    def rewrite(
        self,
        build_rows: Callable[[], DataFrame],
        label: str | None = None,
        replacing: Collection[str] = (),
        n_tasks: int | None = None,
        in_stored_order: bool = False,
    ) -> None:
        """Overwrite partitions with rows that `build_rows` derives from this same table.

        Spark deletes a partition before moving in its replacement, so a failure between the two
        steps would lose data. The new rows are therefore written to `_staged` first, which lets
        `recover` complete an interrupted rewrite.

        The rewrite is a no-op if `label` matches the last committed label. Partitions in
        `replacing` that receive no rows are truncated. If `n_tasks` is set, `TASK_COLUMN` must hold
        each row's write task ID. Set `in_stored_order` for rows that retain their stored order,
        such as after a filter; they are then shuffled only if poorly clustered by partition.
        """
        self.recover()
        if label and label == self._last_label.read_text():
            return
        rows = build_rows().select(*self.columns, *([TASK_COLUMN] if n_tasks else []))
        staging_dir = (self.root / "_staged").new_folder("rewrite")
        rows.write.parquet((staging_dir / "rows").uri)
        rows = rows.sparkSession.read.schema(rows.schema).parquet(
            (staging_dir / "rows").uri
        )
        partitions_to_truncate = (
            set(replacing) - self.partitions_of(rows) if replacing else ()
        )
        is_clustered = in_stored_order and _is_clustered_for_write(
            rows, self.partition_by
        )
        manifest = _RewriteManifest(
            label, sorted(partitions_to_truncate), n_tasks, is_clustered
        )
        (staging_dir / "plan").write_text(json.dumps(manifest._asdict()))
        (staging_dir / "complete").write_text()
        self._finish(staging_dir, rows, manifest)
        staging_dir.discard()

    def recover(self) -> None:
        """Complete any rewrite interrupted after staging. Runs before writing to an existing table.

        Staging directories created by this run are then deleted. Those recovered from earlier runs
        are logged and left in place.
        """
        for staging_dir in self.root.glob("_staged/*"):
            if (staging_dir / "complete").exists() and not (
                staging_dir / "published"
            ).exists():
                manifest = _RewriteManifest(
                    **json.loads((staging_dir / "plan").read_text())
                )
                self._finish(
                    staging_dir,
                    self.root.spark.read.parquet((staging_dir / "rows").uri),
                    manifest,
                )
                log.warning(
                    "finished a stopped rewrite; %s is no longer needed",
                    staging_dir.uri,
                )
            if owned_dir := staging_dir.if_own():
                owned_dir.discard()

    @property
    def _last_label(self) -> Location:
        return self.root / "_last_label"

    def _finish(
        self, staging_dir: Location, rows: DataFrame, manifest: _RewriteManifest
    ) -> None:
        self._publish(rows, manifest)
        if manifest.label:
            self._last_label.write_text(manifest.label)
        (staging_dir / "published").write_text()

    def _publish(self, rows: DataFrame, manifest: _RewriteManifest) -> None:
        if manifest.n_tasks:
            rows = rows.repartitionById(manifest.n_tasks, TASK_COLUMN).drop(TASK_COLUMN)
        self._write(
            rows,
            "overwrite",
            unshuffled if manifest.n_tasks or manifest.gathered else None,
        )
        for partition in manifest.emptied:
            empty_df = create_empty_df(self.root.spark, self.schema).drop(
                *self.partition_by
            )
            empty_df.write.save(
                (self.root / partition).uri, self.file_format, "overwrite"
            )

    def _write(self, rows: DataFrame, mode: str, layout: Layout | None) -> int:
        if mode == "overwrite" and not self.partition_by:
            raise ValueError(f"{self.root.uri} has no partitions to replace")
        rows = layout(rows) if layout else well_sized(rows, self.partition_by)
        options = self._write_options()
        return write_and_count(
            rows,
            self.root,
            self.file_format,
            mode,
            self.partition_by,
            self.sort_by,
            **options,
        )

    def _write_options(self) -> dict[str, str]:
        return {}


class ParquetTable(PartitionedTable):
    """A table of Parquet files.

    Reads always use an explicit schema. With type inference, Spark would parse `month=01` as the
    integer 1, and a rewrite would then create a second directory for the same month.
    """

    file_format = "parquet"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._read([self.root.uri] if self.root.exists() else [])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.root.spark, self.schema)
        reader = self.root.spark.read.schema(self.schema).option(
            "basePath", self.root.uri
        )
        return reader.parquet(*paths).select(*self.columns)


class HourPartitionedTable(ParquetTable):
    """A Parquet table for streaming state, partitioned by `year`, `month`, `day` and `hour`."""

    def __init__(
        self, root: Location, schema: str, sort_by: Sequence[str] = ()
    ) -> None:
        super().__init__(root, schema, HOUR_COLUMNS, sort_by)

    def read(self, hours: Collection[str] | None = None) -> DataFrame:
        """Read the given hour partitions (default: all) without listing files in the others."""
        if hours is None:
            return super().read()
        days = ",".join(sorted(set(map(dirname, hours))))
        stored_hours = set(
            get_relative_paths(self.root.glob(f"{{{days}}}/hour=*") if days else [])
        )
        # Use a single day path when all of that day's hours are selected.
        partial_days = set(map(dirname, stored_hours.difference(hours)))
        selected_hours = stored_hours.intersection(hours)
        paths = {
            hour if dirname(hour) in partial_days else dirname(hour)
            for hour in selected_hours
        }
        return self._read([(self.root / path).uri for path in sorted(paths)])


class DayTable(ParquetTable, DatePartitionedTable):
    """A Parquet table partitioned by `year`, `month` and `day`."""

    data_files = "*.parquet"

    def __init__(
        self, root: Location, schema: str, sort_by: Sequence[str] = ()
    ) -> None:
        super().__init__(root, schema, DAY_COLUMNS, sort_by)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions (default: all) without listing files in the others."""
        return super().read() if days is None else self._read(self._folders(days))

    def stream(self, **options: str) -> DataFrame:
        """Stream rows from incoming files, with their source `file_path`.

        A rewritten partition is emitted again in full, and any of its old files that were still
        unread are skipped. Jobs that aggregate these rows must therefore use
        `IncrementalSilverAggregator`.
        """
        reader = self._stream_reader().options(ignoreMissingFiles=True, **options)
        rows = reader.schema(self.schema).parquet(self.root.uri)
        metadata = {
            "file_path": table_relative_path(FILE_URI),
            **partition_values_from_path(FILE_URI),
        }
        return rows.withColumns(metadata)

    @contextmanager
    def adding_new_days(self, rows: DataFrame) -> Iterator["DayTable"]:
        """Add new date partitions and yield a temporary table of the rows for existing dates.

        Rows are computed and written once to a staging directory; new partitions are then moved in.
        """
        self.recover()
        staging_dir = (self.root / "_incoming").new_folder("rows")
        try:
            staging_table = DayTable(staging_dir, self.schema, self.sort_by)
            staging_table.append(rows)
            days = staging_table.days()
            for day in sorted(set(days).difference(self.days(days))):
                staging_dir.hand_over(partition_path(day), self.root)
            yield staging_table
        finally:
            staging_dir.discard()

    def as_stored(self, days: Collection[date]) -> "DayTable":
        """Return this table with its schema extended by any extra columns in these dates' files."""
        reader = self.root.spark.read.options(basePath=self.root.uri, mergeSchema=True)
        extra_df = reader.parquet(*self._folders(days)).drop(*self.columns)
        extra_ddl = f", {extra_df.schema.toDDL()}" if extra_df.columns else ""
        return DayTable(self.root, self.schema + extra_ddl, self.sort_by)
