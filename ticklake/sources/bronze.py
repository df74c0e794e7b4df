"""The bronze layer: JSON snapshots, any number per business date."""

import re
from collections.abc import Collection, Iterator
from datetime import date
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.dates import (
    business_date,
    partition_values_from_path,
    table_relative_path,
)
from ticklake.functions.text import JSON_OPTIONS
from ticklake.functions.times import parse_snapshot_time
from ticklake.schemas import (
    BRONZE_SCHEMA,
    BRONZE_COLUMNS,
    DAY_COLUMNS,
    DAY_PARTITION_SCHEMA,
    DELIVERED_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from ticklake.sources.arrow_files import get_arrow_filesystem
from ticklake.sources.day_folders import (
    FILE_MODIFICATION_TIME,
    FILE_URI,
    DatePartitionedTable,
    day_of_path,
    create_empty_df,
)
from ticklake.sources.storage import Location
from ticklake.sources.tables import Layout, PartitionedTable

# Source metadata for each record: table-relative file path, business date and snapshot name.
SOURCE_METADATA_SCHEMA = f"file_path string, {DAY_PARTITION_SCHEMA}, snapshot string"

_SNAPSHOT_PATH = r"year=\d{4}/month=\d\d/day=\d\d/snapshot_[^/]*"


class BronzeTable(PartitionedTable, DatePartitionedTable):
    """Date-partitioned snapshots, stored in two layouts that are read the same way.

    A collector delivers a single file, `snapshot_<name>.json`. `land` writes a JSON Lines
    directory, `snapshot=<name>/`, so that a large snapshot can be written and parsed in parallel.
    A directory supersedes the file with the same snapshot name, which is kept but no longer read.
    """

    data_files = "{*.json,part-*.json.gz}"
    file_format = "json"

    def __init__(self, root: Location) -> None:
        schema = f"{BRONZE_SCHEMA}, {DAY_PARTITION_SCHEMA}, snapshot string"
        super().__init__(root, schema, partition_by=(*DAY_COLUMNS, "snapshot"))

    def days(self, candidates: Collection[date] | None = None) -> list[date]:
        """Return the dates that have a snapshot, ignoring partial uploads such as `.json.tmp`."""
        snapshots = filter(
            re.compile(r"\.json\Z|/snapshot=").search, self.entries(candidates)
        )
        return sorted(set(map(day_of_path, snapshots)))

    def land(self, df: DataFrame, layout: Layout | None = None) -> int:
        """Write records partitioned by `year`, `month`, `day` and `snapshot`; return the row count.

        Reusing a snapshot name overwrites that entire snapshot and preserves the date's others.
        """
        return self.overwrite(df, layout)

    def compress(self) -> None:
        """Enable gzip compression for snapshots that any job subsequently lands or rewrites.

        JSON repeats the field names in each record, so it compresses well. Existing files are left
        unchanged, and reads handle both compressed and uncompressed files.
        """
        self._compression.write_text("gzip")

    def store_files(self, files_df: DataFrame) -> int:
        """Write each `body` unchanged to its `file_path` and return the number of files.

        Tasks write through Arrow because Spark's writers generate their own file names.
        """
        write_batches = partial(_write_batches, *get_arrow_filesystem(self.root))
        contents_df = files_df.select("file_path", F.col("body").cast("binary"))
        return contents_df.mapInArrow(write_batches, "file_path string").count()

    def read(self, days: Collection[date] | None = None, **options: str) -> DataFrame:
        """Read snapshot records and their source metadata for the given dates (default: all).

        Malformed records never fail the read. Only the first JSON value on a line is parsed, and
        a line without one yields an all-null record. Missing or mistyped fields become null,
        except that string fields accept any value as JSON text, and numeric fields accept NaN and
        infinities even when quoted. Unknown fields are ignored. `options` are passed to Spark's
        JSON reader. The `SOURCE_METADATA_SCHEMA` columns add no overhead unless selected.
        """
        paths = self._folders(days)
        if not paths:
            return create_empty_df(
                self.root.spark, f"{BRONZE_SCHEMA}, {SOURCE_METADATA_SCHEMA}"
            )
        reader = (
            self._file_reader().schema(BRONZE_SCHEMA).options(**JSON_OPTIONS | options)
        )
        return self._current(reader.json(paths), days)

    def read_deliveries(self, days: Collection[date] | None = None) -> DataFrame:
        """Read snapshot records with `business_date` and `snapshot_at` columns.

        If a snapshot name has no timestamp, `snapshot_at` falls back to the file modification time.
        """
        if not self._folders(days):
            return create_empty_df(self.root.spark, DELIVERED_SCHEMA)
        return _to_delivered_schema(self.read(days))

    def read_files(self, days: Collection[date] | None = None) -> DataFrame:
        """Read each non-empty snapshot file as one row, with its full text in `body`."""
        paths = self._folders(days)
        if not paths:
            return create_empty_df(self.root.spark, SNAPSHOT_FILE_SCHEMA)
        files_df = self._current(self._file_reader().text(paths, wholetext=True), days)
        return files_df.select("file_path", FILE_MODIFICATION_TIME, "value").toDF(
            "file_path", "landed_at", "body"
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream records from incoming snapshots, with the same schema as `read`."""
        reader = (
            self._stream_reader()
            .schema(BRONZE_SCHEMA)
            .options(**JSON_OPTIONS | options)
        )
        return self._current(reader.json(self.root.uri))

    def stream_deliveries(self, **options: str) -> DataFrame:
        """Stream records from incoming snapshots, with the same schema as `read_deliveries`."""
        return _to_delivered_schema(self.stream(**options))

    def stream_lines(self, **options: str) -> DataFrame:
        """Stream each raw `line` of incoming files, with the `SOURCE_METADATA_SCHEMA` columns."""
        lines_df = self._stream_reader().options(**options).text(self.root.uri)
        return self._current(lines_df).withColumnRenamed("value", "line")

    @property
    def _compression(self) -> Location:
        return self.root / "_compression"

    def _write_options(self) -> dict[str, str]:
        codec = self._compression.read_text()
        return (
            {"compression": codec, "zlib.compress.level": "BEST_SPEED"} if codec else {}
        )

    def _current(
        self, df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Add source metadata and filter out rows from files superseded as of this call."""
        entries = self.entries(days)
        snapshot_dirs = (unquote(path) for path in entries if "/snapshot=" in path)
        file_paths = {
            path.replace("/snapshot=", "/snapshot_") + ".json" for path in snapshot_dirs
        }
        df = _with_source_metadata(df)
        superseded = sorted(file_paths.intersection(entries))
        return df.filter(~F.col("file_path").isin(superseded)) if superseded else df


def _with_source_metadata(df: DataFrame) -> DataFrame:
    path = table_relative_path(FILE_URI)
    # Escape plus signs, which are literal in a URI but which `url_decode` converts to spaces.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    file_path = F.when(path.contains("%"), decoded).otherwise(path)
    snapshot = F.regexp_extract(file_path, r"/snapshot[_=]([^/]*)(?:\.json\z|/)", 1)
    metadata = {
        "file_path": file_path,
        **partition_values_from_path(FILE_URI),
        "snapshot": snapshot,
    }
    return df.withColumns(metadata)


def _to_delivered_schema(df: DataFrame) -> DataFrame:
    snapshot_at = F.coalesce(
        parse_snapshot_time("snapshot"), FILE_MODIFICATION_TIME
    ).alias("snapshot_at")
    return df.select(
        *BRONZE_COLUMNS, business_date().alias("business_date"), snapshot_at
    )


def _write_batches(
    file_system: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file via a hidden temporary path, so a failed task exposes no partial file."""
    for batch in batches:
        for file_path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            if not re.fullmatch(_SNAPSHOT_PATH, file_path):
                raise ValueError(
                    f"{file_path!r} is not a snapshot file in a day folder"
                )
            partition_dir = f"{root}/{file_path.rpartition('/')[0]}"
            temp_path = f"{partition_dir}/.{uuid4().hex}"
            file_system.create_dir(partition_dir)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_py())
            file_system.move(temp_path, f"{root}/{file_path}")
        yield batch.select(["file_path"])
