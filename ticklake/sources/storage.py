"""Hadoop file system paths and temporary workspaces in the cluster's shared directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Suffix that identifies the working directories created by this run.
_RUN_ID = uuid4().hex[:12]


@dataclass(frozen=True)
class Location:
    """A file or folder, given as a path or as a URI such as `s3a://bucket/folder`."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def qualified_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match `pattern`, sorted by URI."""
        statuses = self._files.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [Location(self.spark, uri) for uri in sorted(joined.split("\0"))]

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def new_folder(self, prefix: str) -> WorkFolder:
        """Create a uniquely named subdirectory."""
        work_dir = WorkFolder(
            self.spark, (self / f"{prefix}.{uuid4().hex}.{_RUN_ID}").uri
        )
        work_dir.make_folder()
        return work_dir

    def if_own(self) -> WorkFolder | None:
        """Return a `WorkFolder` if this run created the directory with `new_folder`, else None."""
        return (
            WorkFolder(self.spark, self.uri)
            if self.name.endswith(f".{_RUN_ID}")
            else None
        )


class WorkFolder(Location):
    """A directory this run created with `Location.new_folder`. Only these may be deleted."""

    def hand_over(self, relative_path: str, target_root: Location) -> None:
        """Move `relative_path` to the same path under `target_root`; fail if the target exists."""
        source = self / relative_path
        target = target_root / relative_path
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(source._path, target._path):
            raise OSError(f"could not move {source.uri} to {target.uri}")

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    uri = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not uri:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = Location(spark, tempfile.gettempdir()).new_folder("ticklake")
        temp_dir.discard_on_exit()
        sc.setCheckpointDir(temp_dir.uri)
        uri = sc.getCheckpointDir()
    return Location(spark, uri)


def create_workspace(spark: SparkSession) -> WorkFolder:
    """Create a workspace in the shared directory, deleted when the Spark application exits."""
    workspace = get_shared_folder(spark).new_folder("ticklake")
    workspace.discard_on_exit()
    return workspace


@contextmanager
def scratch(spark: SparkSession) -> Iterator[WorkFolder]:
    """Yield a workspace for intermediate tables and delete it when the block exits."""
    workspace = create_workspace(spark)
    try:
        yield workspace
    finally:
        workspace.discard()


def materialise(df: DataFrame, workspace: WorkFolder | None = None) -> DataFrame:
    """Write a DataFrame to a workspace and read it back, so that it survives executor loss.

    This truncates the lineage and gives Spark accurate size statistics. Joins then broadcast the
    result only if it is small; otherwise Spark shuffles it and can split the other side's skewed
    keys.
    """
    uri = ((workspace or create_workspace(df.sparkSession)) / f"rows.{uuid4().hex}").uri
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)
