"""Tests that retrying a task after a mid-write failure neither loses nor duplicates data."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.builders import make_bar_series, silver, snapshot_files
from tests.compare import to_sorted_tuples
from tests.odd_rows import MALFORMED_FILES
from ticklake.sources.tables import unshuffled


def failing_once(rows: DataFrame) -> DataFrame:
    """Return the same rows, making each task's first attempt fail after yielding its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return rows.coalesce(2).mapInArrow(inject_failure, rows.schema)


def test_task_retry_writes_and_counts_rows_exactly_once(spark, lake):
    bars_df = silver(spark, make_bar_series("AAA", range(1, 50), minutes_apart=100))
    assert lake.silver.append(failing_once(bars_df), unshuffled) == 49
    assert to_sorted_tuples(lake.silver.read()) == to_sorted_tuples(bars_df)


def test_task_retry_stores_complete_files_exactly_once(spark, lake, tmp_path):
    files_df = failing_once(snapshot_files(spark, MALFORMED_FILES))
    assert lake.bronze.store_files(files_df) == len(MALFORMED_FILES)
    paths = (path for path in tmp_path.rglob("*") if path.is_file())
    stored = {
        str(path.relative_to(tmp_path / "bronze")): path.read_bytes() for path in paths
    }
    assert stored == {path: body.encode() for path, body in MALFORMED_FILES.items()}
