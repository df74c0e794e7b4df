"""Tests for using a lake as the input source for named queries."""

import os
from datetime import UTC

import pytest

from tests.builders import DAY_1, time_at, write_snapshot_file, record
from tests.compare import assert_same_rows, to_sorted_tuples
from ticklake.plans.landing import lake_of_bars, create_lake_from_files, lake_of_ticks
from ticklake.schemas import parse_column_names
from ticklake.sources.datasets import (
    SCHEMAS,
    LakeInputs,
    MissingTableError,
    read_dataset,
)


@pytest.mark.parametrize(
    ("name", "store"), [("bronze_ticks", lake_of_ticks), ("silver_bars", lake_of_bars)]
)
def test_table_round_trips_through_lake(spark, data_dir, name, store):
    inputs = LakeInputs(store(spark, data_dir))
    assert_same_rows(
        read_dataset(spark, inputs, name), read_dataset(spark, data_dir, name)
    )


def test_snapshot_files_round_trip_through_lake(spark, data_dir):
    source_df = read_dataset(spark, data_dir, "snapshot_files")
    expected_df = source_df.filter("file_path LIKE '%.json' AND body <> ''")
    stored_df = read_dataset(
        spark, LakeInputs(create_lake_from_files(spark, data_dir)), "snapshot_files"
    )
    assert stored_df.dtypes == source_df.dtypes
    assert_same_rows(stored_df.drop("landed_at"), expected_df.drop("landed_at"))


def test_snapshot_time_uses_file_name_with_mtime_fallback(lake, tmp_path):
    for name in ("20260307T000100", "20260307T000200_resent", "unnamed"):
        write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))], name)
    mtime = time_at(3).replace(tzinfo=UTC).timestamp()
    for path in tmp_path.rglob("*.json"):
        os.utime(path, (mtime, mtime))
    assert to_sorted_tuples(lake.bronze.read_deliveries(), "snapshot_at") == [
        (time_at(1),),
        (time_at(2),),
        (time_at(3),),
    ]


@pytest.mark.parametrize("name", ["bronze_ticks", "silver_bars", "snapshot_files"])
def test_empty_lake_returns_empty_tables(spark, lake, name):
    df = read_dataset(spark, LakeInputs(lake), name)
    assert tuple(df.columns) == parse_column_names(SCHEMAS[name]) and df.isEmpty()


def test_non_lake_tables_are_read_from_data_dir(spark, lake, data_dir):
    assert not read_dataset(
        spark, LakeInputs(lake, data_dir=data_dir), "ticker_list"
    ).isEmpty()
    with pytest.raises(MissingTableError, match="ticker_list"):
        read_dataset(spark, LakeInputs(lake), "ticker_list")
