"""Tests for landing and reading bronze snapshots, including malformed ones."""

from collections import Counter
from operator import itemgetter

import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.builders import (
    DAY_1,
    DAY_2,
    time_at,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    record,
    snapshot_files,
    read_snapshot_bodies,
)
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.odd_rows import MALFORMED_FILES
from ticklake.functions.dates import partition_path
from ticklake.plans.landing import bronze_day_snapshots, bronze_json_scan, land_feed
from ticklake.plans.sql import LANDED_FEED
from ticklake.schemas import BRONZE_COLUMNS


def test_relanding_overwrites_only_snapshot_with_same_name(spark, lake):
    first = as_snapshot_rows(
        DAY_1, [make_feed_bar("OLD", time_at(0)), make_feed_bar("OLD", time_at(1))]
    )
    other = as_snapshot_rows(DAY_1, [make_feed_bar("OTHER", time_at(0))], hours_late=2)
    attempts = [
        make_feed_bar("FAILED", time_at(0), attempt=2),
        make_feed_bar("NEW", time_at(0), attempt=3),
    ]
    retry = as_snapshot_rows(DAY_1, attempts)

    assert land_feed(lake, feed(spark, first + other)) == 3
    assert land_feed(lake, feed(spark, retry)) == 1
    assert to_sorted_tuples(lake.bronze.read(), "snapshot", "asset_ticker") == [
        ("20260308T100000", "NEW"),
        ("20260308T120000", "OTHER"),
    ]


def test_read_by_date_includes_delivered_and_landed_snapshots(spark, lake, tmp_path):
    write_snapshot_file(tmp_path, DAY_1, [record("FILE", time_at(0))], name="early")
    write_snapshot_file(tmp_path, DAY_2, [record("NEXT", time_at(0))])
    land_feed(
        lake,
        feed(spark, as_snapshot_rows(DAY_1, [make_feed_bar("FOLDER", time_at(0))])),
    )
    assert to_sorted_tuples(lake.bronze.read([DAY_1]), "asset_ticker", "snapshot") == [
        ("FILE", "early"),
        ("FOLDER", "20260308T100000"),
    ]


def test_landed_snapshot_supersedes_delivered_file_with_same_name(
    spark, lake, tmp_path
):
    for day, ticker in ((DAY_1, "REPLACED"), (DAY_2, "OTHER DAY")):
        write_snapshot_file(
            tmp_path, day, [record(ticker, time_at(0))], name="20260308T100000"
        )
    land_feed(
        lake, feed(spark, as_snapshot_rows(DAY_1, [make_feed_bar("RETRY", time_at(0))]))
    )
    for df in (lake.bronze.read(), lake.bronze.read_deliveries([DAY_1, DAY_2])):
        assert to_sorted_tuples(df, "asset_ticker") == [("OTHER DAY",), ("RETRY",)]
    assert not any(
        "REPLACED" in body
        for (body,) in to_sorted_tuples(lake.bronze.read_files(), "body")
    )


def test_incomplete_upload_is_ignored(lake, tmp_path):
    write_snapshot_file(tmp_path, DAY_1, [])
    partial_file = tmp_path / "bronze" / partition_path(DAY_2) / "snapshot_a.json.tmp"
    partial_file.parent.mkdir()
    partial_file.write_text("[")
    assert lake.bronze.days() == [DAY_1]


def test_malformed_files_are_stored_unchanged_and_read_without_error(
    spark, lake, tmp_path
):
    assert lake.bronze.store_files(snapshot_files(spark, MALFORMED_FILES)) == len(
        MALFORMED_FILES
    )
    for path, body in MALFORMED_FILES.items():
        assert (tmp_path / "bronze" / path).read_bytes() == body.encode()
    assert_same_rows(
        lake.bronze.read().drop("snapshot"), brute_force.read_snapshots(MALFORMED_FILES)
    )


def test_store_files_rejects_path_outside_date_partitions(spark, lake, tmp_path):
    with pytest.raises(PythonException, match="not a snapshot file"):
        lake.bronze.store_files(snapshot_files(spark, {"../snapshot_a.json": "[]"}))
    assert not (tmp_path / "snapshot_a.json").exists()


def test_json_scan_matches_reference(spark, data_dir):
    expected = brute_force.read_snapshots(read_snapshot_bodies(data_dir))
    assert_same_rows(bronze_json_scan(spark, data_dir), expected)


def test_snapshot_counts_include_delivered_and_landed_snapshots(spark, data_dir):
    rows = records(run_sql(LANDED_FEED, data_dir))
    snapshot_key = itemgetter("year", "month", "day", "snapshot")
    landed_keys = set(map(snapshot_key, rows))
    for row in brute_force.read_snapshots(read_snapshot_bodies(data_dir)):
        row["snapshot"] = (
            row["file_path"].partition("snapshot_")[2].removesuffix(".json")
        )
        if snapshot_key(row) not in landed_keys:
            rows.append(row)
    row_counts, null_row_counts = Counter(), Counter()
    for row in rows:
        key = "{year}-{month}-{day}".format_map(row), row["snapshot"]
        row_counts[key] += 1
        null_row_counts[key] += all(row[name] is None for name in BRONZE_COLUMNS)

    actual = [
        (str(day), *rest)
        for day, *rest in to_sorted_tuples(bronze_day_snapshots(spark, data_dir))
    ]
    assert actual == [
        (*key, row_counts[key], null_row_counts[key]) for key in sorted(row_counts)
    ]
