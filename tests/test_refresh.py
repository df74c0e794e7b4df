"""Integration tests for the daily jobs against an on-disk data lake."""

import json
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from tests import brute_force
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    time_at,
    data_files,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    partition_values,
    record,
    read_snapshot_bodies,
    read_input_rows,
)
from tests.compare import assert_same_rows, rank, records, run_sql, to_sorted_tuples
from ticklake.operators.records import refine
from ticklake.plans.refresh import (
    MissingDayError,
    RunReport,
    bronze_to_silver,
    delivered_snapshot_retry,
    ingest,
    rebuild,
    refresh_gold,
    refresh_silver,
    snapshot_files_to_silver,
)
from ticklake.plans.sql import LANDED_FEED
from ticklake.plans.stages import build_silver_stage
from ticklake.streaming.layers import stream_bronze_to_silver

JOBS = [refresh_silver, refresh_gold, rebuild]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize(
    "dates", [(None,), ("07.03.2026",), (DAY_1, "soon"), (DAY_2, DAY_1)]
)
def test_invalid_dates_raise_before_any_write(lake, tmp_path, job, dates):
    write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))])
    with pytest.raises(ValueError):
        job(lake, *dates)
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]


@pytest.mark.parametrize("job", JOBS)
def test_date_without_input_raises_missing_day_error(lake, tmp_path, job):
    write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))])
    with pytest.raises(MissingDayError, match=str(DAY_2)):
        job(lake, DAY_2)


def test_backfill_reports_missing_dates_and_rerun_overwrites_one_partition(
    lake, tmp_path
):
    write_snapshot_file(
        tmp_path, DAY_1, [record("GONE", time_at(0)), record("GONE", time_at(0))]
    )
    write_snapshot_file(
        tmp_path, DAY_3, [record("STAYS", time_at(0)), record("STAYS", time_at(1))]
    )
    report = rebuild(lake, DAY_1, DAY_3)
    assert report == RunReport([DAY_1, DAY_3], [DAY_2], {"silver": 3, "gold": 2})
    files_before_rerun = [
        data_files(tmp_path / layer, DAY_3) for layer in ("silver", "gold")
    ]

    write_snapshot_file(tmp_path, DAY_1, [record("NEW", time_at(0))])
    write_snapshot_file(tmp_path, DAY_3, [record("NOT ASKED FOR", time_at(0))])
    rebuild(lake, "2026-3-7")
    assert to_sorted_tuples(lake.gold.read(), "day", "asset") == [
        ("07", "NEW"),
        ("09", "STAYS"),
    ]
    assert [
        data_files(tmp_path / layer, DAY_3) for layer in ("silver", "gold")
    ] == files_before_rerun


def test_partitions_of_any_size_are_built_in_one_plan(lake, tmp_path):
    bars_per_day = {DAY_1: 1, DAY_2: 100, DAY_3: 2}
    for day, n_bars in bars_per_day.items():
        write_snapshot_file(
            tmp_path, day, [record("AAA", time_at(minute)) for minute in range(n_bars)]
        )
    days_per_plan = []

    def refine_and_track_days(days):
        days_per_plan.append(sorted(days))
        return refine(lake.bronze.read(days))

    stage = replace(build_silver_stage(lake), derive=refine_and_track_days)
    assert stage.build(bars_per_day) == lake.silver.read().count() == 103
    assert days_per_plan == [[DAY_1, DAY_2, DAY_3]]
    assert stage.up_to_date(bars_per_day) == set(bars_per_day)


def test_empty_snapshot_preserves_existing_partition(lake, tmp_path):
    write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))])
    refresh_silver(lake, DAY_1)
    write_snapshot_file(tmp_path, DAY_1, [])
    assert refresh_silver(lake, DAY_1).rows_written == {"silver": 0}
    assert to_sorted_tuples(lake.silver.read(), "asset") == [("AAA",)]


def test_ingest_loads_only_requested_dates_and_is_idempotent(spark, lake):
    bars = [
        make_feed_bar("AAA", time_at(0.2), 1.00005),
        make_feed_bar("AAA", time_at(0.7), 9.0),
        make_feed_bar("AAA", time_at(1)),
    ]
    source = feed(spark, as_snapshot_rows(DAY_1, bars) + as_snapshot_rows(DAY_2, bars))

    def collect_layers() -> list:
        layers = (
            lake.bronze.read().drop("file_path"),
            lake.silver.read(),
            lake.gold.read(),
        )
        return [to_sorted_tuples(layer) for layer in layers]

    assert ingest(lake, DAY_1, feed=source).rows_written == {
        "bronze": 3,
        "silver": 2,
        "gold": 1,
    }
    first_run_output = collect_layers()
    assert first_run_output[-1] == [
        ("AAA", 5.5001, 10.0, 1.0001, 2.0, 2, "2026", "03", "07")
    ]
    ingest(lake, DAY_1, feed=source)
    assert collect_layers() == first_run_output


def test_failed_stage_is_logged_and_stops_downstream_stages(
    spark, lake, tmp_path, caplog
):
    (tmp_path / "silver").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        ingest(
            lake,
            DAY_1,
            feed=feed(
                spark, as_snapshot_rows(DAY_1, [make_feed_bar("AAA", time_at(0))])
            ),
        )
    assert lake.bronze.days() == [DAY_1]
    assert not (tmp_path / "gold").exists()
    assert "silver failed for 2026-03-07" in caplog.text


@pytest.mark.parametrize("query", [bronze_to_silver, stream_bronze_to_silver])
def test_silver_keeps_one_intact_record_per_bar(spark, data_dir, query):
    bronze_rows = [
        row | partition_values(row["business_date"])
        for row in read_input_rows(data_dir, "bronze_ticks")
    ]
    bars_by_key = {
        brute_force.dedup_key(row): brute_force.silver_row(row) for row in bronze_rows
    }
    silver_rows = records(query(spark, data_dir))

    def count_keys(rows) -> Counter:
        key_columns = ("year", "month", "day", "asset", "timestamp")
        return Counter(tuple(row[name] for name in key_columns) for row in rows)

    def serialize_rows(rows) -> set[str]:
        return {json.dumps(row, default=str) for row in rows}

    assert count_keys(silver_rows) == count_keys(bars_by_key.values())
    assert serialize_rows(silver_rows) <= serialize_rows(
        map(brute_force.silver_row, bronze_rows)
    )


def test_snapshot_files_to_silver_keeps_lowest_record_per_key(spark, data_dir):
    rows_by_key = defaultdict(list)
    for row in brute_force.read_snapshots(read_snapshot_bodies(data_dir)):
        rows_by_key[brute_force.dedup_key(row)].append(brute_force.silver_row(row))
    tie_breakers = (
        "engine_metadata_load_id",
        "price",
        "volume",
        "price_open",
        "price_high",
        "price_low",
    )
    expected = [
        min(rows, key=lambda row: [rank(row[name]) for name in tie_breakers])
        for rows in rows_by_key.values()
    ]
    assert_same_rows(snapshot_files_to_silver(spark, data_dir), expected)


def test_retry_overwrites_snapshot_with_same_name_in_all_layers(spark, data_dir):
    path_template = "year={year}/month={month}/day={day}/snapshot_{snapshot}.json"
    landed_rows = records(run_sql(LANDED_FEED, data_dir))
    landed_rows = [
        row | {"file_path": path_template.format_map(row)} for row in landed_rows
    ]
    overwritten_paths = {row["file_path"] for row in landed_rows}
    rows_before = brute_force.read_snapshots(read_snapshot_bodies(data_dir))
    rows_after = [
        row for row in rows_before if row["file_path"] not in overwritten_paths
    ] + landed_rows
    assert len(rows_after) < len(rows_before) + len(landed_rows)

    timestamps_by_key = defaultdict(lambda: ([], []))
    for version, rows in enumerate((rows_before, rows_after)):
        for row in rows:
            key = (
                brute_force.parse_partition_date(row["file_path"]),
                row["asset_ticker"],
            )
            timestamps_by_key[key][version].append(row["timestamp"])

    def compute_counts(before: list, after: list) -> tuple:
        n_ticks = sum(brute_force.bar_time(text) is not None for text in set(after))
        return len(before), len(after), len(set(before)), len(set(after)), n_ticks

    expected = {
        (*key, *compute_counts(*versions))
        for key, versions in timestamps_by_key.items()
    }
    assert set(to_sorted_tuples(delivered_snapshot_retry(spark, data_dir))) == expected
