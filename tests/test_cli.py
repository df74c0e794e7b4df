"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    time_at,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    create_df,
    record,
)
from tests.compare import to_sorted_tuples
from ticklake.catalog import QUERIES, get_query_description
from ticklake.cli import main
from ticklake.functions.dates import partition_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that asserts success and parses the JSON report; `{lake}` expands to `tmp_path`."""

    def run_command(command: str) -> dict | None:
        assert main([arg.format(lake=tmp_path) for arg in command.split()], spark) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.mark.parametrize(
    "command",
    [
        "",
        "silver --lake {lake}",
        "gold 2026-13-01 --lake {lake}",
        "rebuild 2026-03-08 2026-03-07 --lake {lake}",
        "rebuild 2026-03-07 --bronze {lake}",
        "silver 2026-03-07 --lake {lake}",
        "salvage 2026-03-07 --lake {lake} --output {lake}/rescued",
        "watch candles --lake {lake} --checkpoint {lake}/progress",
        "keep any --lake {lake}",
        "as-of 2026-03-07 --lake {lake} --output {lake}/then --moment soon",
        "query no_such_query {lake}",
        "query ohlc_check",
        "query ohlc_check {lake} --date 2026-03-07",
        "query ohlc_check --lake {lake} --until 2026-03-07",
        "query minute_grid --lake {lake}",
    ],
)
def test_bad_arguments_and_missing_input_exit_with_status_one(spark, tmp_path, command):
    assert main([arg.format(lake=tmp_path) for arg in command.split()], spark) == 1
    assert not list(tmp_path.iterdir())


def test_jobs_print_report_and_leave_session_running(spark, lake, tmp_path, run):
    feed(
        spark, as_snapshot_rows(DAY_1, [make_feed_bar("AAA", time_at(0))] * 2)
    ).write.parquet(str(tmp_path / "feed"))
    date_range_args = "2026-03-07 2026-03-08 --lake {lake}"

    assert run("ingest --feed {lake}/feed " + date_range_args) == {
        "days": ["2026-03-07"],
        "missing_days": ["2026-03-08"],
        "rows_written": {"bronze": 2, "silver": 1, "gold": 1},
    }
    assert run(f"gold {date_range_args}")["rows_written"] == {"gold": 1}
    assert (
        run(f"compact {date_range_args}")["days"]
        == run(f"catch-up {date_range_args}")["days"]
        == []
    )
    assert to_sorted_tuples(lake.gold.read(), "asset") == [("AAA",)]


def test_upsert_screen_and_salvage_process_requested_bronze_date(lake, tmp_path, run):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 2.0)], "20260308T120000"
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 1.0)], "20260308T100000"
    )
    write_snapshot_file(tmp_path, DAY_2, [record("NOT ASKED FOR", time_at(0))])
    # Simulate a corrupt file: a JSON array truncated after its first record.
    truncated_file = (
        tmp_path / "bronze" / partition_path(DAY_1) / "snapshot_cut_off.json"
    )
    truncated_file.write_text(json.dumps([record("BBB", time_at(0))])[:-1])
    date_args = " 2026-03-07 --lake {lake}"
    report = {"days": ["2026-03-07"]}

    assert run("upsert" + date_args) == report
    assert to_sorted_tuples(lake.silver.read(), "asset", "price") == [("AAA", 2.0)]
    assert run("screen --output {lake}/a" + date_args) == report | {
        "accepted": 2,
        "rejected": 1,
    }
    assert run("salvage --output {lake}/b" + date_args) == report | {
        "records": 3,
        "damaged_files": 1,
    }


def test_follow_propagates_snapshot_to_gold(lake, tmp_path, run):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(minute)) for minute in (0, 0, 1)]
    )
    run("follow silver --lake {lake} --checkpoint {lake}/progress/silver")
    run("follow gold --lake {lake} --checkpoint {lake}/progress/gold")
    assert to_sorted_tuples(
        lake.gold.read(), "asset", "total_ticks_processed", "day"
    ) == [("AAA", 2, "07")]


def test_keep_latest_policy_with_purge_and_as_of_query(spark, lake, tmp_path, run):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 1.0)], "20260308T100000"
    )
    later_rows = [record(ticker, time_at(0), 2.0) for ticker in ("AAA", "UNLISTED")]
    write_snapshot_file(tmp_path, DAY_1, later_rows, "20260308T120000")
    create_df(spark, "ticker string", [("AAA",)]).write.parquet(str(tmp_path / "list"))

    assert run("keep latest --lake {lake}") == {"survivor": "latest"}
    run("follow silver --lake {lake} --checkpoint {lake}/progress")
    assert (
        run("purge 2026-03-07 --lake {lake} --tickers {lake}/list")["days"]["gold"]
        == []
    )
    run("as-of 2026-03-07 --lake {lake} --moment 2026-03-08T11:00 --output {lake}/then")
    assert to_sorted_tuples(lake.silver.read(), "asset", "price") == [("AAA", 2.0)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/then"), "asset", "price"
    ) == [("AAA", 1.0)]


def test_watch_builds_candles_from_latest_snapshot(spark, tmp_path, run):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 2.0)], "20260308T120000"
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 9.0)], "20260308T100000"
    )
    run(
        "watch candles --lake {lake} --output {lake}/hours --checkpoint {lake}/progress"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/hours/candles"), "max_price"
    ) == [(2.0,)]


def test_file_backlog_is_loaded_in_size_limited_batches(spark, tmp_path, run):
    for name in ("a", "b"):
        write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))] * 4, name)
    run(
        "watch files --lake {lake} --output {lake}/out --checkpoint {lake}/done --batch-bytes 1000"
    )
    batch_counts_df = (
        spark.read.parquet(f"{tmp_path}/out/ledger").groupBy("batch").sum("n_records")
    )
    assert [n_records for _, n_records in batch_counts_df.collect()] == [4, 4]


def test_watch_feed_writes_latest_prices(spark, tmp_path, run):
    bars = [
        make_feed_bar("AAA", time_at(1), 2.0),
        make_feed_bar("AAA", time_at(0), 1.0),
    ]
    feed(spark, as_snapshot_rows(DAY_1, bars)).write.parquet(str(tmp_path / "feed"))
    run(
        "watch-feed prices --feed {lake}/feed --output {lake}/prices --checkpoint {lake}/progress"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/prices"), "asset", "price"
    ) == [("AAA", 2.0)]


def test_query_reads_requested_date_from_lake(spark, tmp_path, run):
    for day in (DAY_1, DAY_2):
        write_snapshot_file(tmp_path, day, [record("AAA", time_at(0))] * 2)
    run("query landed_row_count --lake {lake} --date 2026-03-08 --output {lake}/counts")
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert to_sorted_tuples(counts_df, "business_date", "n_rows", "n_new") == [
        (DAY_2, 2, 1)
    ]


def test_query_writes_result_to_output_path(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "business_date_parts", data_dir, "--output", output_path], spark)
        == 0
    )
    expected_df = QUERIES["business_date_parts"](spark, data_dir)
    assert to_sorted_tuples(spark.read.parquet(output_path)) == to_sorted_tuples(
        expected_df
    )


def test_list_prints_description_for_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_documented_queries_match_catalog():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented = dict(
        re.findall(r"^\| \[`(\w+)`\]\S+ \| (.+) \|$", markdown, re.MULTILINE)
    )
    assert documented == {name: get_query_description(name) for name in QUERIES}
