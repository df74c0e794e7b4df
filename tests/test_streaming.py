"""Tests for the streaming jobs with late data, restarts and replayed micro-batches."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.builders import (
    DAY_1,
    DAY_2,
    INFINITY,
    NAN,
    time_at,
    make_bar,
    data_files,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    record,
    silver,
    snapshot_files,
    read_snapshot_bodies,
    create_ticks_df,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.odd_rows import MALFORMED_FILES
from ticklake.operators.metrics import summarise_days
from ticklake.plans.compaction import compact_silver
from ticklake.plans.refresh import refresh_silver
from ticklake.schemas import BRONZE_COLUMNS
from ticklake.sources.lake import Lake, DeduplicationStrategy
from ticklake.sources.storage import WorkFolder
from ticklake.streaming.alerts import JumpAlerts
from ticklake.streaming.follower import IncrementalSilverAggregator
from ticklake.streaming.layers import (
    GoldUpdater,
    SilverAppender,
    SilverUpserter,
    SnapshotLoader,
    stream_snapshot_ingest,
)
from ticklake.streaming.monitors import FeedSessions, LatestPrices
from ticklake.streaming.windows import HourlyCandles, SlidingVwap


def run_and_replay_batch(job, stream, folder) -> None:
    """Run a batch, delete its checkpoint commit to simulate a crash, and replay it."""
    job.drain(stream, folder / "checkpoint")
    last_commit = max(Path(folder.uri, "checkpoint", "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    job.drain(stream, folder / "checkpoint")
    assert last_commit.exists()


def append_stream_input(job, folder, df):
    """Append rows to the job's source and return a streaming DataFrame that reads it."""
    if isinstance(job, IncrementalSilverAggregator):
        job.silver.append(df)
        return job.silver.stream()
    df.coalesce(1).write.parquet((folder / "inbox").uri, mode="append")
    return folder.spark.readStream.schema(df.schema).parquet((folder / "inbox").uri)


def run(job, folder, first_df, second_df) -> list[tuple]:
    """Run two batches with a restart in between, replay the second, and return the result."""
    job.drain(append_stream_input(job, folder, first_df), folder / "checkpoint")
    run_and_replay_batch(job, append_stream_input(job, folder, second_df), folder)
    return to_sorted_tuples(job.result())


def ledger(bodies: dict[str, str]) -> list[tuple]:
    n_records, n_bad_lines = Counter(), Counter()
    for path, objects in brute_force.parse_snapshot_lines(bodies):
        n_records[path] += len(objects or [])
        n_bad_lines[path] += objects is None
    return [
        (
            path,
            brute_force.parse_partition_date(path),
            n_records[path],
            n_bad_lines[path],
        )
        for path in sorted(n_records + n_bad_lines)
    ]


def test_loader_ingests_each_file_once_and_quarantines_bad_lines(spark, lake, folder):
    loader = SnapshotLoader(folder / "loaded")
    lake.bronze.store_files(snapshot_files(spark, MALFORMED_FILES))
    run_and_replay_batch(loader, lake.bronze.stream_lines(), folder)

    lines = list(brute_force.parse_snapshot_lines(MALFORMED_FILES))
    assert to_sorted_tuples(loader.result()) == ledger(MALFORMED_FILES)
    assert_same_rows(
        loader.records.read().select(*BRONZE_COLUMNS),
        [
            brute_force.parse_permissive_fields(fields)
            for _, objects in lines
            for fields in objects or []
        ],
    )
    bad_lines = sorted((path,) for path, objects in lines if objects is None)
    assert to_sorted_tuples(loader.bad_lines.read(), "file_path") == bad_lines


def test_snapshot_ingest_reports_counts_per_file(spark, data_dir):
    assert to_sorted_tuples(stream_snapshot_ingest(spark, data_dir)) == ledger(
        read_snapshot_bodies(data_dir)
    )


def test_appender_deduplicates_bars_including_invalid_timestamps(
    lake, folder, tmp_path
):
    appender = SilverAppender(lake)
    stream = lake.bronze.stream()
    keys = [("AAA", time_at(0)), ("AAA", "junk"), (None, None)]
    write_snapshot_file(tmp_path, DAY_1, [record(*key, 1.0) for key in keys])
    appender.drain(stream, folder / "checkpoint")
    write_snapshot_file(
        tmp_path, DAY_1, [record(*key, 2.0) for key in [*keys, ("AAA", "n/a")]], "late"
    )
    write_snapshot_file(tmp_path, DAY_2, [record("AAA", time_at(0), 3.0)] * 2)
    run_and_replay_batch(appender, stream, folder)

    assert to_sorted_tuples(
        lake.silver.read(), "day", "asset", "timestamp", "price"
    ) == [
        ("07", "AAA", time_at(0), 1.0),
        ("07", "AAA", None, 1.0),
        ("07", "AAA", None, 2.0),
        ("07", None, None, 1.0),
        ("08", "AAA", time_at(0), 3.0),
    ]


def test_appender_writes_large_partition_with_multiple_tasks(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    lake = Lake.under(session, str(tmp_path))
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(minute)) for minute in range(1_440)]
    )
    SilverAppender(lake).drain(lake.bronze.stream(), folder / "checkpoint")
    assert len(data_files(tmp_path / "silver", DAY_1)) > 1
    assert lake.silver.read().count() == 1_440


def test_gold_rounds_after_merging_batches(spark, lake, folder):
    first = [
        make_bar("AAA", time_at(0), 10.0001, 0.004),
        make_bar("BBB", time_at(0)),
        make_bar(None, None),
    ]
    second = [
        make_bar("AAA", time_at(1), 10.0004, 0.004),
        make_bar(None, time_at(0), 20.0),
    ]
    gold_rows = run(
        GoldUpdater(lake), folder, silver(spark, first), silver(spark, second)
    )
    assert [row[:6] for row in gold_rows] == [
        ("AAA", 10.0003, 10.0004, 10.0001, 0.01, 2),
        ("BBB", 10.0, 10.0, 10.0, 1.0, 1),
        (None, 15.0, 20.0, 10.0, 2.0, 1),
    ]


def test_new_partitions_write_totals_once_and_gold_without_shuffle(
    spark, lake, folder, tmp_path, writes
):
    lake.silver.append(
        silver(
            spark, [make_bar(asset, time_at(days=n)) for asset in "ABC" for n in (0, 1)]
        )
    )
    GoldUpdater(lake).drain(lake.silver.stream(), folder / "checkpoint")

    assert sum("price_sum" in df.columns for df in writes) == 1
    (gold_df,) = (df for df in writes if "avg_daily_price" in df.columns)
    assert "Exchange" not in gold_df._jdf.queryExecution().executedPlan().toString()
    assert [len(data_files(tmp_path / "gold", day)) for day in (DAY_1, DAY_2)] == [1, 1]


def test_gold_counts_replayed_edge_case_bars_once_in_new_and_existing_partitions(
    spark, lake, folder
):
    edge_cases = [
        make_bar(None, None, None, None),
        make_bar("", time_at(0), NAN),
        *[make_bar("AAA", time_at(0))] * 2,
    ]
    updater = GoldUpdater(lake)
    for bars in (edge_cases, [*edge_cases, make_bar(None, time_at(days=1))]):
        run_and_replay_batch(
            updater, append_stream_input(updater, folder, silver(spark, bars)), folder
        )
        assert_same_rows(updater.result(), summarise_days(lake.silver.read()))


def test_candles_exclude_superseded_bars(spark, folder):
    bars = [
        record("AAA", time_at(0), 99.0),
        record("AAA", time_at(1), 2.0),
        record("AAA", time_at(60), 5.0),
    ]
    correction = as_snapshot_rows(DAY_2, [record("AAA", time_at(0), 1.0)])
    outdated = as_snapshot_rows(DAY_1, [record("AAA", time_at(1), 77.0)], hours_late=-5)
    batches = create_ticks_df(spark, as_snapshot_rows(DAY_1, bars)), create_ticks_df(
        spark, correction + outdated
    )
    assert run(HourlyCandles(folder / "candles"), folder, *batches) == [
        ("AAA", time_at(0), 1.0, 2.0, 2.0, 1.0, 2.0, 2),
        ("AAA", time_at(60), 5.0, 5.0, 5.0, 5.0, 1.0, 1),
    ]


def test_vwap_counts_late_row_once_in_each_sliding_window(spark, lake, folder):
    first = [make_bar("AAA", time_at(15), 10.0, 1.0)]
    second = [make_bar("AAA", time_at(14), 20.0, 3.0)]
    job = SlidingVwap(lake.silver, folder / "spans")
    windows = run(job, folder, silver(spark, first), silver(spark, second))
    assert windows == [
        ("AAA", time_at(-45), 1, 3.0, 20.0),
        *[("AAA", time_at(minute), 2, 4.0, 17.5) for minute in (-30, -15, 0)],
        ("AAA", time_at(15), 1, 1.0, 10.0),
    ]


def test_older_bar_does_not_overwrite_latest_price(spark, folder):
    first = [make_feed_bar(ticker, time_at(5), 1.0) for ticker in ("AAA", "BBB", "CCC")]
    second = [
        make_feed_bar("AAA", time_at(4), 2.0),
        make_feed_bar("BBB", time_at(6), 3.0),
        make_feed_bar("CCC", time_at(7), -1.0),
    ]
    batches = feed(spark, as_snapshot_rows(DAY_1, first)), feed(
        spark, as_snapshot_rows(DAY_2, second)
    )
    prices = run(LatestPrices(folder / "prices", shards=2), folder, *batches)
    assert [row[:3] for row in prices] == [
        ("AAA", time_at(5), 1.0),
        ("BBB", time_at(6), 3.0),
        ("CCC", time_at(5), 1.0),
    ]


@pytest.mark.parametrize("winners_first", [True, False])
def test_latest_prices_are_order_independent_with_ties_and_invalid_bars(
    spark, folder, winners_first
):
    winning_rows = [
        *as_snapshot_rows(
            DAY_1,
            [make_feed_bar("", time_at(0)), make_feed_bar("CLOSE", time_at(0), 11.0)]
            * 2,
        ),
        *as_snapshot_rows(DAY_1, [make_feed_bar("RETRY", time_at(0), 1.0, attempt=2)]),
        *as_snapshot_rows(DAY_2, [make_feed_bar("SNAPSHOT", time_at(0), 2.0)]),
    ]
    discarded_bars = [
        *(make_feed_bar(ticker, time_at(0)) for ticker in ("", "CLOSE", "RETRY", None)),
        *(
            make_feed_bar("CLOSE", time_at(1), close)
            for close in (None, NAN, INFINITY, 0.0)
        ),
        make_feed_bar("SNAPSHOT", time_at(0), attempt=2),
        make_feed_bar("TIMELESS", None),
    ]
    batches = [
        feed(spark, winning_rows),
        feed(spark, as_snapshot_rows(DAY_1, discarded_bars)),
    ]
    prices = run(
        LatestPrices(folder / "prices"), folder, *batches[:: 1 if winners_first else -1]
    )
    assert prices == [
        ("", time_at(0), 10.0, time_at(days=1, hours=10)),
        ("CLOSE", time_at(0), 11.0, time_at(days=1, hours=10)),
        ("RETRY", time_at(0), 1.0, time_at(days=1, hours=10)),
        ("SNAPSHOT", time_at(0), 2.0, time_at(days=2, hours=10)),
    ]


def test_latest_prices_scan_each_batch_once_without_state_store(
    spark, folder, tmp_path
):
    job = LatestPrices(folder / "prices")
    for minute in (0, 1):
        bars_df = feed(
            spark,
            as_snapshot_rows(
                DAY_1, [make_feed_bar(ticker, time_at(minute)) for ticker in "ABC"]
            ),
        )
        query = job.start(
            append_stream_input(job, folder, bars_df), folder / "checkpoint"
        )
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [3]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_late_bar_merges_sessions_across_midnight(spark, folder):
    after_gap = time_at(8, microseconds=1)
    first = [
        make_feed_bar("AAA", time)
        for time in (time_at(-7), time_at(-7), time_at(3), after_gap)
    ]
    second = [make_feed_bar("AAA", time_at(-2))]
    batches = feed(spark, as_snapshot_rows(DAY_1, first)), feed(
        spark, as_snapshot_rows(DAY_2, second)
    )
    assert run(FeedSessions(folder / "sessions"), folder, *batches) == [
        ("AAA", time_at(-7), time_at(3), 4),
        ("AAA", after_gap, after_gap, 1),
    ]


def test_price_jump_alerts_once_regardless_of_arrival_order(spark, folder):
    first = [make_bar("AAA", time_at(0), 100.0), make_bar("AAA", time_at(1), 50.0)]
    second = [
        *first,
        make_bar("AAA", time_at(-1), 80.0),
        make_bar("AAA", time_at(-1), 99.0),
        make_bar("AAA", time_at(2), 51.0),
    ]
    alerts = run(
        JumpAlerts(folder / "jumps"),
        folder,
        silver(spark, first),
        silver(spark, second),
    )
    assert alerts == [
        ("AAA", time_at(0), 100.0, 80.0, 1.25),
        ("AAA", time_at(1), 50.0, 100.0, 0.5),
    ]


def test_silver_rewrite_does_not_duplicate_or_drop_downstream_rows(spark, lake, folder):
    gold = GoldUpdater(lake)
    vwap = SlidingVwap(lake.silver, folder / "spans", "1 hour", "1 hour")

    def drain_and_get_volumes() -> list[tuple]:
        for name, job in (("gold", gold), ("vwap", vwap)):
            job.drain(lake.silver.stream(), folder / "progress" / name)
        assert_same_rows(gold.result(), summarise_days(lake.silver.read()))
        return to_sorted_tuples(vwap.result(), "window_start", "volume")

    other_partition_bar = make_bar("AAA", time_at(3), volume=100.0, filed=DAY_2)
    lake.silver.append(
        silver(
            spark,
            [
                make_bar("AAA", time_at(0)),
                make_bar("AAA", time_at(60)),
                other_partition_bar,
            ],
        )
    )
    assert drain_and_get_volumes() == [(time_at(0), 101.0), (time_at(60), 1.0)]

    lake.silver.append(silver(spark, [make_bar("AAA", time_at(1), volume=10.0)]))
    assert compact_silver(lake).days == [DAY_1]
    assert drain_and_get_volumes() == [(time_at(0), 111.0), (time_at(60), 1.0)]

    lake.silver.overwrite(silver(spark, [make_bar("BBB", time_at(120), volume=5.0)]))
    assert drain_and_get_volumes() == [(time_at(0), 100.0), (time_at(120), 5.0)]


def test_upserter_replaces_corrected_bars_and_appends_new_bars(lake, folder, tmp_path):
    lake.keep(DeduplicationStrategy.LATEST)
    upserter = SilverUpserter(lake)
    stream = lake.bronze.stream_deliveries()
    write_snapshot_file(
        tmp_path,
        DAY_1,
        [record("AAA", time_at(0)), record("AAA", "junk")],
        "20260308T100000",
    )
    write_snapshot_file(
        tmp_path,
        DAY_2,
        [record("AAA", time_at(0)), record("AAA", None)],
        "20260309T100000",
    )
    upserter.drain(stream, folder / "checkpoint")
    refresh_silver(lake, DAY_1)
    files_before_append = data_files(tmp_path / "silver", DAY_2)

    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 1.0)], "20260308T090000"
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", "junk", 30.0)], "20260308T110000"
    )
    write_snapshot_file(
        tmp_path,
        DAY_2,
        [record("AAA", time_at(0)), record("AAA", "n/a")],
        "20260309T110000",
    )
    run_and_replay_batch(upserter, stream, folder)
    assert to_sorted_tuples(upserter.result(), "day", "timestamp", "price") == [
        ("07", time_at(0), 10.0),
        ("07", None, 30.0),
        ("08", time_at(0), 10.0),
        *[("08", None, 10.0)] * 2,
    ]
    assert files_before_append.items() < data_files(tmp_path / "silver", DAY_2).items()


def test_upserter_skips_append_when_all_affected_partitions_are_rebuilt(
    lake, folder, tmp_path, monkeypatch
):
    upserter = SilverUpserter(lake)
    stream = lake.bronze.stream_deliveries()
    write_snapshot_file(tmp_path, DAY_1, [record(None, time_at(0))], "20260308T100000")
    upserter.drain(stream, folder / "checkpoint")

    write_snapshot_file(
        tmp_path,
        DAY_1,
        [record(None, time_at(0), 1.0), record("A", None)],
        "20260308T110000",
    )
    appended = []
    monkeypatch.setattr(upserter.silver, "append", appended.append)
    upserter.drain(stream, folder / "checkpoint")
    assert not appended
    assert to_sorted_tuples(upserter.result(), "asset", "price") == [
        ("A", 10.0),
        (None, 1.0),
    ]


def test_new_partition_is_written_once_and_needs_no_compaction(
    spark, folder, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    lake = Lake.under(session, str(tmp_path))
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(minute)) for minute in range(1_440)]
    )
    writes = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        writes.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    SilverUpserter(lake).drain(lake.bronze.stream_deliveries(), folder / "checkpoint")
    assert len(writes) == 1
    assert compact_silver(lake).days == []
    assert lake.silver.read().count() == 1_440


def test_crash_between_partition_commits_does_not_duplicate_or_drop_rows(
    lake, folder, tmp_path, monkeypatch
):
    upserter = SilverUpserter(lake)
    stream = lake.bronze.stream_deliveries()
    for day in (DAY_1, DAY_2):
        write_snapshot_file(
            tmp_path, day, [record("AAA", time_at(0)), record(None, "junk")]
        )
    original_hand_over = WorkFolder.hand_over

    def fail_after_first_commit(*args):
        original_hand_over(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(WorkFolder, "hand_over", fail_after_first_commit)
        upserter.drain(stream, folder / "checkpoint")
    assert lake.silver.days() == [DAY_1]

    upserter.drain(stream, folder / "checkpoint")
    expected = [(day, asset) for day in ("07", "08") for asset in ("AAA", None)]
    assert to_sorted_tuples(upserter.result(), "day", "asset") == expected
    assert not list((tmp_path / "silver" / "_incoming").iterdir())


@pytest.mark.parametrize("kind", [HourlyCandles, SlidingVwap, JumpAlerts])
def test_batch_modifies_only_affected_hour_partition(
    spark, lake, folder, tmp_path, kind
):
    job = (
        kind(lake.silver, folder / "state")
        if kind is SlidingVwap
        else kind(folder / "state")
    )

    def run_batch_and_get_mtimes(minutes: list[int]) -> dict[Path, int]:
        df = silver(spark, [make_bar("AAA", time_at(minute)) for minute in minutes])
        if kind is HourlyCandles:
            df = create_ticks_df(
                spark,
                as_snapshot_rows(
                    DAY_1, [record("AAA", time_at(minute)) for minute in minutes]
                ),
            )
        job.drain(append_stream_input(job, folder, df), folder / "checkpoint")
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "state").rglob("*.parquet")
        }

    before = run_batch_and_get_mtimes([50, 110, 170])
    after = run_batch_and_get_mtimes([111])
    assert {path.parent.name for path in before} == {"hour=00", "hour=01", "hour=02"}
    assert {path.parent.name for path, _ in before.items() ^ after.items()} == {
        "hour=01"
    }
