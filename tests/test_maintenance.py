"""Tests for catch-up runs, compaction, upserts and purges on an existing lake."""

import gzip
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    time_at,
    make_bar,
    data_files,
    write_snapshot_file,
    as_snapshot_rows,
    create_df,
    record,
    make_bar_series,
    silver,
    create_ticks_df,
)
from tests.compare import to_sorted_tuples
from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import refine
from ticklake.plans.compaction import compact, compact_silver
from ticklake.plans.corrections import upsert_silver
from ticklake.plans.history import write_silver_as_of
from ticklake.plans.landing import land_records
from ticklake.plans.purge import purge_unlisted
from ticklake.plans.recovery import adopt, catch_up, count_layer_rows
from ticklake.plans.refresh import RunReport, rebuild, refresh_gold, refresh_silver
from ticklake.plans.stages import build_silver_stage
from ticklake.schemas import DAY_COLUMNS, SILVER_SCHEMA
from ticklake.sources.bronze import BronzeTable
from ticklake.sources.lake import DeduplicationStrategy
from ticklake.sources.tables import DayTable, unshuffled

EMPTY_RUN_REPORT = RunReport([], [], {"silver": 0, "gold": 0})


@pytest.fixture
def three_days(tmp_path):
    for day in (DAY_1, DAY_2, DAY_3):
        write_snapshot_file(
            tmp_path, day, [record("AAA", time_at(minute)) for minute in range(4)]
        )


def test_late_snapshot_rebuilds_only_its_partition(lake, tmp_path, three_days):
    rebuild(lake, DAY_1, DAY_3)
    files_before = data_files(tmp_path / "gold", DAY_1)
    write_snapshot_file(
        tmp_path,
        DAY_2,
        [record("AAA", time_at(0)), record("LATE", time_at(0))],
        name="late",
    )

    assert catch_up(lake, DAY_1, DAY_3) == RunReport(
        [DAY_2], [], {"silver": 5, "gold": 2}
    )
    assert catch_up(lake, DAY_1, DAY_3) == EMPTY_RUN_REPORT
    assert data_files(tmp_path / "gold", DAY_1) == files_before


def test_catch_up_resumes_interrupted_run(lake, tmp_path, three_days):
    refresh_silver(lake, DAY_1, DAY_2)
    refresh_gold(lake, DAY_1)

    def list_completed_files() -> list:
        return [
            data_files(tmp_path / "silver", DAY_2),
            data_files(tmp_path / "gold", DAY_1),
        ]

    files_before = list_completed_files()
    assert catch_up(lake, DAY_1, DAY_3) == RunReport(
        [DAY_2, DAY_3], [], {"silver": 4, "gold": 2}
    )
    assert list_completed_files() == files_before
    assert to_sorted_tuples(count_layer_rows(lake)) == [
        (day, 4, 1, 4) for day in (DAY_1, DAY_2, DAY_3)
    ]


def test_catch_up_rebuilds_partially_written_partitions(
    spark, lake, tmp_path, three_days
):
    rebuild(lake, DAY_1, DAY_2)
    # Simulate a truncated gold file and a silver partition with missing rows and no receipt.
    (gold_file,) = data_files(tmp_path / "gold", DAY_2)
    gold_file.write_bytes(gold_file.read_bytes()[:100])
    lake.silver.overwrite(silver(spark, [make_bar("AAA", time_at(0), filed=DAY_3)]))

    assert catch_up(lake, DAY_1, DAY_3).days == [DAY_2, DAY_3]
    assert to_sorted_tuples(count_layer_rows(lake)) == [
        (day, 4, 1, 4) for day in (DAY_1, DAY_2, DAY_3)
    ]


def test_catch_up_processes_empty_partition_only_once(lake, tmp_path):
    write_snapshot_file(tmp_path, DAY_1, [])
    assert catch_up(lake, DAY_1).days == [DAY_1]
    assert catch_up(lake, DAY_1) == EMPTY_RUN_REPORT


def test_adopted_external_lake_rebuilds_only_stale_partitions(
    lake, tmp_path, three_days
):
    assert adopt(lake, DAY_1, DAY_3).days == []
    bars_df = refine(lake.bronze.read())
    bars_df.write.partitionBy(*DAY_COLUMNS).parquet(lake.silver.root.uri)
    metrics_df = summarise_days(lake.silver.read([DAY_1, DAY_2]))
    metrics_df.write.partitionBy(*DAY_COLUMNS).parquet(lake.gold.root.uri)
    write_snapshot_file(tmp_path, DAY_2, [record("LATE", time_at(0))], name="late")

    assert adopt(lake, DAY_1, DAY_3).days == [DAY_1]
    assert catch_up(lake, DAY_1, DAY_3) == RunReport(
        [DAY_2, DAY_3], [], {"silver": 5, "gold": 3}
    )


def test_compaction_preserves_all_rows_and_columns(spark, lake, tmp_path):
    bars_df = silver(
        spark,
        make_bar_series("AAA", range(1, 9)) * 2 + [make_bar(None, None, None)] * 2,
    )
    extended_table = DayTable(
        lake.silver.root,
        f"{SILVER_SCHEMA}, note struct<text string, fee decimal(3, 2)>",
    )
    note = F.expr("named_struct('text', 'kept', 'fee', 1.25)")
    extended_table.overwrite(
        bars_df.withColumn("note", note).repartition(4), unshuffled
    )
    lake.silver.overwrite(silver(spark, [make_bar("AAA", time_at(days=1))]))
    rows_before = to_sorted_tuples(extended_table.read())
    files_before = data_files(tmp_path / "silver", DAY_2)

    assert compact(lake.silver).days == [DAY_1]
    assert to_sorted_tuples(extended_table.read()) == rows_before
    assert len(data_files(tmp_path / "silver", DAY_1)) == 1
    assert data_files(tmp_path / "silver", DAY_2) == files_before


def test_compaction_splits_large_partition_of_identical_rows(spark, lake, tmp_path):
    lake.silver.overwrite(
        silver(spark, [make_bar("AAA", time_at(0))] * 600).repartition(8), unshuffled
    )
    n_bytes = sum(
        path.stat().st_size for path in data_files(tmp_path / "silver", DAY_1)
    )
    compact(lake.silver, target_bytes=n_bytes // 3 + 1)
    assert len(data_files(tmp_path / "silver", DAY_1)) == 3
    assert lake.silver.read().count() == 600


def test_compaction_does_not_change_partition_staleness(lake, tmp_path, three_days):
    stage = build_silver_stage(lake)
    small_files_stage = replace(
        stage, derive=lambda days: stage.derive(days).repartition(4)
    )
    for day in (DAY_1, DAY_2):
        small_files_stage.build([day])
    refresh_gold(lake, DAY_1, DAY_2)
    write_snapshot_file(tmp_path, DAY_2, [record("LATE", time_at(0))], name="late")

    assert compact_silver(lake).days == [DAY_1, DAY_2]
    assert catch_up(lake, DAY_1, DAY_2).days == [DAY_2]


def test_compaction_is_noop_without_files_to_merge(lake, three_days, writes):
    rebuild(lake, DAY_1, DAY_3)
    writes.clear()
    assert compact_silver(lake).days == []
    assert not writes


def test_compaction_updates_receipts_without_rereading_listings(
    lake, three_days, writes
):
    stage = build_silver_stage(lake)
    replace(stage, derive=lambda days: stage.derive(days).repartition(4)).build([DAY_2])
    catch_up(lake, DAY_1, DAY_3)
    writes.clear()

    assert compact_silver(lake).days == [DAY_2]
    input_files = [
        path for df in writes if "fingerprint" in df.columns for path in df.inputFiles()
    ]
    assert input_files and all("/_receipts/" in path for path in input_files)
    assert catch_up(lake, DAY_1, DAY_3) == EMPTY_RUN_REPORT


def test_gold_is_not_built_from_partially_compacted_partition(
    spark, lake, tmp_path, monkeypatch
):
    lake.silver.overwrite(
        silver(spark, make_bar_series("AAA", range(1, 9))).repartition(4), unshuffled
    )

    def delete_old_files_and_fail(*_):
        for path in data_files(tmp_path / "silver", DAY_1):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "_publish", delete_old_files_and_fail)
        compact_silver(lake)

    refresh_gold(lake, DAY_1)
    assert to_sorted_tuples(count_layer_rows(lake)) == [(DAY_1, 8, 1, 8)]


def test_upsert_is_idempotent_and_skips_unaffected_partitions(spark, lake, tmp_path):
    existing_bars = [
        make_bar("AAA", time_at(0), 1.0),
        make_bar("AAA", time_at(0), 2.0),
        make_bar("AAA", time_at(1), 3.0),
    ]
    lake.silver.overwrite(
        silver(spark, [*existing_bars, make_bar("AAA", time_at(days=1), 4.0)])
    )
    files_before = data_files(tmp_path / "silver", DAY_2)
    corrections = as_snapshot_rows(
        DAY_1, [record("AAA", time_at(0), None), record("AAA", time_at(2), 5.0)]
    )
    source_df = create_ticks_df(
        spark, corrections + as_snapshot_rows(DAY_2, [record("AAA", "junk")])
    )

    assert to_sorted_tuples(
        upsert_silver(lake, source_df).read(), "timestamp", "price", "merge_action"
    ) == [
        (time_at(0), None, "updated"),
        (time_at(1), 3.0, "kept"),
        (time_at(2), 5.0, "inserted"),
        (time_at(days=1), 4.0, None),
    ]
    merged_rows = to_sorted_tuples(lake.silver.read())
    upsert_silver(lake, source_df)
    assert to_sorted_tuples(lake.silver.read()) == merged_rows
    assert data_files(tmp_path / "silver", DAY_2) == files_before


def test_latest_deduplication_strategy_preserves_corrections(lake, tmp_path):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 1.0, load_id=1)], "20260308T100000"
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), 3.0, load_id=2)], "20260308T120000"
    )
    rebuild(lake, DAY_1)
    assert to_sorted_tuples(lake.silver.read(), "price") == [(1.0,)]

    lake.keep(DeduplicationStrategy.LATEST)
    assert catch_up(lake, DAY_1).days == [DAY_1]
    upsert_silver(lake, lake.bronze.read_deliveries())
    for job in (catch_up, rebuild):
        job(lake, DAY_1)
        assert to_sorted_tuples(lake.silver.read(), "price") == [(3.0,)]
    assert to_sorted_tuples(lake.gold.read(), "max_daily_price") == [(3.0,)]


def test_silver_as_of_excludes_later_snapshots(lake, folder, tmp_path):
    write_snapshot_file(
        tmp_path,
        DAY_1,
        [record("AAA", time_at(n), 1.0) for n in (0, 1)],
        "20260308T100000",
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0), None)], "20260308T120000"
    )
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(1), 9.0)], "20260308T120001"
    )

    as_of_table = write_silver_as_of(
        lake.bronze, "2026-03-08T13:00:00+01:00", folder / "then"
    )
    assert to_sorted_tuples(as_of_table.read(), "timestamp", "price") == [
        (time_at(0), None),
        (time_at(1), 1.0),
    ]
    for invalid_timestamp in (None, "soon"):
        with pytest.raises(ValueError):
            write_silver_as_of(lake.bronze, invalid_timestamp, folder / "never")


def test_interrupted_purge_resumes_and_persists_after_rebuild(
    spark, lake, tmp_path, monkeypatch
):
    retained_records = [
        record(ticker, time_at(0)) for ticker in (" aaa", " aaa", "", None)
    ]
    write_snapshot_file(
        tmp_path, DAY_1, [*retained_records, record("GONE", time_at(0))]
    )
    land_records(
        lake,
        create_ticks_df(spark, as_snapshot_rows(DAY_2, [record("GONE", time_at(0))])),
    )
    write_snapshot_file(tmp_path, DAY_3, [record("AAA", time_at(0))])
    rebuild(lake, DAY_1, DAY_3)
    files_before = data_files(tmp_path / "silver", DAY_3)
    tickers_df = create_df(spark, "ticker string", [("ＡＡＡ",)])

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BronzeTable, "_publish", fail_publish)
        purge_unlisted(lake, tickers_df)
    assert purge_unlisted(lake, tickers_df)["gold"] == [DAY_1, DAY_2]
    assert purge_unlisted(lake, tickers_df) == {"bronze": [], "silver": [], "gold": []}
    assert data_files(tmp_path / "silver", DAY_3) == files_before
    assert to_sorted_tuples(lake.bronze.read(), "day", "snapshot") == [
        ("07", "a")
    ] * 4 + [("09", "a")]
    rebuild(lake, DAY_1, DAY_3)
    assert to_sorted_tuples(count_layer_rows(lake)) == [
        (DAY_1, 3, 3, 3),
        (DAY_3, 1, 1, 1),
    ]


def test_purge_does_not_shuffle_retained_rows(spark, lake, tmp_path, monkeypatch):
    for day in (DAY_1, DAY_2):
        write_snapshot_file(
            tmp_path, day, [record("AAA", time_at(0)), record("GONE", time_at(0))]
        )
    rebuild(lake, DAY_1, DAY_2)
    monkeypatch.setattr(
        "ticklake.sources.tables.well_sized", lambda *_: pytest.fail("shuffled")
    )
    purge_unlisted(lake, create_df(spark, "ticker string", [("AAA",)]))
    assert to_sorted_tuples(count_layer_rows(lake)) == [
        (DAY_1, 1, 1, 1),
        (DAY_2, 1, 1, 1),
    ]


def test_purge_preserves_bronze_compression(spark, lake, tmp_path):
    records = [
        record(ticker, time_at(minute))
        for ticker in ("AAA", "GONE")
        for minute in range(50)
    ]
    land_records(lake, create_ticks_df(spark, as_snapshot_rows(DAY_1, records[:50])))
    (uncompressed_file,) = (tmp_path / "bronze").rglob("part-*")
    lake.bronze.compress()
    land_records(
        lake, create_ticks_df(spark, as_snapshot_rows(DAY_1, records, hours_late=1))
    )

    reopened_lake = lake.under(spark, str(tmp_path))
    tickers_df = create_df(spark, "ticker string", [("AAA",)])
    assert purge_unlisted(reopened_lake, tickers_df)["bronze"] == [DAY_1]
    (rewritten_file,) = set((tmp_path / "bronze").rglob("part-*")) - {uncompressed_file}
    assert rewritten_file.stat().st_size < uncompressed_file.stat().st_size / 4
    lines = gzip.decompress(rewritten_file.read_bytes()).splitlines()
    assert sorted(lines) == sorted(uncompressed_file.read_bytes().splitlines())
    assert to_sorted_tuples(lake.bronze.read(), "asset_ticker") == [("AAA",)] * 100
