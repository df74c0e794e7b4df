"""Tests for audits and reports, using inputs small enough to verify by hand."""

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NAN,
    time_at,
    make_bar,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    create_df,
    record,
    silver,
    create_ticks_df,
)
from tests.compare import to_sorted_tuples
from ticklake.plans.backlog import process_requests
from ticklake.plans.history import count_changes_per_snapshot
from ticklake.plans.preview import preview_reload
from ticklake.plans.repair import repair_records
from ticklake.quality.coverage import build_minute_grid, compute_grid_completeness
from ticklake.quality.deliveries import compare_attempts
from ticklake.quality.duplicates import compute_metric_bounds
from ticklake.quality.health import check_daily_health
from ticklake.quality.inventory import count_snapshots_per_run, list_assets
from ticklake.quality.prices import find_price_discontinuities
from ticklake.quality.validation import classify_time_defects, flag_ohlc
from ticklake.sources.datasets import SCHEMAS

DUE_AT = time_at(days=1, hours=10)


def create_snapshot_df(spark, rows):
    return create_ticks_df(spark, as_snapshot_rows(DAY_1, rows))


def ticker_list(spark, *tickers):
    return create_df(spark, SCHEMAS["ticker_list"], enumerate(tickers))


def test_reports_one_outcome_per_request(spark, lake, tmp_path):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(minute)) for minute in (0, 0, 1)]
    )
    date_args = ("2026-3-7", "2026-03-07", "2026-03-08", "tomorrow")
    requests = [(run_id, DUE_AT, date_arg) for run_id, date_arg in enumerate(date_args)]
    assert to_sorted_tuples(
        process_requests(lake, create_df(spark, SCHEMAS["run_requests"], requests))
    ) == [
        (0, DAY_1, "done", 2, 1),
        (1, DAY_1, "done", 2, 1),
        (2, DAY_2, "no_input", None, None),
        (3, None, "rejected", None, None),
    ]


def test_reload_preview_lists_only_changed_rows(spark):
    existing = [make_bar(asset, time_at(0)) for asset in ("SAME", "MOVED", "GONE")] + [
        make_bar("AWAY", time_at(days=1))
    ]
    incoming = [
        record("SAME", time_at(0)),
        record("MOVED", time_at(0), 12.0),
        record("NEW", time_at(0), 3.0),
    ]
    changes_df = preview_reload(
        silver(spark, existing), create_snapshot_df(spark, incoming)
    )
    assert to_sorted_tuples(
        changes_df, "asset", "change", "old_avg_daily_price", "new_avg_daily_price"
    ) == [
        ("GONE", "removed", 10.0, None),
        ("MOVED", "restated", 10.0, 12.0),
        ("NEW", "added", None, 3.0),
    ]


def test_classifies_malformed_timestamps_by_defect(spark):
    defects = {
        "impossible": "2026-02-30 10:00:00",
        "junk": "n/a",
        "missing": "",
        "off_minute": "2026-03-07 10:00:30",
        "other_layout": "07/03/2026 10:00",
        "padded": "2026-03-07 10:00:00 ",
        "unpadded": "2026-3-7 10:00:00",
    }
    rows = [record("AAA", text) for text in (*defects.values(), time_at(0))] + [
        record("BBB", None)
    ]
    assert to_sorted_tuples(classify_time_defects(create_snapshot_df(spark, rows))) == [
        (DAY_1, defect, *[2 if defect == "missing" else 1] * 2, text)
        for defect, text in defects.items()
    ]


def test_counts_bars_added_revised_and_dropped_by_retry(spark):
    first = [
        make_feed_bar(ticker, time_at(0))
        for ticker in ("SAME", "REVISED", "LOST", "ALSO LOST")
    ]
    closes = {"SAME": 10.0, "REVISED": 11.0, "GAINED": 10.0}
    retry = [
        make_feed_bar(ticker, time_at(0.5), close, attempt=2)
        for ticker, close in closes.items()
    ]
    bars_df = feed(
        spark, as_snapshot_rows(DAY_1, first + retry) + as_snapshot_rows(DAY_2, first)
    )
    assert to_sorted_tuples(compare_attempts(bars_df)) == [
        (DAY_1, DUE_AT, 2, 3, 1, 1, 2)
    ]


def test_detects_price_discontinuities_only_between_adjacent_minutes(spark):
    prices = {0: 100.0, 1: 100.125, 2: 150.1875, 4: 10.0}
    bars_df = silver(
        spark,
        [make_bar("AAA", time_at(minute), price) for minute, price in prices.items()],
    )
    assert to_sorted_tuples(find_price_discontinuities(bars_df)) == [
        ("AAA", time_at(2), 100.125, 150.1875, 0.5)
    ]


def test_repairs_malformed_timestamps_and_tickers(spark):
    malformed_timestamps = (
        "2026-3-7 9:05:00",
        " 2026-03-07T09:05:00Z",
        "07/03/2026 09:05",
        "03/07/2026 09:05",
    )
    rows = [
        record(" ａaa", text) for text in (*malformed_timestamps, "2026-02-30 09:05:00")
    ]
    assert to_sorted_tuples(
        repair_records(create_snapshot_df(spark, rows)), "timestamp", "asset_ticker"
    ) == [
        ("2026-02-30 09:05:00", "AAA"),
        *[("2026-03-07 09:05:00", "AAA")] * 4,
    ]


def test_counts_new_repeated_and_corrected_bars_per_snapshot(spark):
    first = [record("AAA", time_at(minute)) for minute in range(3)]
    second = [
        record("AAA", time_at(0)),
        record("AAA", time_at(1), 15.0),
        record("BBB", time_at(0)),
    ]
    ticks_df = create_ticks_df(
        spark,
        as_snapshot_rows(DAY_1, first)
        + as_snapshot_rows(DAY_1, second * 2, hours_late=1),
    )
    assert [
        row[2:] for row in to_sorted_tuples(count_changes_per_snapshot(ticks_df))
    ] == [
        (3, 0, 0, None),
        (1, 1, 1, 0.5),
    ]


def test_metric_bounds_cover_all_deduplication_outcomes(spark):
    conflicting = [
        record("AAA", time_at(0), 2.0, 1.0),
        record("AAA", time_at(0), 8.0, 5.0),
    ]
    exact_duplicates = [
        record("AAA", time_at(1), 4.0, 10.0),
        record("BBB", time_at(0)),
    ] * 2
    assert to_sorted_tuples(
        compute_metric_bounds(create_snapshot_df(spark, conflicting + exact_duplicates))
    ) == [(DAY_1, "AAA", 2, 1, 3.0, 6.0, 4.0, 8.0, 2.0, 4.0, 11.0, 15.0)]


def test_completeness_counts_only_listed_tickers_within_business_date(spark):
    rows = [record("FULL", time_at(minute)) for minute in range(1_440)]
    rows += [record("HALF", time_at(minute / 2)) for minute in range(-9, 1_440)]
    tickers_df = ticker_list(spark, "FULL", "FULL", "HALF", "SILENT")
    completeness_df = compute_grid_completeness(
        tickers_df, create_snapshot_df(spark, [*rows, record("UNLISTED", time_at(0))])
    )
    assert to_sorted_tuples(completeness_df) == [(DAY_1, 3, 2, 1, 2_160, 0.5)]


def test_daily_health_compares_against_trailing_median(spark):
    deliveries = [(10, 1.0), (12, 1.0), (5, 1.0), (20, 1.0), (11, -1.0)]
    rows = [
        row
        for day, (n_rows, close) in enumerate(deliveries)
        for row in as_snapshot_rows(
            time_at(days=day).date(),
            [record("A", time_at(n), close) for n in range(n_rows)],
        )
    ]
    assert [
        row[-2:]
        for row in to_sorted_tuples(check_daily_health(create_ticks_df(spark, rows)))
    ] == [
        (None, "ok"),
        (10.0, "ok"),
        (11.0, "thin"),
        (10.0, "swollen"),
        (11.0, "dirty"),
    ]


def test_counts_snapshots_available_as_of_run_time(spark):
    rows = [record("AAA", time_at(0))]
    snapshots_df = create_ticks_df(
        spark,
        as_snapshot_rows(DAY_1, rows * 3)
        + as_snapshot_rows(DAY_1, rows * 2, hours_late=5),
    )
    requests = [
        (0, time_at(0), "2026-03-07"),
        (1, DUE_AT, "2026-03-07"),
        (2, DUE_AT, "2026-03-09"),
    ]
    runs_df = count_snapshots_per_run(
        snapshots_df, create_df(spark, SCHEMAS["run_requests"], requests)
    )
    assert to_sorted_tuples(runs_df) == [
        (0, DAY_1, time_at(0), 0, 0, 2, 5),
        (1, DAY_1, DUE_AT, 1, 3, 1, 2),
        (2, DAY_3, DUE_AT, 0, 0, 0, 0),
    ]


def test_asset_inventory_distinguishes_gaps_from_inactive_assets(spark):
    rows = [make_bar("BACK", time_at(days=day)) for day in (0, 1, 1, 5)] + [
        make_bar("LEFT", time_at(days=1))
    ]
    assert to_sorted_tuples(
        list_assets(silver(spark, [*rows, make_bar(None, time_at(0))]))
    ) == [
        ("BACK", DAY_1, time_at(days=5).date(), 3, 4, 3, False),
        ("LEFT", DAY_2, DAY_2, 1, 1, 0, True),
    ]


@pytest.mark.parametrize(
    ("high", "low", "is_sound"),
    [
        (10, 10, True),
        (9.9, 9, False),
        (11, 10.1, False),
        (None, 9, False),
        (NAN, 9, False),
    ],
)
def test_open_and_close_must_be_within_high_low_range(spark, high, low, is_sound):
    snapshot_df = create_snapshot_df(
        spark, [record("AAA", time_at(0), 10.0, price_high=high, price_low=low)]
    )
    assert to_sorted_tuples(flag_ohlc(snapshot_df), "ohlc_ok") == [(is_sound,)]


def test_minute_grid_has_every_utc_minute_per_entry_on_dst_transition(spark):
    grid_df = build_minute_grid(ticker_list(spark, "AAA", "AAA"), DAY_2)
    assert to_sorted_tuples(grid_df) == [
        (entry_id, "AAA", minute, time_at(minute, days=1))
        for entry_id in (0, 1)
        for minute in range(1_440)
    ]
