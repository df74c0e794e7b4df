"""Tests that compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    time_at,
    as_snapshot_rows,
    record,
    read_input_rows,
    create_ticks_df,
)
from tests.compare import to_sorted_tuples
from tests.odd_rows import NUMERIC_VALUES
from ticklake.quality import sketches


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path to a dataset large enough to force sketch compaction."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def named_ticks(large_dir) -> list[dict]:
    rows = read_input_rows(large_dir, "bronze_ticks")
    return [row for row in rows if row["asset_ticker"] is not None]


def test_quantile_rank_error_is_within_one_percent(spark, large_dir, named_ticks):
    groups = defaultdict(list)
    for row in named_ticks:
        for measure in ("price_close", "volume_24h"):
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["asset_ticker"], measure].append(row[measure])

    estimates = to_sorted_tuples(
        sketches.approx_price_volume_quantiles(spark, large_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*key, len(groups[key])) for key in sorted(groups)
    ]
    for ticker, measure, n_values, *quantiles in estimates:
        values = sorted(groups[ticker, measure])
        tolerance = 0.01 * n_values + 1
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_values
                <= max_rank + tolerance
            )


def test_quantiles_skip_only_null_and_non_finite_values(spark):
    rows = [
        record(ticker, time_at(0), value, None)
        for value in NUMERIC_VALUES
        for ticker in ("", None)
    ]
    estimates_df = sketches.estimate_quantiles(
        create_ticks_df(spark, as_snapshot_rows(DAY_1, rows))
    )
    assert to_sorted_tuples(estimates_df) == [
        ("", "price_close", 6, -3.5, 0.0, 10.0004)
    ]


def test_distinct_counts_are_within_five_percent(spark, large_dir, named_ticks):
    rows = [row for row in named_ticks if row["timestamp"] is not None]
    first_day = min(row["business_date"] for row in rows)
    bars_by_period = defaultdict(list)
    for row in rows:
        day = row["business_date"]
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            bars_by_period[period].append((row["asset_ticker"], row["timestamp"]))

    estimates = to_sorted_tuples(sketches.approx_distinct_bars(spark, large_dir))
    assert [row[:3] for row in estimates] == [
        (*key, len(bars_by_period[key])) for key in sorted(bars_by_period)
    ]
    for period, start, _, n_bars, n_assets in estimates:
        distinct_bars = set(bars_by_period[period, start])
        assert n_bars == pytest.approx(len(distinct_bars), rel=0.05, abs=2)
        assert n_assets == pytest.approx(
            len({ticker for ticker, _ in distinct_bars}), rel=0.05, abs=2
        )


def test_daily_sketches_merge_without_source_records(spark, folder):
    bars = [record("AB", "C"), record("A", "BC"), record("A", "BC"), record(None, "C")]
    for day in (DAY_1, DAY_2):
        sketch_table = sketches.write_day_sketches(
            create_ticks_df(spark, as_snapshot_rows(day, bars)), folder
        )
    assert to_sorted_tuples(sketches.estimate_distinct_counts(sketch_table.read()))[
        0
    ] == ("all", DAY_1, 6, 2, 2)


def test_finds_all_frequent_tickers_with_counts_within_tolerance(
    spark, large_dir, named_ticks
):
    rows_per_day = Counter(row["business_date"] for row in named_ticks)
    exact_counts = Counter(
        (row["business_date"], row["asset_ticker"]) for row in named_ticks
    )
    estimates = to_sorted_tuples(sketches.frequent_tickers(spark, large_dir))

    frequent_keys = {
        key
        for key, n_rows in exact_counts.items()
        if n_rows >= 0.02 * rows_per_day[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for day, ticker, estimate, total in estimates:
        assert total == rows_per_day[day] and exact_counts[day, ticker] >= 0.015 * total
        assert estimate == pytest.approx(exact_counts[day, ticker], abs=0.005 * total)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    tickers = [{0: "OFTEN", 1: None}.get(n % 50, f"T{n}") for n in range(30_000)]
    ticks_df = create_ticks_df(
        spark,
        as_snapshot_rows(DAY_1, [record(ticker, time_at(0)) for ticker in tickers]),
    )
    ((_, ticker, estimate, total),) = to_sorted_tuples(
        sketches.find_heavy_hitters(ticks_df)
    )
    assert (ticker, total) == ("OFTEN", 29_400)
    assert estimate == pytest.approx(600, abs=0.005 * total)
