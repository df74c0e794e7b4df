"""Tests that chunked time series operators match a single pass over the full series."""

import random
import statistics
from fractions import Fraction
from itertools import accumulate as prefixes
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import time_at, make_bar, create_df, make_bar_series, silver
from tests.compare import assert_same_rows, to_sorted_tuples
from ticklake.market.backtest import Crossover, backtest_crossovers
from ticklake.market.indicators import macd, relative_strength
from ticklake.market.moves import detect_significant_moves
from ticklake.market.patterns import MATCHES_SCHEMA, find_best_matching_windows
from ticklake.market.resampling import resample_by_volume
from ticklake.market.returns import compute_price_paths
from ticklake.operators.asof import get_quotes_as_of
from ticklake.operators.bars import clean_bars
from ticklake.operators.lookback import with_lookback
from ticklake.operators.medians import median_of_ranked, rank_values
from ticklake.operators.running import (
    with_running_totals,
    number_bars,
    running_max,
    running_sum,
)
from ticklake.operators.spans import aggregate_active_spans
from ticklake.quality.prices import frozen_stretches


def random_walk(length: int, volatility: float, seed: int = 0) -> list[float]:
    rng = random.Random(seed)
    growth_factors = (1 + rng.gauss(0, volatility) for _ in range(length - 1))
    return [
        round(price, 4)
        for price in prefixes(growth_factors, float.__mul__, initial=100.0)
    ]


def test_running_totals_carry_across_days_and_skip_nulls(spark):
    values = [None, None, None, 4, -2, None, None, None, None, 9, 1]
    rows = [("A", time_at(hours=9 * n), value) for n, value in enumerate(values)] + [
        ("B", time_at(0), 5)
    ]
    totals = {
        "so_far": running_sum("value"),
        "highest_before": running_max("value").before(),
        "overall": running_sum("value").overall(),
    }
    df = create_df(spark, "asset string, timestamp timestamp, value bigint", rows)
    assert [row[3:] for row in to_sorted_tuples(with_running_totals(df, totals))] == [
        *[(None, None, 12)] * 3,
        (4, None, 12),
        *[(2, 4, 12)] * 5,
        (11, 4, 12),
        (12, 9, 12),
        (5, None, 5),
    ]


@pytest.mark.parametrize("chunk_bars", [1, 7])
def test_lookback_is_independent_of_chunk_size(spark, chunk_bars):
    prices = range(1, 40)
    bars_df = number_bars(
        clean_bars(
            silver(spark, make_bar_series("A", prices, minutes_apart=500)), "price"
        )
    )

    def add_rolling_sum(chunks_df, window):
        return chunks_df.withColumn(
            "recent", F.sum("price").over(window.rowsBetween(-4, 0))
        )

    assert to_sorted_tuples(
        with_lookback(bars_df, 4, add_rolling_sum, chunk_bars), "bar_no", "recent"
    ) == [(n, sum(prices[max(0, n - 5) : n])) for n in prices]


def test_ema_matches_recursive_formula_across_chunks(spark):
    prices = random_walk(3_000, 0.01)
    prices[1_234] *= 100

    def compute_ema(values: list[float], span: int) -> list[float]:
        return list(prefixes(values, lambda acc, x: acc + (x - acc) * 2 / (span + 1)))

    fast_ema = compute_ema(prices, 3)
    slow_ema = compute_ema(prices, 400)
    macd_line = [a - b for a, b in zip(fast_ema, slow_ema)]
    actual = to_sorted_tuples(
        macd(silver(spark, make_bar_series("A", prices, 5)), fast=3, slow=400, signal=2)
    )
    for column_index, expected in enumerate(
        (fast_ema, slow_ema, macd_line, compute_ema(macd_line, 2)), start=2
    ):
        assert [row[column_index] for row in actual] == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("chunk_bars", [1, 16, 600])
def test_move_events_are_independent_of_chunk_size(spark, chunk_bars):
    prices_by_asset = {
        "calm": random_walk(600, 0.0005),
        "wild": random_walk(600, 0.01),
        "drifting": [100 * 1.0007**n for n in range(333)],
        "flat": [5.0] * 40,
    }
    expected = []
    for asset, prices in sorted(prices_by_asset.items()):
        anchor_price, n_events = prices[0], 0
        for minute, price in enumerate(prices):
            if not 0.99 < price / anchor_price < 1.01:
                n_events += 1
                direction = "up" if price > anchor_price else "down"
                expected.append(
                    (asset, n_events, time_at(minute), price, anchor_price, direction)
                )
                anchor_price = price

    bars_df = silver(
        spark,
        [row for series in prices_by_asset.items() for row in make_bar_series(*series)],
    )
    assert (
        to_sorted_tuples(detect_significant_moves(bars_df, chunk_bars=chunk_bars))
        == expected
    )


def test_price_path_compounds_across_blocks_of_subsecond_steps(spark):
    returns = [0.5, -0.25, None, 1.0, -3.0] * 4 + [-1.0, 7.0]
    rows = [
        ("A", time_at(seconds=0.3 * n), step_return)
        for n, step_return in enumerate(returns)
    ]
    steps_df = create_df(
        spark, "asset string, step_at timestamp, step_return double", rows
    )
    _, *expected = prefixes(
        returns,
        lambda price, step_return: price * (1 + (step_return or 0)),
        initial=100,
    )
    assert [
        row[-1]
        for row in to_sorted_tuples(compute_price_paths(steps_df, block_seconds=1))
    ] == expected


def test_moving_averages_are_compared_as_decimals(spark):
    rng = random.Random(5)
    price_levels = {
        "tenths": [0.1, 0.2, 0.3],
        "around one": [0.9999, 1.0, 1.0001],
        "fine": [7.000000001, 7.000000002, 7.000000003],
        "large": [123456789012.1, 123456789012.2, 123456789012.3],
        "finest": [1.0, 1.0000000000001, 1.0000000000000002],
        "tiny": [1e-40, 2e-40, 3e-40, 5.0],
        "huge": [1e14 + 0.1, 1e14 + 0.2, 1e14 + 0.3],
        "giant": [0.1, 0.2, 0.3, 2.0**80],
    }
    prices_by_asset = {
        asset: rng.choices(prices, k=200) for asset, prices in price_levels.items()
    }

    def count_bars_held(prices: list[float]) -> int:
        exact_prices = [Fraction(str(price)) for price in prices]
        windows = (exact_prices[end - 4 : end] for end in range(4, len(exact_prices)))
        return sum(
            statistics.mean(window[2:]) > statistics.mean(window) for window in windows
        )

    bars_df = silver(
        spark,
        [row for series in prices_by_asset.items() for row in make_bar_series(*series)],
    )
    actual = to_sorted_tuples(
        backtest_crossovers(bars_df, [Crossover(2, 4)]), "asset", "bars_held"
    )
    assert dict(actual) == {
        asset: count_bars_held(prices) for asset, prices in prices_by_asset.items()
    }


def test_volume_overflow_nulls_only_later_bucket_numbers_of_same_asset(spark, caplog):
    volumes = [999_999.99, 0.005, 3e6, 1e300, 2.0, 3.0]
    bars = [
        make_bar("A", time_at(days=n), volume=volume)
        for n, volume in enumerate(volumes)
    ]
    buckets_df = resample_by_volume(silver(spark, [*bars, make_bar("B", time_at(0))]))
    assert to_sorted_tuples(buckets_df, "asset", "bucket", "volume") == [
        ("A", 0, 1e6),
        ("A", 1, 3e6),
        ("A", 4, 1e300),
        ("A", None, 5.0),
        ("B", 0, 1.0),
    ]
    assert "overflow for 1 asset(s), first ['A']" in caplog.text


def test_rsi_is_stable_over_long_constant_price_runs(spark):
    bars = make_bar_series("ROSE ONCE", [1.0] + [2.0] * 12_000) + make_bar_series(
        "NEVER MOVED", [1.0] * 2_000
    )
    rsi_counts_df = (
        relative_strength(silver(spark, bars)).groupBy("asset", "rsi").count()
    )
    assert to_sorted_tuples(rsi_counts_df) == [
        ("NEVER MOVED", 50.0, 1_986),
        ("ROSE ONCE", 100.0, 11_987),
    ]


def test_best_matching_window_agrees_with_brute_force_search(spark):
    prices_by_asset = {
        "LEAD": random_walk(80, 0.01) + [5.0] * 9,
        "WILD": random_walk(120, 0.05, seed=1),
        "PEGGED": [1e6 + price / 1e6 for price in random_walk(60, 0.01, seed=2)],
        "STEP": [1.0] * 20 + [2.0] * 3,
        "FLAT": [3.0] * 40,
    }
    pattern_start = 79
    pattern = prices_by_asset["LEAD"][pattern_start : pattern_start + 6]
    expected = []
    for asset, prices in prices_by_asset.items():
        windows = {
            start: prices[start : start + 6]
            for start in range(len(prices[:pattern_start]) - 5)
        }
        correlations = {
            start: statistics.correlation(
                [price - window[0] for price in window], pattern
            )
            for start, window in windows.items()
            if len(set(window)) > 1
        }
        if correlations:
            start = max(correlations, key=correlations.get)
            forward_return = (
                prices[start + 11] / prices[start + 5] - 1
                if prices[start + 11 :]
                else None
            )
            expected.append(
                (
                    asset,
                    len(correlations),
                    correlations[start],
                    time_at(start),
                    time_at(start + 5),
                    forward_return,
                )
            )

    bars_df = silver(
        spark,
        [row for series in prices_by_asset.items() for row in make_bar_series(*series)],
    )
    assert_same_rows(
        find_best_matching_windows(bars_df, "LEAD", length=6),
        create_df(spark, MATCHES_SCHEMA, expected),
    )


def test_constant_price_runs_span_multiple_days(spark):
    rng = random.Random(2)
    prices = [
        p for _ in range(60) for p in [rng.choice([1.0, 2.0])] * rng.choice([1, 2, 19])
    ]
    bars = make_bar_series("A", prices, minutes_apart=200)
    runs = [list(run) for _, run in groupby(bars, lambda row: row["price"])]
    assert to_sorted_tuples(frozen_stretches(silver(spark, bars), min_bars=3)) == [
        ("A", run[0]["timestamp"], run[-1]["timestamp"], len(run), run[0]["price"])
        for run in runs
        if len(run) >= 3
    ]


def test_medians_are_exact(spark):
    rng = random.Random(3)
    population = [
        0.0,
        0.0,
        -4.0,
        7.0,
        7.0,
        *(rng.uniform(-1e3, 1e3) for _ in range(20)),
    ]
    groups = {size: rng.choices(population, k=size) for size in range(1, 40)}
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    ranked_df = rank_values(
        create_df(spark, "size int, value double", rows), ["size"], "value"
    )
    assert_same_rows(
        ranked_df.groupBy("size").agg(median_of_ranked("value").alias("median")),
        [
            {"size": size, "median": statistics.median(values)}
            for size, values in groups.items()
        ],
    )


def test_active_spans_are_aggregated_at_each_start_time(spark):
    rng = random.Random(4)
    start_times = range(0, 370, 10)
    spans = {
        (start, rng.choice([None, *start_times[n + 1 :]])): rng.randrange(1_000)
        for n, start in enumerate(start_times)
        for _ in range(3)
    }
    rows = [(None, *span, value) for span, value in spans.items()]
    spans_df = create_df(
        spark, "key string, opened int, closed int, value bigint", rows
    )
    aggregated_df = aggregate_active_spans(
        spans_df, ["key"], "opened", "closed", [F.sum("value").alias("value")]
    )

    def sum_active_spans(time: int) -> int:
        return sum(
            value
            for (start, end), value in spans.items()
            if start <= time < (end or 999)
        )

    assert to_sorted_tuples(aggregated_df, "opened", "value") == [
        (time, sum_active_spans(time)) for time in start_times
    ]


def test_as_of_join_matches_latest_quote_within_inclusive_tolerance(spark):
    rows = [(time_at(-5), 1.0), (time_at(60), 2.0), (time_at(60, microseconds=2), 3.0)]
    quotes_df = create_df(spark, "timestamp timestamp, price double", rows)
    expected_prices = {
        time_at(-5, microseconds=-1): None,
        time_at(-5): 1.0,
        time_at(10): 1.0,
        time_at(10, microseconds=1): None,
        time_at(60, microseconds=1): 2.0,
        time_at(61): 3.0,
    }
    timestamps_df = create_df(
        spark, "timestamp timestamp", [(time,) for time in expected_prices]
    )
    joined_df = timestamps_df.join(
        get_quotes_as_of(timestamps_df, quotes_df, 15 * 60), "timestamp", "left"
    )
    assert (
        dict(to_sorted_tuples(joined_df, "timestamp", "quote.price")) == expected_prices
    )
