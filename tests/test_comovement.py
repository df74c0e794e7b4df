"""Tests for pairwise correlation search and grouping of correlated assets."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import time_at, make_bar, create_df, silver
from tests.compare import assert_same_rows, to_sorted_tuples
from ticklake.market.comovement import find_correlated_groups
from ticklake.operators.components import find_connected_components
from ticklake.operators.correlation import CorrelationSearch, build_return_series

N_DAYS = 30


def generate_market_returns() -> dict[str, np.ndarray]:
    """Generate daily returns with missing values.

    Includes two correlated groups, independent assets, and constant or near-constant series.
    """
    rng = np.random.default_rng(5)
    factors = rng.normal(0, 0.02, (2, N_DAYS))
    returns = {
        f"A{n:02}": (factors[n % 2] if n < 24 else 0) + rng.normal(0, 0.009, N_DAYS)
        for n in range(30)
    }
    returns["steady"] = np.full(N_DAYS, 0.1)
    returns["nearly steady"] = 0.1 + factors[0] * 1e-6
    returns["pegged but once"] = np.r_[0.5, np.zeros(N_DAYS - 1)]
    for values in returns.values():
        values[rng.choice(range(1, N_DAYS), rng.integers(0, 9), replace=False)] = np.nan
    returns["A00"][0] = np.nan
    return returns


def brute_force_pairs(returns: dict[str, np.ndarray]) -> list[dict]:
    pairs = []
    for a, b in combinations(sorted(returns), 2):
        overlap_mask = ~np.isnan(returns[a] + returns[b])
        x = returns[a][overlap_mask]
        y = returns[b][overlap_mask]
        if (
            len(x) >= 20
            and np.ptp(x)
            and np.ptp(y)
            and (r := np.corrcoef(x, y)[0, 1]) >= 0.8
        ):
            pairs.append(
                {"asset_a": a, "asset_b": b, "n_days": len(x), "correlation": float(r)}
            )
    return pairs


def reference_component_labels(edges: list[tuple], nodes) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return {node: min(component) for node, component in components.items()}


def run_correlation_search(spark, returns: dict[str, np.ndarray], tile_series: int):
    rows = [
        (asset, time_at(days=day).date(), value)
        for asset, values in returns.items()
        for day, value in enumerate(values)
        if not np.isnan(value)
    ]
    returns_df = create_df(
        spark, "asset string, bar_date date, daily_return double", rows
    )
    return CorrelationSearch(20, 0.8, tile_series).pairs(
        build_return_series(returns_df, 20)
    )


@pytest.mark.parametrize("tile_series", [2, 1_000])
def test_finds_all_pairs_regardless_of_tile_size(spark, tile_series):
    expected = brute_force_pairs(generate_market_returns())
    assert any(pair["asset_b"] == "nearly steady" for pair in expected)
    assert_same_rows(
        run_correlation_search(spark, generate_market_returns(), tile_series), expected
    )


def test_staggered_series_with_min_overlap_are_paired_once(spark):
    rng = np.random.default_rng(7)
    days = np.arange(300)
    factor = rng.normal(0, 0.02, len(days))
    active_periods = [(start, 21) for start in range(40)]
    active_periods += zip(rng.integers(0, 200, 40), rng.integers(20, 150, 40))
    returns = {
        f"A{n:02}": np.where((start <= days) & (days < start + length), factor, np.nan)
        + rng.normal(0, 0.004, len(days))
        for n, (start, length) in enumerate(active_periods)
    }
    expected = brute_force_pairs(returns)
    assert min(pair["n_days"] for pair in expected) == 20
    assert_same_rows(run_correlation_search(spark, returns, tile_series=4), expected)


def test_groups_are_merged_across_tiles(spark):
    returns = {
        name: np.nan_to_num(values)
        for name, values in generate_market_returns().items()
        if name[0] == "A"
    }
    bars = [
        make_bar(asset, time_at(days=day), price)
        for asset, values in returns.items()
        for day, price in enumerate(np.cumprod(np.r_[100, 1 + values]))
    ]
    edges = [(pair["asset_a"], pair["asset_b"]) for pair in brute_force_pairs(returns)]
    labels = reference_component_labels(edges, returns)
    sizes = Counter(labels.values())
    degrees = Counter(node for edge in edges for node in edge)

    assert max(sizes.values()) > 7 and min(sizes.values()) == 1
    assert to_sorted_tuples(
        find_correlated_groups(silver(spark, bars), CorrelationSearch(20, 0.8, 7))
    ) == [
        (asset, label, sizes[label], degrees[asset])
        for asset, label in sorted(labels.items())
    ]


def test_connected_components_of_shuffled_chain_cycle_and_self_loop(spark):
    chain = np.random.default_rng(6).permutation(20).tolist()
    edges = [*zip(chain, chain[1:]), (51, 52), (52, 50), (50, 51), (51, 50), (60, 60)]
    components_df = find_connected_components(
        create_df(spark, "a int, b int", edges), ("a", "b")
    )
    assert dict(to_sorted_tuples(components_df)) == {
        **dict.fromkeys(range(1, 20), 0),
        51: 50,
        52: 50,
    }
