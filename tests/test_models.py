"""Tests for the models against reference implementations and on held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    DAY_2,
    NAN,
    time_at,
    make_bar,
    make_bar_series,
    silver,
    read_input_rows,
)
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from ticklake import models
from ticklake.models.anomalies import find_anomalies
from ticklake.models.clusters import cluster_assets
from ticklake.models.factors import compute_factor_loadings
from ticklake.models.forecasts import forecast_direction, forecast_volume
from ticklake.models.garch import fit_garch
from ticklake.operators import sql

CUT_OFF = datetime(2026, 2, 1)

# Invalid rows that every model must ignore.
INVALID_BARS = [
    make_bar(None, time_at(0)),
    make_bar("A", None, None),
    make_bar("A", time_at(0.5), NAN, -1.0),
]


def steps(data_dir: str, column: str) -> list[tuple[dict, dict]]:
    """Return pairs of consecutive clean bars for each asset."""
    bars_sql = sql.clean_bars(sql.all_positive(column), column)
    rows = records(
        run_sql(f'SELECT * FROM {bars_sql} ORDER BY asset, "timestamp"', data_dir)
    )
    return [
        (prev_row, row)
        for prev_row, row in pairwise(rows)
        if prev_row["asset"] == row["asset"]
    ]


def reference_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Compute the log-likelihood and next-step volatility with the GARCH(1,1) recursion."""
    conditional_variance = variance = np.mean(np.square(returns))
    log_likelihood = 0.0
    for log_return in returns:
        log_likelihood -= (
            math.log(conditional_variance) + log_return**2 / conditional_variance
        ) / 2
        conditional_variance = (
            variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * conditional_variance
        )
    return log_likelihood, math.sqrt(conditional_variance)


def test_garch_matches_reference_and_outperforms_fixed_parameters(spark, data_dir):
    returns = defaultdict(list)
    for prev_row, row in steps(data_dir, "price"):
        if row["timestamp"] - prev_row["timestamp"] <= timedelta(minutes=5):
            returns[row["asset"]].append(math.log(row["price"] / prev_row["price"]))

    fits = to_sorted_tuples(models.garch_volatility(spark, data_dir))
    expected_assets = [
        asset
        for asset, log_returns in returns.items()
        if len(log_returns) >= 50 and any(log_returns)
    ]
    assert [fit[0] for fit in fits] == sorted(expected_assets)
    for asset, n_returns, variance, alpha, beta, log_likelihood, volatility in fits:
        log_returns = returns[asset]
        assert (n_returns, variance) == (
            len(log_returns),
            pytest.approx(np.mean(np.square(log_returns))),
        )
        assert alpha >= 0 and beta >= 0 and alpha + beta < 1
        assert (log_likelihood, volatility) == pytest.approx(
            reference_garch(log_returns, alpha, beta)
        )
        for fixed_params in ((0, 0), (0.05, 0.9), (0.2, 0.7), (0.4, 0.2)):
            assert (
                log_likelihood >= reference_garch(log_returns, *fixed_params)[0] - 1e-6
            )


def test_garch_recovers_known_parameters_regardless_of_chunk_size(spark):
    rng = np.random.default_rng(7)
    conditional_variance = 1e-6
    prices = [100.0]
    for shock in rng.normal(size=4_000):
        log_return = shock * math.sqrt(conditional_variance)
        prices.append(prices[-1] * math.exp(log_return))
        conditional_variance = (
            1e-6 * 0.05 + 0.15 * log_return**2 + 0.8 * conditional_variance
        )
    bars_df = silver(
        spark,
        make_bar_series("A", prices) + make_bar_series("FLAT", [1] * 99) + INVALID_BARS,
    )

    (single_chunk_fit,) = records(fit_garch(bars_df))
    assert (single_chunk_fit["alpha"], single_chunk_fit["beta"]) == pytest.approx(
        (0.15, 0.8), abs=0.04
    )
    assert_same_rows(fit_garch(bars_df, chunk_bars=700), [single_chunk_fit])


def test_factors_match_full_svd(spark, data_dir):
    daily_returns = run_sql(f"SELECT * FROM {sql.DAILY_RETURNS}", data_dir).to_pandas()
    returns = daily_returns.pivot(
        index="bar_date", columns="asset", values="daily_return"
    )
    returns = returns.loc[:, (returns.count() >= 20) & (returns.nunique() > 1)]
    matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).T
    left_vectors, singular_values, _ = np.linalg.svd(matrix)

    actual = pd.DataFrame(records(models.market_factors(spark, data_dir)))
    assert len(actual) == 3 * len(matrix)
    for factor, rows in actual.groupby("factor"):
        loadings = rows.set_index("asset").loading[matrix.index]
        vector = left_vectors[:, factor - 1]
        assert list(loadings * np.sign(loadings @ vector)) == pytest.approx(
            vector, abs=1e-9
        )
        assert np.allclose(
            rows.explained_share,
            singular_values[factor - 1] ** 2 / np.sum(singular_values**2),
        )


def test_rank_one_returns_yield_single_factor(spark):
    prices = [10 + day**2 % 7 for day in range(25)]
    rows = [
        row
        for asset in "AB"
        for row in make_bar_series(asset, prices, minutes_apart=1440)
    ]
    loadings_df = compute_factor_loadings(
        silver(spark, rows + make_bar_series("FLAT", [1] * 25, 1440) + INVALID_BARS)
    )
    actual = [
        (asset, factor, abs(loading), share)
        for asset, factor, loading, share in to_sorted_tuples(loadings_df)
    ]
    assert actual == [
        (asset, 1, pytest.approx(0.5**0.5), pytest.approx(1)) for asset in "AB"
    ]


def test_clusters_are_compact_and_assign_assets_to_nearest_centroid(spark, data_dir):
    rows = pd.DataFrame(read_input_rows(data_dir, "silver_bars"))
    measures = rows[["price", "price_high", "price_low", "volume"]]
    rows = rows[((measures > 0) & np.isfinite(measures)).all(axis=1)].query(
        "price_high >= price_low"
    )
    features = rows.assign(
        mean_log_volume=np.log(rows.volume),
        mean_range=(rows.price_high - rows.price_low) / rows.price,
    ).groupby("asset")[["mean_log_volume", "mean_range"]]
    expected = features.mean()[features.size() >= 20]

    actual = pd.DataFrame(records(models.asset_behaviour_clusters(spark, data_dir)))
    actual = actual.set_index("asset").sort_index()
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    points = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = points.groupby(actual.cluster).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.mean_range.is_monotonic_increasing
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.95
    assert (
        distances[range(len(actual)), actual.cluster].sum()
        <= np.square(points).sum().sum() / 2
    )


@pytest.mark.parametrize(
    "volumes", [[1.0, 1.0], [1.0, 1.0, 5.0], [1.0, 2.0, 3.0, 3.0, 90.0]]
)
def test_cluster_count_matches_distinct_feature_vectors_up_to_four(spark, volumes):
    rows = [
        make_bar(f"A{n}", time_at(0), volume=volume) for n, volume in enumerate(volumes)
    ] * 20
    clusters = to_sorted_tuples(
        cluster_assets(silver(spark, rows + INVALID_BARS)), "cluster"
    )
    assert len(clusters) == len(volumes)
    assert sorted(set(clusters)) == [(n,) for n in range(len(set(volumes)))]


def test_volume_forecast_outperforms_naive_baseline_on_holdout(spark, data_dir):
    expected = [
        {
            "asset": row["asset"],
            "timestamp": row["timestamp"],
            "log_volume": math.log(row["volume"]),
            "baseline": math.log(prev_row["volume"]),
        }
        for prev_row, row in steps(data_dir, "volume")
        if row["timestamp"] >= CUT_OFF
    ]
    forecasts = models.next_bar_volume_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("predicted"), expected)
    forecasts_pdf = forecasts.to_pandas()
    errors = (
        forecasts_pdf[["predicted", "baseline"]]
        .sub(forecasts_pdf.log_volume, axis=0)
        .apply(np.linalg.norm)
    )
    assert errors.predicted <= 0.95 * errors.baseline


def test_direction_forecast_auc_exceeds_chance_on_holdout(spark, data_dir):
    expected = [
        (row["asset"], row["timestamp"], row["price"] > prev_row["price"])
        for prev_row, row in steps(data_dir, "price")
        if CUT_OFF <= row["timestamp"] <= prev_row["timestamp"] + timedelta(minutes=1)
        and row["price"] != prev_row["price"]
    ]
    forecasts = to_sorted_tuples(models.next_bar_direction(spark, data_dir))
    assert [row[:3] for row in forecasts] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in forecasts)
    up_scores, down_scores = (
        [row[3] for row in forecasts if row[2] is label] for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(up_scores, down_scores)).mean() + 1) / 2 >= 0.55


@pytest.mark.parametrize("forecast", [forecast_volume, forecast_direction])
def test_forecast_has_no_lookahead_leakage(spark, forecast):
    def get_predictions(perturb_from: int) -> list[float]:
        values = np.random.default_rng(8).uniform(1, 2, 200)
        values[perturb_from:] = 5 - values[perturb_from:]
        rows = [
            make_bar("A", time_at(1300 + n), value, value)
            for n, value in enumerate(values)
        ]
        result = forecast(silver(spark, rows + INVALID_BARS), DAY_2)
        assert all(score > 0 for score in result.scores.values())
        return [row[-1] for row in to_sorted_tuples(result.predictions)]

    # The holdout period starts at bar 140, so bar 170 has the 31st prediction.
    original = get_predictions(200)
    perturbed = get_predictions(170)
    assert perturbed[:31] == pytest.approx(original[:31])
    assert perturbed[31:] != pytest.approx(original[31:])


def test_anomalies_are_scored_against_per_asset_baseline(spark):
    rng, rows = np.random.default_rng(9), {}
    for asset, scale in (("CALM", 0.001), ("WILD", 0.05)):
        for minute, price in enumerate(
            100 * np.exp(np.cumsum(rng.normal(0, scale, 300)))
        ):
            high = price * (1 + scale * rng.random())
            volume = rng.lognormal(5, 0.3)
            rows[asset, minute] = make_bar(
                asset, time_at(minute), price, volume, price_high=high
            )
    # Inject three synthetic anomalies; normal WILD bars have larger returns and ranges.
    rows["CALM", 50]["volume"] *= 1_000
    rows["CALM", 150]["price_high"] *= 1.03
    rows["CALM", 299] = make_bar(
        "CALM", time_at(299), rows["CALM", 298]["price"] * 1.03, 150.0
    )

    scores_df = find_anomalies(
        silver(spark, [*rows.values(), make_bar("NEW", time_at(0)), *INVALID_BARS])
    )
    assert to_sorted_tuples(
        scores_df.where("is_anomaly"), "asset", "timestamp", "oddest_trait"
    ) == [
        ("CALM", time_at(50), "volume"),
        ("CALM", time_at(150), "range"),
        ("CALM", time_at(299), "return"),
    ]
    assert to_sorted_tuples(scores_df.where("score IS NULL"), "asset") == [("NEW",)]


def test_anomaly_rate_is_low_on_sample_data(spark, data_dir):
    flags = [
        flag
        for (flag,) in to_sorted_tuples(
            models.bar_anomaly_scores(spark, data_dir), "is_anomaly"
        )
    ]
    assert 0 < np.mean(flags) < 0.05
