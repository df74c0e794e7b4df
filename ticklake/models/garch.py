"""GARCH(1,1) with variance targeting, fitted to each asset's full history.

The conditional variance is `v + alpha * z`, where `v` is the mean squared return and
`z[t + 1] = beta * z[t] + r[t]**2 - v` for returns `r`. The likelihood is maximised by a
coarse-to-fine grid search. A single-chunk series is fitted within one task. Because `z` is linear
in a chunk's initial state, longer series evaluate each grid across all their chunks in parallel.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.times import MINUTE, shift_time
from ticklake.operators.bars import clean_bars
from ticklake.operators.chunks import map_chunks, pack_chunks, propagate_chunk_state
from ticklake.operators.partitioning import spread
from ticklake.operators.running import with_previous_price
from ticklake.schemas import parse_column_names
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

CHUNK_BARS = 32_768
SEARCH_PASSES = 4

# Initial search grid. Alpha is expressed as a fraction of 1 - beta, which keeps alpha + beta < 1.
BETAS = (0.0, 0.2, 0.45, 0.7, 0.82, 0.9, 0.95, 0.98, 0.998)
ALPHA_SHARES = (0.0, 0.02, 0.1, 0.3, 0.5, 2 / 3, 0.85, 0.96, 0.999)

_FIT_SCHEMA = "alpha double, beta double, log_likelihood double, next_volatility double"
_GRID_SCHEMA = "variance double, betas array<double>, shares array<double>"


class _Grid(NamedTuple):
    betas: np.ndarray
    shares: np.ndarray

    @property
    def alphas(self) -> np.ndarray:
        return np.outer(1 - self.betas, self.shares)


def fit_garch(
    silver: DataFrame,
    min_returns: int = 50,
    max_gap_seconds: int = 5 * MINUTE,
    chunk_bars: int = CHUNK_BARS,
) -> DataFrame:
    """Estimate each asset's GARCH parameters and next-bar volatility.

    Only log returns between bars at most `max_gap_seconds` apart are used.
    """
    log_return = F.ln(F.col("price") / F.col("previous.price"))
    returns_df = (
        with_previous_price(clean_bars(silver, "price"))
        .where(F.col("timestamp") <= shift_time("previous.timestamp", max_gap_seconds))
        .withColumn("squares", log_return * log_return)
    )
    sum_of_squares = F.aggregate("squares", F.lit(0.0), lambda acc, x: acc + x)
    chunk_stats = {"length": F.array_size("squares"), "total": sum_of_squares}
    chunks_df = materialise(
        pack_chunks(returns_df, ["squares"], chunk_bars).withColumns(chunk_stats)
    )
    assets_df = materialise(
        chunks_df.groupBy("asset")
        .agg(
            F.sum("length").alias("n_returns"),
            (F.sum("total") / F.sum("length")).alias("variance"),
            (F.count("*") > 1).alias("is_long"),
        )
        .where((F.col("n_returns") >= min_returns) & (F.col("variance") > 0))
    )

    single_chunk_df = chunks_df.join(assets_df.where(~F.col("is_long")), "asset")
    fits_df = map_chunks(
        spread(single_chunk_df, "asset"), _grid_search_single_chunk, _FIT_SCHEMA
    ).drop("chunk")
    multi_chunk_assets_df = assets_df.where("is_long")
    if not multi_chunk_assets_df.isEmpty():
        fits_df = fits_df.unionByName(
            _grid_search_distributed(chunks_df, multi_chunk_assets_df)
        )
    return assets_df.drop("is_long").join(fits_df, "asset")


def _grid_search_single_chunk(chunk) -> tuple:
    """Run the grid search on a single-chunk series and return the best fit."""
    grid = _Grid(np.array(BETAS), np.array(ALPHA_SHARES))
    for _ in range(SEARCH_PASSES):
        scores, final_state = _compute_log_likelihoods(
            chunk, grid, np.zeros(len(grid.betas))
        )
        best_fit, grid = _refine_grid(grid, scores, final_state, chunk.variance)
    return best_fit


def _grid_search_distributed(chunks_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Run the grid search on multi-chunk series, with one distributed pass per grid."""

    def summarise_chunk(chunk) -> tuple:
        return _compute_excess_variance(chunk, chunk.betas, 0.0)[
            :, -1
        ], chunk.betas ** len(chunk.squares)

    def update_state(state: tuple | None, summary) -> tuple:
        return (summary.gained + summary.kept * (state[0] if state else 0.0),)

    def score_chunk(chunk) -> tuple:
        grid = _Grid(chunk.betas, chunk.shares)
        scores, final_state = _compute_log_likelihoods(
            chunk, grid, 0.0 if chunk.entering is None else chunk.entering
        )
        return scores.ravel(), final_state, chunk.variance, *grid

    def refine_asset_grid(scored_pdf: pd.DataFrame) -> pd.DataFrame:
        last_chunk = scored_pdf.loc[scored_pdf["chunk"].idxmax()]
        grid = _Grid(last_chunk.betas, last_chunk.shares)
        scores = scored_pdf["scores"].sum().reshape(grid.alphas.shape)
        best_fit, grid = _refine_grid(
            grid, scores, last_chunk.leaving, last_chunk.variance
        )
        return pd.DataFrame([(last_chunk.asset, *best_fit, last_chunk.variance, *grid)])

    grids_df = assets_df.withColumns(
        {"betas": F.lit(list(BETAS)), "shares": F.lit(list(ALPHA_SHARES))}
    )
    for _ in range(SEARCH_PASSES):
        with_grid_df = chunks_df.join(
            grids_df.select("asset", *parse_column_names(_GRID_SCHEMA)), "asset"
        )
        with_grid_df = spread(with_grid_df, "asset", "chunk")
        summaries_df = map_chunks(
            with_grid_df, summarise_chunk, "gained array<double>, kept array<double>"
        )
        states_df = propagate_chunk_state(
            summaries_df, update_state, "entering array<double>"
        )
        with_state_df = with_grid_df.join(states_df, ["asset", "chunk"], "left")
        scored_df = map_chunks(
            with_state_df,
            score_chunk,
            f"scores array<double>, leaving array<double>, {_GRID_SCHEMA}",
        )
        grids_df = materialise(
            scored_df.groupBy("asset").applyInPandas(
                refine_asset_grid, f"asset string, {_FIT_SCHEMA}, {_GRID_SCHEMA}"
            )
        )
    return grids_df.select("asset", *parse_column_names(_FIT_SCHEMA))


def _compute_excess_variance(
    chunk, betas: np.ndarray, initial_state: np.ndarray | float
) -> np.ndarray:
    """Compute `z` per beta before each return and after the last, using a doubling prefix scan."""
    excess = np.empty((len(betas), len(chunk.squares) + 1))
    excess[:, 0], excess[:, 1:] = initial_state, chunk.squares - chunk.variance
    stride = 1
    while stride < excess.shape[1]:
        excess[:, stride:] += betas[:, None] ** stride * excess[:, :-stride]
        stride *= 2
    return excess


def _compute_log_likelihoods(
    chunk, grid: _Grid, initial_state: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's log likelihood at each grid point and its final `z` for each beta."""
    excess = _compute_excess_variance(chunk, grid.betas, initial_state)
    scores = []
    for alphas, z in zip(grid.alphas, excess):
        variances = chunk.variance + np.outer(alphas, z[:-1])
        scores.append(
            -0.5 * (np.log(variances) + chunk.squares / variances).sum(axis=1)
        )
    return np.array(scores), excess[:, -1]


def _refine_grid(
    grid: _Grid, scores: np.ndarray, final_state: np.ndarray, variance: float
) -> tuple[tuple, _Grid]:
    """Return the best fit on the grid and a finer grid bounded by that point's neighbours."""

    def refine_axis(axis: np.ndarray, best_index: int) -> np.ndarray:
        return np.unique(
            np.interp(best_index + np.linspace(-1, 1, 9), np.arange(len(axis)), axis)
        )

    beta_idx, share_idx = np.unravel_index(scores.argmax(), scores.shape)
    alpha = grid.alphas[beta_idx, share_idx]
    best_fit = (
        alpha,
        grid.betas[beta_idx],
        scores[beta_idx, share_idx],
        np.sqrt(variance + alpha * final_state[beta_idx]),
    )
    return best_fit, _Grid(
        refine_axis(grid.betas, beta_idx), refine_axis(grid.shares, share_idx)
    )


def garch_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return GARCH(1,1) parameters and next-bar volatility for each asset in `silver_bars`."""
    return fit_garch(read_dataset(spark, inputs, "silver_bars"))
