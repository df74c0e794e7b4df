"""Exact search for highly correlated return series.

Each pair is correlated over its overlapping dates, so candidate pairs can be pruned only by date
coverage, not by a single series' values. A series is therefore compared only with those that had
enough days remaining when it started. Series are hashed into tiles of bounded size, each tile is
packed once into a dense block, and a task compares two blocks with a few matrix multiplications.
Pairs that do not qualify are never materialised as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.partitioning import spread
from ticklake.sources.storage import materialise

# Period length in days. Series that start in the same period are tiled together.
_PERIOD_DAYS = 30
_TILE_PAIR_KEY = ("period", "left", "right")
_TILE_SCHEMA = "period bigint, tile bigint, n_met bigint"
_BLOCK_SCHEMA = "assets array<string>, calendar array<int>, returns binary"

# Number of series compared with a tile per batch. Limits a task's working matrices to a few MB.
_SERIES_BATCH_SIZE = 256

# A variance below this fraction of its sum of squares indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def build_return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Materialise one row per asset with at least `min_days` daily returns.

    Each row has `days` (epoch days) and `returns` arrays, both bounded by the calendar length.
    """
    entry = F.struct(
        F.unix_date("bar_date").alias("days"), F.col("daily_return").alias("returns")
    )
    return materialise(
        returns.groupBy("asset")
        .agg(F.collect_list(entry).alias("entries"))
        .where(F.array_size("entries") >= min_days)
        .select("asset", "entries.days", "entries.returns")
    )


def drop_constant_series(series: DataFrame) -> DataFrame:
    """Filter out series whose returns are all equal."""
    return series.where(F.array_min("returns") < F.array_max("returns"))


def to_return_matrix(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day; missing returns are NaN."""
    matrix = np.full((len(series), len(calendar)), np.nan)
    for row, days, returns in zip(matrix, series["days"], series["returns"]):
        row[np.searchsorted(calendar, days)] = returns
    return matrix


class _CorrelatedPairs(NamedTuple):
    """Qualifying pairs, as indices into one task's series."""

    first: np.ndarray
    second: np.ndarray
    n_days: np.ndarray
    correlation: np.ndarray


@dataclass(frozen=True)
class CorrelationSearch:
    """Finds pairs of series that meet a minimum overlap and Pearson correlation.

    Expects the output of `build_return_series`.
    """

    min_days: int
    min_correlation: float
    tile_series: int = 2_048

    def pairs(self, series: DataFrame) -> DataFrame:
        """Return each correlated pair once, with `asset_a` < `asset_b`."""
        schema = "asset_a string, asset_b string, n_days bigint, correlation double"
        return self._compare_tiles(series, _to_pairs, schema)

    def local_groups(self, series: DataFrame) -> DataFrame:
        """Return each correlated asset's degree (`n_links`) and component `root` per tile pair.

        These rows give the same connected components as `pairs`, but are far fewer: if a third of
        the market is correlated, a task emits thousands of rows instead of millions of pairs.
        """
        return self._compare_tiles(
            series, _label_components, "asset string, root string, n_links bigint"
        )

    def _compare_tiles(
        self,
        series: DataFrame,
        build_output: Callable[[np.ndarray, _CorrelatedPairs], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        def compare_tile_pair(group_key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
            common_days = reduce(np.intersect1d, blocks["calendar"])
            unpacked = [
                _unpack_block(block, common_days, self.min_days)
                for block in blocks.itertuples()
            ]
            assets, returns = map(np.concatenate, zip(*unpacked))
            order = np.argsort(assets)
            tiles = np.repeat(
                blocks["tile"].to_numpy(),
                [len(tile_assets) for tile_assets, _ in unpacked],
            )[order]
            left, right = (np.flatnonzero(tiles == tile) for tile in group_key[1:])
            return build_output(assets[order], self._links(returns[order], left, right))

        tile_pairs = (
            spread(self._tiled(drop_constant_series(series)), "period", "tile")
            .groupBy("period", "tile", "n_met")
            .applyInPandas(_pack_block, f"{_TILE_SCHEMA}, {_BLOCK_SCHEMA}")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
            .withColumns(
                {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}
            )
        )
        return (
            spread(tile_pairs, *_TILE_PAIR_KEY)
            .groupBy(*_TILE_PAIR_KEY)
            .applyInPandas(compare_tile_pair, schema)
        )

    def _tiled(self, series: DataFrame) -> DataFrame:
        """Assign each series a `tile` per period, to be compared with the first `n_met` tiles.

        A pair is compared in the `period` in which the later series starts. A period's new series
        are therefore compared with all of its series, and its older series only with the new ones.
        """
        days = F.sort_array("days")
        first_period, last_period = (
            F.floor(F.element_at(days, n) / _PERIOD_DAYS) for n in (1, -self.min_days)
        )
        is_new = F.col("period") == F.col("began")
        series_periods = (
            series.where(F.array_size("days") >= self.min_days)
            .withColumn("began", first_period)
            .withColumn("period", F.explode(F.sequence("began", last_period)))
        )
        # Fewer rows than calendar days, so it is safe to broadcast.
        tile_counts = F.broadcast(
            series_periods.groupBy("period").agg(
                F.ceil(F.count_if(is_new) / self.tile_series).alias("new_tiles"),
                F.ceil(F.count_if(~is_new) / self.tile_series).alias("old_tiles"),
            )
        )
        asset_hash = F.xxhash64("asset")
        n_new = F.col("new_tiles")
        n_old = F.col("old_tiles")
        tile = F.when(is_new, F.pmod(asset_hash, n_new)).otherwise(
            n_new + F.pmod(asset_hash, n_old)
        )
        n_comparisons = F.when(is_new, n_new + n_old).otherwise(n_new)
        return series_periods.join(tile_counts.where(n_new > 0), "period").select(
            *series.columns, "period", tile.alias("tile"), n_comparisons.alias("n_met")
        )

    def _links(
        self, returns: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> _CorrelatedPairs:
        is_same_tile = np.array_equal(left, right)
        batch_results = []
        for batch in np.array_split(left, len(left) // _SERIES_BATCH_SIZE + 1):
            n_days, correlation = _correlate(
                returns[batch], returns[right], self.min_days
            )
            is_correlated = correlation >= self.min_correlation
            if is_same_tile:
                is_correlated &= batch[:, None] < right
            rows, columns = np.nonzero(is_correlated)
            pair_indices = np.sort([batch[rows], right[columns]], axis=0)
            batch_results.append(
                (
                    *pair_indices,
                    n_days[is_correlated].astype(int),
                    correlation[is_correlated],
                )
            )
        return _CorrelatedPairs(*map(np.concatenate, zip(*batch_results)))


def _pack_block(tile: tuple, series: pd.DataFrame) -> pd.DataFrame:
    calendar = np.unique(np.concatenate(series["days"].to_numpy()))
    block = (
        series["asset"].to_numpy(),
        calendar,
        to_return_matrix(series, calendar).tobytes(),
    )
    return pd.DataFrame([(*tile, *block)])


def _unpack_block(
    block: tuple, days: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's assets and returns on `days`, dropping series with too few observations."""
    returns = np.frombuffer(block.returns).reshape(len(block.assets), -1)
    returns = returns[:, np.isin(block.calendar, days)]
    has_min_days = np.count_nonzero(~np.isnan(returns), axis=1) >= min_days
    return block.assets[has_min_days], returns[has_min_days]


def _correlate(
    x: np.ndarray, y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and correlation of each row of `x` with each row of `y`.

    The correlation is NaN if the overlap is below `min_days` or either series is constant over it.
    """
    mask_x = (~np.isnan(x)).astype(float)
    mask_y = (~np.isnan(y)).astype(float).T
    filled_x = np.nan_to_num(x)
    filled_y = np.nan_to_num(y).T
    n_days = mask_x @ mask_y
    sum_x = filled_x @ mask_y
    sum_y = mask_x @ filled_y
    sum_sq_x = filled_x**2 @ mask_y
    sum_sq_y = mask_x @ filled_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        n = np.where(n_days >= min_days, n_days, np.nan)
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (filled_x @ filled_y - sum_x * sum_y / n) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _correlate_centred(
            x[row], y[is_unstable[row]]
        )
    return n_days, np.minimum(correlation, 1)


def _correlate_centred(x_row: np.ndarray, y_rows: np.ndarray) -> np.ndarray:
    """Compute correlations after mean-centring each pair, which is slower but numerically stable."""
    paired = np.stack(np.broadcast_arrays(x_row, y_rows))
    paired[:, np.isnan(paired).any(axis=0)] = np.nan
    is_constant = (np.nanmin(paired, axis=2) == np.nanmax(paired, axis=2)).any(axis=0)
    centred = np.nan_to_num(paired - np.nanmean(paired, axis=2, keepdims=True))
    norm_products = np.where(
        is_constant, np.nan, np.linalg.norm(centred, axis=2).prod(axis=0)
    )
    return centred.prod(axis=0).sum(axis=1) / norm_products


def _to_pairs(assets: np.ndarray, links: _CorrelatedPairs) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "asset_a": assets[links.first],
            "asset_b": assets[links.second],
            "n_days": links.n_days,
            "correlation": links.correlation,
        }
    )


def _label_components(assets: np.ndarray, links: _CorrelatedPairs) -> pd.DataFrame:
    """Label connected components by breadth-first search from each component's first asset."""
    adjacency = np.zeros((len(assets), len(assets)), bool)
    adjacency[links.first, links.second] = adjacency[links.second, links.first] = True
    degrees = adjacency.sum(axis=1)
    linked_nodes = np.flatnonzero(degrees)
    roots = np.full(len(assets), -1)
    for root in linked_nodes:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pd.DataFrame(
        {
            "asset": assets[linked_nodes],
            "root": assets[roots[linked_nodes]],
            "n_links": degrees[linked_nodes],
        }
    )
