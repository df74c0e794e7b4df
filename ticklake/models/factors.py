"""Principal component analysis (PCA) of daily returns across all assets.

The asset-by-date matrix grows with the number of assets and is never collected to the driver.
Instead, tasks aggregate its date-by-date Gram matrix, whose size depends only on the number of
dates. The eigenvectors of the Gram matrix are the factors' daily time series.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.bars import compute_daily_returns
from ticklake.operators.correlation import (
    to_return_matrix,
    build_return_series,
    drop_constant_series,
)
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import create_empty_df

LOADINGS_SCHEMA = "asset string, factor int, loading double, explained_share double"

# Factors below this share of explained variance are rounding noise from a rank-deficient matrix.
_MIN_EXPLAINED_SHARE = 1e-12


def compute_factor_loadings(
    silver: DataFrame, n_factors: int = 3, min_days: int = 20
) -> DataFrame:
    """Compute asset loadings as the leading singular vectors of the standardised daily returns.

    Missing returns are imputed with the asset's mean. Each factor's sign is chosen so that its
    largest-magnitude daily value is positive.
    """
    series_df = drop_constant_series(
        build_return_series(compute_daily_returns(silver), min_days)
    )
    calendar = np.sort(
        [day for (day,) in series_df.select(F.explode("days")).distinct().collect()]
    )
    if not len(calendar):
        return create_empty_df(silver.sparkSession, LOADINGS_SCHEMA)

    gram = _compute_gram_matrix(series_df, calendar)
    eigvals, eigvecs = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigvals > _MIN_EXPLAINED_SHARE * gram.trace())[::-1][
        :n_factors
    ]
    eigvals = eigvals[top_indices]
    eigvecs = eigvecs[:, top_indices]
    weights = (
        eigvecs
        * np.where(eigvecs.max(axis=0) >= -eigvecs.min(axis=0), 1, -1)
        / np.sqrt(eigvals)
    )
    explained_shares = eigvals / gram.trace()

    def project_returns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = _standardise_returns(batch, calendar) @ weights
            for index, share in enumerate(explained_shares):
                yield batch[["asset"]].assign(
                    factor=index + 1, loading=loadings[:, index], explained_share=share
                )

    return series_df.mapInPandas(project_returns, LOADINGS_SCHEMA)


def _standardise_returns(series_pdf: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    returns = to_return_matrix(series_pdf, calendar)
    centred = returns - np.nanmean(returns, axis=1, keepdims=True)
    return np.nan_to_num(centred / np.nanstd(returns, axis=1, keepdims=True))


def _compute_gram_matrix(series_df: DataFrame, calendar: np.ndarray) -> np.ndarray:
    n_days = len(calendar)

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_gram = np.zeros((n_days, n_days))
        for batch in batches:
            z_scores = _standardise_returns(batch, calendar)
            partial_gram += z_scores.T @ z_scores
        # The matrix is symmetric, so emit only the lower triangle.
        lower_triangle = [values[: row + 1] for row, values in enumerate(partial_gram)]
        yield pd.DataFrame({"row": range(n_days), "cells": lower_triangle})

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("cells"))))
    gram_df = (
        series_df.mapInPandas(compute_partial_gram, "row int, cells array<double>")
        .groupBy("row")
        .agg(vector_sum)
    )
    gram = np.zeros((n_days, n_days))
    for values in gram_df.toArrow().column(1):
        gram[len(values) - 1, : len(values)] = values.values.to_numpy()
    return gram + np.tril(gram, -1).T


def market_factors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each asset's loadings on the top three factors of daily returns in `silver_bars`."""
    return compute_factor_loadings(read_dataset(spark, inputs, "silver_bars"))
