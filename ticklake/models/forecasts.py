"""One-bar-ahead forecasts, trained before a cut-off date and evaluated from that date onwards.

A bar's features use only its own timestamp and values from earlier bars. They are relative to the
asset's recent level, so a single model covers all assets, including unseen ones.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.dates import DateArgument, parse_date
from ticklake.functions.numbers import has_multiple_values
from ticklake.functions.times import DAY, HOUR, MINUTE, shift_time, utc_date
from ticklake.operators.bars import clean_bars
from ticklake.operators.lookback import with_lookback
from ticklake.operators.running import number_bars
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

log = logging.getLogger(__name__)

TRAIN_CUTOFF_DATE = "2026-02-01"
LOOKBACK_BARS = 30

# A small ridge penalty keeps the fit well-defined with constant features or few training rows.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and evaluation metrics. Metrics are None if the test set is empty."""

    predictions: DataFrame
    scores: dict[str, float | None]


def forecast_volume(silver: DataFrame, cut_off: DateArgument) -> Forecast:
    """Regress the change in log volume on recent levels and compare with a no-change baseline."""
    bars = number_bars(clean_bars(silver.filter(F.col("volume") > 0), "volume"))
    samples_df = with_lookback(bars, LOOKBACK_BARS, _build_volume_features).filter(
        F.isnotnull("baseline")
    )
    columns = ["asset", "timestamp", "log_volume", "baseline"]
    train_df, test_df = _split_train_test(samples_df, columns, cut_off)

    predicted_change = _fit_linear_term(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), train_df
    )
    predictions_df = test_df.select(
        *columns, (F.col("baseline") + predicted_change).alias("predicted")
    )
    rmse_exprs = [
        F.sqrt(F.avg((F.col(forecast_col) - F.col("log_volume")) ** 2)).alias(
            f"{forecast_col}_rmse"
        )
        for forecast_col in ("predicted", "baseline")
    ]
    scores = predictions_df.agg(*rmse_exprs).first().asDict()
    log.info("volume forecast on the later period: %s", scores)
    return Forecast(predictions_df, scores)


def forecast_direction(silver: DataFrame, cut_off: DateArgument) -> Forecast:
    """Predict the probability of an up move, for price changes between bars at most a minute apart."""
    bars = number_bars(clean_bars(silver, "price"))
    samples_df = with_lookback(bars, LOOKBACK_BARS, _build_direction_features).filter(
        F.isnotnull("went_up")
    )
    columns = ["asset", "timestamp", "went_up"]
    train_df, test_df = _split_train_test(samples_df, columns, cut_off)

    log_odds = _fit_linear_term(LogisticRegression(regParam=_RIDGE_PENALTY), train_df)
    predictions_df = test_df.withColumn("prob_up", 1 / (1 + F.exp(-log_odds)))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob_up")
    scores = {
        "area_under_roc": (
            None if predictions_df.isEmpty() else evaluator.evaluate(predictions_df)
        )
    }
    log.info("direction forecast on the later period: %s", scores)
    return Forecast(predictions_df.select(*columns, "prob_up"), scores)


def _build_volume_features(bars: DataFrame, series: WindowSpec) -> DataFrame:
    """Build features from log volume moving averages and time of day, relative to the previous bar."""
    prev_log_volume = F.lag("log_volume").over(series)
    prev_timestamp = F.lag("timestamp").over(series)
    mean_diffs = [
        F.avg("log_volume").over(series.rowsBetween(-n_bars, -1)) - prev_log_volume
        for n_bars in (2, 6, LOOKBACK_BARS)
    ]
    is_after_gap = (F.col("timestamp") > shift_time(prev_timestamp, HOUR)).cast(
        "double"
    )
    phase = _phase_of_day(F.col("timestamp"))
    prev_phase = _phase_of_day(prev_timestamp)
    daily_seasonality = [
        F.sin(phase) - F.sin(prev_phase),
        F.cos(phase) - F.cos(prev_phase),
    ]
    features = F.array(
        *mean_diffs, *(diff * is_after_gap for diff in mean_diffs), *daily_seasonality
    )
    return bars.withColumn("log_volume", F.ln("volume")).withColumns(
        {
            "baseline": prev_log_volume,
            "label": F.col("log_volume") - prev_log_volume,
            "features": features,
        }
    )


def _build_direction_features(bars: DataFrame, series: WindowSpec) -> DataFrame:
    """Build features from the two previous log returns and the previous close's rolling z-score."""
    lag1, lag2, lag3 = (F.lag("log_price", n).over(series) for n in (1, 2, 3))
    lookback_window = series.rowsBetween(-LOOKBACK_BARS, -1)
    stddev = F.stddev_pop("log_price").over(lookback_window)
    signals = [
        F.signum(lag1 - lag2),
        F.signum(lag2 - lag3),
        F.tanh(F.try_divide(lag1 - lag2, stddev)),
        F.tanh(F.try_divide(lag1 - F.avg("log_price").over(lookback_window), stddev)),
    ]
    features = F.array(*map(F.zeroifnull, signals))
    is_within_minute = F.col("timestamp") <= shift_time(
        F.lag("timestamp").over(series), MINUTE
    )
    price_change = F.col("price") - F.lag("price").over(series)
    went_up = F.when(is_within_minute & (price_change != 0), price_change > 0)
    return bars.withColumn("log_price", F.ln("price")).withColumns(
        {"went_up": went_up, "label": went_up.cast("double"), "features": features}
    )


def _phase_of_day(timestamp: Column) -> Column:
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) * (math.tau / DAY)


def _split_train_test(
    samples_df: DataFrame, columns: list[str], cut_off: DateArgument
) -> tuple[DataFrame, DataFrame]:
    """Split samples into a training set (before the cut-off) and a test set (on or after it).

    The samples are materialised because fitting reads them repeatedly.
    """
    is_train = utc_date("timestamp") < parse_date(cut_off)
    materialised_df = materialise(samples_df.select(*columns, "label", "features"))
    return materialised_df.filter(is_train), materialised_df.filter(~is_train)


def _fit_linear_term(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit a model and return its linear predictor as a native Spark column expression.

    Return zero without fitting if there are fewer than two distinct labels.
    """
    if not train_df.agg(has_multiple_values("label")).first()[0]:
        return F.lit(0.0)
    features = F.col("features")
    model = estimator.fit(
        train_df.select("label", array_to_vector(features).alias("features"))
    )
    terms = (features[i] * float(weight) for i, weight in enumerate(model.coefficients))
    return sum(terms, F.lit(model.intercept))


def next_bar_volume_forecast(
    spark: SparkSession, inputs: Inputs, cut_off: str = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return actual, predicted and baseline log volume for each test-period bar in `silver_bars`."""
    return forecast_volume(
        read_dataset(spark, inputs, "silver_bars"), cut_off
    ).predictions


def next_bar_direction(
    spark: SparkSession, inputs: Inputs, cut_off: str = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return each test-period price move in `silver_bars` with its predicted up probability."""
    return forecast_direction(
        read_dataset(spark, inputs, "silver_bars"), cut_off
    ).predictions
