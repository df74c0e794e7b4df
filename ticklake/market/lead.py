"""Cross rates and betas relative to the market's lead (benchmark) asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numbers import has_multiple_values
from ticklake.functions.times import MINUTE
from ticklake.operators.asof import get_quotes_as_of
from ticklake.operators.bars import clean_bars, compute_daily_returns
from ticklake.sources.datasets import Inputs, read_dataset

LEAD_ASSET = "XQOR"


def compute_cross_rates(
    silver: DataFrame, lead: str, max_age_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Convert other assets' closes to units of the lead asset using an as-of join.

    The rate is null if the lead's latest close is missing or older than `max_age_seconds`.
    """
    is_lead = F.col("asset") == lead
    lead_bars = clean_bars(silver.filter(is_lead), "price")
    quotes = get_quotes_as_of(silver, lead_bars, max_age_seconds)
    bars = clean_bars(silver.filter(~is_lead), "price")
    return bars.join(quotes, "timestamp", "left").select(
        *bars.columns,
        F.col("quote.timestamp").alias("lead_at"),
        F.col("quote.price").alias("lead_price"),
        (F.col("price") / F.col("quote.price")).alias("cross_rate"),
    )


def betas(silver: DataFrame, lead: str, min_days: int = 10) -> DataFrame:
    """Fit an OLS regression of each other asset's daily returns on the lead's, joined by date."""
    is_lead = F.col("asset") == lead
    asset_ret = F.col("daily_return")
    lead_ret = F.col("lead_return")
    # One row per calendar day at most, so it is safe to broadcast.
    lead_returns = compute_daily_returns(silver.filter(is_lead)).select(
        "bar_date", asset_ret.alias("lead_return")
    )
    beta = F.when(
        has_multiple_values(lead_ret),
        F.try_divide(F.covar_pop(asset_ret, lead_ret), F.var_pop(lead_ret)),
    )
    correlation = F.try_divide(
        F.covar_pop(asset_ret, lead_ret),
        F.stddev_pop(asset_ret) * F.stddev_pop(lead_ret),
    )
    return (
        compute_daily_returns(silver.filter(~is_lead))
        .join(F.broadcast(lead_returns), "bar_date")
        .groupBy("asset")
        .agg(
            F.count("*").alias("n_days"),
            beta.alias("beta"),
            (F.avg(asset_ret) - beta * F.avg(lead_ret)).alias("alpha"),
            F.when(
                has_multiple_values(lead_ret) & has_multiple_values(asset_ret),
                correlation,
            ).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def lead_asset_cross_rates(
    spark: SparkSession, inputs: Inputs, lead: str = LEAD_ASSET
) -> DataFrame:
    """Price each bar in `silver_bars` in units of the lead asset as of the bar's timestamp."""
    return compute_cross_rates(read_dataset(spark, inputs, "silver_bars"), lead)


def lead_asset_beta(
    spark: SparkSession, inputs: Inputs, lead: str = LEAD_ASSET
) -> DataFrame:
    """Compute each asset's daily-return beta against the lead asset from `silver_bars`."""
    return betas(read_dataset(spark, inputs, "silver_bars"), lead)
