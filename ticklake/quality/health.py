"""Daily delivery health checks, used to hold back a business date's gold data pending review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators.records import BAR_KEY
from ticklake.quality.validation import rejection_reason
from ticklake.sources.datasets import Inputs, read_dataset


def check_daily_health(
    ticks: DataFrame,
    history_days: int = 7,
    tolerance: float = 0.3,
    max_reject_rate: float = 0.05,
) -> DataFrame:
    """Compare each date's distinct bar count with the rolling median of prior delivered dates.

    A date is 'dirty' if the share of records failing validation exceeds `max_reject_rate`.
    Otherwise it is 'thin' or 'swollen' if its bar count is more than `tolerance` below or above
    the median, and 'ok' if not.
    """
    bar_counts = ticks.groupBy("business_date", *BAR_KEY).agg(
        F.count("*").alias("n_rows"), F.count(rejection_reason()).alias("n_rejected")
    )
    daily_stats = bar_counts.groupBy("business_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_bars"),
        (1 - F.count("*") / F.sum("n_rows")).alias("duplicate_share"),
        (F.sum("n_rejected") / F.sum("n_rows")).alias("rejected_share"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    history_window = Window.orderBy("business_date").rowsBetween(-history_days, -1)
    relative_deviation = F.col("n_bars") / F.col("usual_bars") - 1
    status = (
        F.when(F.col("rejected_share") > max_reject_rate, "dirty")
        .when(relative_deviation < -tolerance, "thin")
        .when(relative_deviation > tolerance, "swollen")
        .otherwise("ok")
    )
    median_bars = F.percentile("n_bars", 0.5).over(history_window)
    return daily_stats.withColumn("usual_bars", median_bars).withColumn(
        "verdict", status
    )


def delivery_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag business dates in `bronze_ticks` with abnormal bar counts or high rejection rates."""
    return check_daily_health(read_dataset(spark, inputs, "bronze_ticks"))
