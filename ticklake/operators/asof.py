"""As-of join of multiple time series against a single quote series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.times import shift_time
from ticklake.operators.running import with_running_totals, running_max
from ticklake.sources.storage import materialise


def get_quotes_as_of(
    timestamps_df: DataFrame, quotes_df: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return the latest quote at or before each distinct `timestamp`, as a `quote` struct.

    Timestamps whose latest quote is older than `max_age_seconds` are dropped. Timestamps and
    quotes are unioned into one timeline instead of range-joined, so the cost is linear however
    dense either input is. Callers can then equi-join on `timestamp` with at most one match.
    """
    quote = F.struct("timestamp", *quotes_df.drop("timestamp").columns)
    timeline_df = (
        quotes_df.select("timestamp", quote.alias("own_quote"))
        .unionByName(
            timestamps_df.select("timestamp").distinct(), allowMissingColumns=True
        )
        .groupBy("timestamp")
        .agg(F.max("own_quote").alias("own_quote"))
    )
    forward_filled_df = with_running_totals(
        timeline_df, {"quote": running_max("own_quote")}, keys=()
    )
    is_recent = F.col("timestamp") <= shift_time("quote.timestamp", max_age_seconds)
    return materialise(forward_filled_df.filter(is_recent).select("timestamp", "quote"))
