"""Replay a stored table through a streaming job in its original arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName, as_column
from ticklake.functions.dates import business_date
from ticklake.sources.storage import create_workspace
from ticklake.streaming.follower import IncrementalSilverAggregator
from ticklake.streaming.job import StreamJob

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, arrival_col: ColumnOrName, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into `num_deliveries` equal time ranges by `arrival_col` (must be non-null)."""
    arrival_time = as_column(arrival_col).cast("timestamp")
    min_seconds, max_seconds = df.agg(
        F.unix_seconds(F.min(arrival_time)), F.unix_seconds(F.max(arrival_time))
    ).first()
    if min_seconds is None:
        return []
    # Literal bounds allow predicate pushdown, so the scan skips most of a time-ordered table.
    boundary_seconds = (
        min_seconds + (max_seconds + 1 - min_seconds) * i // num_deliveries
        for i in range(num_deliveries + 1)
    )
    boundaries = (F.timestamp_seconds(F.lit(seconds)) for seconds in boundary_seconds)
    return [
        df.filter((arrival_time >= start) & (arrival_time < end))
        for start, end in pairwise(boundaries)
    ]


def replay(job: StreamJob, df: DataFrame, arrival_col: ColumnOrName) -> DataFrame:
    """Stream a stored table through a job, and return the job's result.

    To simulate scheduled runs, the job stops after each delivery and resumes from its checkpoint.
    """
    workspace = create_workspace(df.sparkSession)
    input_dir = workspace / "inbox"
    input_dir.make_folder()
    schema = df.select(*job.input_columns).schema
    stream_df = df.sparkSession.readStream.schema(schema).parquet(input_dir.uri)
    for delivery_df in split_into_deliveries(df, arrival_col):
        delivery_df.select(*job.input_columns).write.parquet(
            input_dir.uri, mode="append"
        )
        job.drain(stream_df, workspace / "checkpoint")
    return job.result()


def replay_silver(job: IncrementalSilverAggregator, df: DataFrame) -> DataFrame:
    """Replay `df` through the job's silver table in date order, and return the job's result."""
    checkpoint = create_workspace(df.sparkSession)
    stream_df = job.silver.stream()
    for delivery_df in split_into_deliveries(df, business_date()):
        job.silver.append(delivery_df)
        job.drain(stream_df, checkpoint)
    return job.result()
