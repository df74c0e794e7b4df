"""Process a backlog of run requests for the daily jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import parse_date_column
from ticklake.operators.records import with_day_partitions
from ticklake.plans.landing import lake_of_ticks
from ticklake.plans.recovery import rebuild_stale_layers, count_layer_rows
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import collect_partition_dates
from ticklake.sources.lake import Lake


def process_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Rebuild stale layers for every requested date and return each request's `outcome`.

    Each date is built at most once, even if requested repeatedly, and no request blocks another.
    The outcome is 'rejected' for a malformed date, 'no_input' if bronze has no records for the
    date, and otherwise 'done', with the resulting silver and gold row counts.
    """
    parsed_requests = requests.select(
        "run_id", parse_date_column("date_arg").alias("business_date")
    )
    available_dates = lake.bronze.days(
        collect_partition_dates(with_day_partitions(parsed_requests.dropna()))
    )
    rebuild_stale_layers(lake, available_dates)

    outcome = (
        F.when(F.isnull("business_date"), "rejected")
        .when(F.isnull("silver_rows"), "no_input")
        .otherwise("done")
    )
    return parsed_requests.join(
        count_layer_rows(lake, available_dates), "business_date", "left"
    ).select(
        "run_id", "business_date", outcome.alias("outcome"), "silver_rows", "gold_rows"
    )


def requested_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process `run_requests` against a lake whose bronze layer contains `bronze_ticks`."""
    lake = lake_of_ticks(spark, inputs)
    return process_requests(lake, read_dataset(spark, inputs, "run_requests"))
