"""Inventory of the lake's dates and assets, and reconciliation of runs and silver with bronze."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.dates import (
    business_date,
    partition_path_column,
    date_partition_values,
    parse_date_column,
)
from ticklake.functions.times import parse_bar_time
from ticklake.operators.records import SNAPSHOT_KEY
from ticklake.operators.running import with_running_totals, running_sum
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.datasets import Inputs, read_dataset


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's `date_arg` and derive its partition values, date strings and path."""
    requested_date = F.col("requested_date")
    derived_columns = {
        "is_valid": requested_date.isNotNull(),
        **date_partition_values(requested_date),
        "date_dashed": requested_date.cast("string"),
        "date_compact": F.replace(requested_date.cast("string"), F.lit("-")),
        "folder": partition_path_column(requested_date),
    }
    parsed = requests.select(
        "run_id", parse_date_column("date_arg").alias("requested_date")
    )
    return parsed.withColumns(derived_columns).drop("requested_date")


def calendar(ticks: DataFrame, silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Label every date in the lake's range as 'loaded', 'pending' (bronze only) or 'missing'."""
    snapshot_counts = ticks.groupBy("business_date").agg(
        F.count_distinct("snapshot_at").alias("n_snapshots")
    )
    silver_counts = (
        silver.groupBy(*DAY_COLUMNS)
        .count()
        .select(
            business_date().alias("business_date"), F.col("count").alias("silver_rows")
        )
    )
    request_counts = requests.groupBy(
        parse_date_column("date_arg").alias("business_date")
    ).agg(F.count("*").alias("n_requests"))
    layer_counts = snapshot_counts.join(silver_counts, "business_date", "full")
    date_range = layer_counts.agg(
        F.sequence(F.min("business_date"), F.max("business_date")).alias("dates")
    )
    status = (
        F.when(F.col("silver_rows") > 0, "loaded")
        .when(F.col("n_snapshots") > 0, "pending")
        .otherwise("missing")
    )
    return (
        date_range.select(F.explode("dates").alias("business_date"))
        .join(layer_counts, "business_date", "left")
        .join(request_counts, "business_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def count_snapshots_per_run(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request with a valid date, count that date's snapshots up to and after the request.

    Requests and snapshots are unioned into one timeline per date to avoid a many-to-many join.
    """
    timeline_keys = ["business_date", "requested_at"]
    requested_date = parse_date_column("date_arg").alias("business_date")
    runs = requests.select("run_id", requested_date, "requested_at").dropna()
    snapshots = ticks.groupBy(*SNAPSHOT_KEY).count().toDF(*timeline_keys, "n_rows")
    timeline = (
        snapshots.unionByName(runs.select(*timeline_keys), allowMissingColumns=True)
        .groupBy(*timeline_keys)
        .agg(
            F.count("n_rows").alias("snapshots"),
            F.zeroifnull(F.sum("n_rows")).alias("rows"),
        )
    )
    count_columns = ("snapshots", "rows")
    seen = {f"{name}_seen": running_sum(name) for name in count_columns}
    totals = {f"all_{name}": running_sum(name).overall() for name in count_columns}
    cumulative = with_running_totals(
        timeline, seen | totals, ["business_date"], ["requested_at"]
    )
    missed = {
        f"{name}_missed": F.col(f"all_{name}") - F.col(f"{name}_seen")
        for name in count_columns
    }
    return (
        runs.join(cumulative, timeline_keys)
        .withColumns(missed)
        .select(*runs.columns, *seen, *missed)
    )


def list_assets(silver: DataFrame, dormant_after_days: int = 3) -> DataFrame:
    """List each asset's first and last business date, row count and longest gap in days.

    An asset is dormant if its last date is more than `dormant_after_days` before the table's.
    """
    daily_counts = (
        silver.filter(F.isnotnull("asset"))
        .groupBy("asset", *DAY_COLUMNS)
        .count()
        .select("asset", business_date().alias("business_date"), "count")
    )
    previous_date = F.lag("business_date").over(
        Window.partitionBy("asset").orderBy("business_date")
    )
    latest_date = (
        silver.select(*DAY_COLUMNS).distinct().agg(F.max(business_date())).scalar()
    )
    return (
        daily_counts.withColumn(
            "days_absent", F.datediff("business_date", previous_date) - 1
        )
        .groupBy("asset")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.sum("count").alias("n_rows"),
            F.zeroifnull(F.max("days_absent")).alias("longest_absence_days"),
        )
        .withColumn(
            "is_dormant", F.datediff(latest_date, "last_date") > dormant_after_days
        )
    )


def reconcile(ticks: DataFrame, silver: DataFrame) -> DataFrame:
    """Check that silver has exactly the bar timestamps expected from bronze, per date and asset.

    The layers are unioned and aggregated rather than joined, so duplicates cannot cause fan-out.
    """
    bar_time = parse_bar_time("timestamp")
    bronze_keys = ticks.select(
        "business_date",
        F.col("asset_ticker").alias("asset"),
        bar_time.alias("time"),
        F.when(bar_time.isNull(), F.col("timestamp")).alias("junk"),
        F.lit(True).alias("is_bronze"),
    )
    silver_keys = silver.select(
        business_date().alias("business_date"),
        "asset",
        F.col("timestamp").alias("time"),
        F.lit(False).alias("is_bronze"),
    )
    bar_counts = (
        bronze_keys.unionByName(silver_keys, allowMissingColumns=True)
        .groupBy("business_date", "asset", "time", "junk")
        .agg(
            F.count_if("is_bronze").alias("in_bronze"),
            F.count_if(~F.col("is_bronze")).alias("in_silver"),
        )
    )
    daily_counts = bar_counts.groupBy("business_date", "asset").agg(
        F.sum("in_bronze").alias("bronze_rows"),
        F.count_if(F.col("in_bronze") > 0).alias("expected_rows"),
        F.sum("in_silver").alias("silver_rows"),
        F.count_if(F.isnotnull("time") & (F.col("in_silver") == 0)).alias(
            "missing_in_silver"
        ),
        F.count_if(F.isnotnull("time") & (F.col("in_bronze") == 0)).alias(
            "extra_in_silver"
        ),
    )
    timestamps_match = F.col("missing_in_silver") + F.col("extra_in_silver") == 0
    status = (
        F.when(F.col("silver_rows") == 0, "bronze_only")
        .when(F.col("bronze_rows") == 0, "silver_only")
        .when(
            timestamps_match & (F.col("silver_rows") == F.col("expected_rows")), "match"
        )
        .otherwise("differs")
    )
    return daily_counts.withColumn("status", status)


def business_date_parts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the partition values and path for each run request's date, or nulls if invalid."""
    return check_requests(read_dataset(spark, inputs, "run_requests"))


def missing_business_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each calendar day's load status; a daily schedule never backfills skipped days."""
    tables = ("bronze_ticks", "silver_bars", "run_requests")
    return calendar(*(read_dataset(spark, inputs, name) for name in tables))


def run_input_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which `run_requests` were made before all snapshots for their date were taken."""
    return count_snapshots_per_run(
        read_dataset(spark, inputs, "bronze_ticks"),
        read_dataset(spark, inputs, "run_requests"),
    )


def asset_directory(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the date range, longest gap and dormancy of each asset in `silver_bars`."""
    return list_assets(read_dataset(spark, inputs, "silver_bars"))


def layer_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile `silver_bars` with `bronze_ticks` to find stale or missing loads."""
    return reconcile(
        read_dataset(spark, inputs, "bronze_ticks"),
        read_dataset(spark, inputs, "silver_bars"),
    )
