"""Measure a job's effect on a lake by counting the stored rows before and after it runs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.operators.records import with_silver_names
from ticklake.schemas import DAY_COLUMNS
from ticklake.sources.lake import LAYERS, Lake
from ticklake.sources.storage import materialise


def run_with_row_counts(
    lake: Lake, job: Callable[[], object], asset_key: Column
) -> DataFrame:
    """Run a job and return row counts per `layer`, business date and `asset_key`.

    `asset_key` may group several spellings of a ticker together. The counts are `rows_before` and
    `rows_after`, plus `ticks_before` and `ticks_after` for gold.
    """
    before_df = materialise(_count_rows(lake, "before"))
    job()
    counts_df = before_df.unionByName(
        _count_rows(lake, "after"), allowMissingColumns=True
    )
    count_columns = [
        f"{metric}_{phase}"
        for metric in ("rows", "ticks")
        for phase in ("before", "after")
    ]
    return counts_df.groupBy(
        "layer", business_date().alias("business_date"), asset_key.alias("asset")
    ).agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))


def _count_rows(lake: Lake, phase: str) -> DataFrame:
    def count_layer_rows(layer: str) -> DataFrame:
        n_ticks = F.col("total_ticks_processed") if layer == "gold" else F.lit(0)
        return (
            with_silver_names(getattr(lake, layer).read())
            .groupBy("asset", *DAY_COLUMNS)
            .agg(
                F.count("*").alias(f"rows_{phase}"),
                F.sum(n_ticks).alias(f"ticks_{phase}"),
            )
            .withColumn("layer", F.lit(layer))
        )

    return reduce(DataFrame.union, map(count_layer_rows, LAYERS))
