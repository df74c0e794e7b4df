"""Streaming jobs for the lake's layers: snapshot ingestion, and silver and gold updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date
from ticklake.functions.text import is_blank, parse_json_records
from ticklake.operators.dedup import anti_join_null_safe
from ticklake.operators.metrics import (
    TOTALS_SCHEMA,
    build_merge_aggs,
    build_metric_columns,
    build_total_aggs,
)
from ticklake.operators.records import (
    to_silver_schema,
    deduplicate_records,
    drop_superseded_records,
)
from ticklake.plans.compaction import TARGET_FILE_BYTES, compact_silver
from ticklake.plans.landing import land_records
from ticklake.plans.refresh import rebuild, run_date_range
from ticklake.schemas import (
    BRONZE_SCHEMA,
    BRONZE_COLUMNS,
    DAY_COLUMNS,
    DAY_PARTITION_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
)
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.day_folders import day_of_path, collect_partition_dates
from ticklake.sources.lake import SILVER_SORT_COLUMNS, Lake, DeduplicationStrategy
from ticklake.sources.storage import Location, materialise, scratch, create_workspace
from ticklake.sources.tables import DayTable, ParquetTable, unshuffled
from ticklake.streaming.follower import IncrementalSilverAggregator
from ticklake.streaming.job import StreamJob, build_time_range_filter
from ticklake.streaming.replay import split_into_deliveries, replay_silver

_RECORDS_SCHEMA = (
    f"{BRONZE_SCHEMA}, file_path string, {DAY_PARTITION_SCHEMA}, batch string"
)
_BAD_LINES_SCHEMA = "file_path string, line string, batch string"
_LEDGER_SCHEMA = "file_path string, business_date date, n_records bigint, n_bad_lines bigint, batch string"

# Bars take up to twice as much space in a shuffle as in a Parquet file.
_SHUFFLED_BYTES_PER_FILE = 2 * TARGET_FILE_BYTES


class SnapshotLoader(StreamJob):
    """Loads `Bronze.stream_lines` into record and bad-line tables, with a per-file ledger.

    Writes are idempotent: each batch has its own partitions, which a retry overwrites.
    """

    input_columns = ("file_path", "line", *DAY_COLUMNS)

    def __init__(self, root: Location) -> None:
        self.records = ParquetTable(
            root / "records", _RECORDS_SCHEMA, [*DAY_COLUMNS, "batch"]
        )
        self.bad_lines = ParquetTable(root / "bad_lines", _BAD_LINES_SCHEMA, ["batch"])
        self.ledger = ParquetTable(root / "ledger", _LEDGER_SCHEMA, ["batch"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bad_line = F.when(F.isnull("records"), F.col("line"))
        return (
            stream_df.filter(~is_blank("line"))
            .withColumn(
                "records", parse_json_records("line", f"struct<{BRONZE_SCHEMA}>")
            )
            .select("file_path", *DAY_COLUMNS, "records", bad_line.alias("line"))
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        batch_df = batch_df.withColumn("batch", F.lit(batch_label))
        self.records.overwrite(batch_df.select("*", F.inline("records")))
        self.bad_lines.overwrite(batch_df.filter(F.isnotnull("line")))
        file_counts_df = batch_df.groupBy(
            "file_path", business_date().alias("business_date"), "batch"
        ).agg(
            F.zeroifnull(F.sum(F.array_size("records"))).alias("n_records"),
            F.count("line").alias("n_bad_lines"),
        )
        self.ledger.overwrite(
            file_counts_df.filter(F.col("n_records") + F.col("n_bad_lines") > 0)
        )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("batch")


class SilverAppender(StreamJob):
    """Appends records from `Bronze.stream` that are not already in the silver table.

    Batches are deduplicated against silver itself, so retries are idempotent. To distinguish
    unparseable timestamps, their raw text is stored in a column hidden from regular readers. The
    daily job does not write that column, so the two jobs must not write to the same date.
    """

    input_columns = (*BRONZE_COLUMNS, *DAY_COLUMNS)

    def __init__(self, lake: Lake) -> None:
        self.silver = DayTable(
            lake.silver.root,
            f"{SILVER_SCHEMA}, unreadable_time string",
            SILVER_SORT_COLUMNS,
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        records_df = deduplicate_records(batch_df, reproducible=False)
        bars_df = to_silver_schema(
            records_df.withColumn("time_text", F.col("timestamp"))
        )
        invalid_time = F.when(F.isnull("timestamp"), F.col("time_text"))
        return bars_df.select(*SILVER_COLUMNS, invalid_time.alias("unreadable_time"))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        join_keys = ["asset", "timestamp", "unreadable_time", *DAY_COLUMNS]
        self.silver.recover()
        existing_df = self.silver.read(collect_partition_dates(batch_df)).filter(
            build_time_range_filter(batch_df)
        )
        self.silver.append(anti_join_null_safe(batch_df, existing_df, join_keys))

    def result(self) -> DataFrame:
        return self.silver.read().select(*SILVER_COLUMNS)


class SilverUpserter(StreamJob):
    """Upserts `Bronze.stream_deliveries` into silver, for lakes using `LATEST` deduplication.

    New bars are appended and exact duplicates are ignored. A date is rebuilt only if an incoming
    bar conflicts with a stored one. The rebuild reads bronze, which has the latest snapshot, so
    the job needs no state of its own and can write to the same dates as the daily job.
    """

    input_columns = (*BRONZE_COLUMNS, "business_date", "snapshot_at")
    rereads_batch = False

    def __init__(self, lake: Lake) -> None:
        self.bronze = lake.bronze
        self.silver = DayTable(
            lake.silver.root, f"{SILVER_SCHEMA}, time_json string", SILVER_SORT_COLUMNS
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        # JSON encoding distinguishes a null timestamp from the null in files without this column.
        records_df = drop_superseded_records(batch_df).withColumn(
            "time_json", F.to_json(F.array("timestamp"))
        )
        invalid_time = F.when(F.isnull("timestamp"), F.col("time_json"))
        return to_silver_schema(records_df).select(
            *SILVER_COLUMNS, invalid_time.alias("time_json")
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Avoid small files, which the next compaction would rewrite. This setting only affects
        # the batch's own session.
        conf = batch_df.sparkSession.conf
        conf.set(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SHUFFLED_BYTES_PER_FILE
        )
        with self.silver.adding_new_days(batch_df) as late_table:
            if days := late_table.days():
                self._merge(late_table.read(days), days)

    def _merge(self, bars_df: DataFrame, days: list[date]) -> None:
        existing_df = self.silver.read(days).filter(build_time_range_filter(bars_df))
        with scratch(bars_df.sparkSession) as temp_dir:
            changes_df = materialise(
                anti_join_null_safe(bars_df, existing_df, bars_df.columns), temp_dir
            )
            join_keys = ("asset", "timestamp", *DAY_COLUMNS)
            join_conditions = [
                changes_df[name].eqNullSafe(existing_df[name]) for name in join_keys
            ]
            join_conditions.append(
                existing_df["time_json"].isNull()
                | (changes_df["time_json"] == existing_df["time_json"])
            )
            conflict_dates = collect_partition_dates(
                changes_df.join(existing_df, join_conditions, "left_semi")
            )
            if conflict_dates != days:
                self.silver.append(
                    changes_df.filter(~business_date().isin(conflict_dates))
                )
        if conflict_dates:
            self.silver.rewrite(
                lambda: self.condense(self.bronze.read_deliveries(conflict_dates))
            )

    def result(self) -> DataFrame:
        return self.silver.read().select(*SILVER_COLUMNS)


class GoldUpdater(IncrementalSilverAggregator):
    """Incrementally updates the gold table from the silver stream.

    Unrounded totals are stored alongside gold, so results do not depend on batch size or order.
    """

    input_columns = ("asset", "timestamp", "price", "volume", "file_path", *DAY_COLUMNS)

    def __init__(self, lake: Lake) -> None:
        sums = DayTable(
            lake.gold.root / "_totals",
            f"asset string, {TOTALS_SCHEMA}, {DAY_PARTITION_SCHEMA}",
        )
        super().__init__(lake.silver, sums)
        self.gold = lake.gold

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("asset", "file_path", *DAY_COLUMNS).agg(
            *build_total_aggs()
        )

    def add(
        self,
        batch_df: DataFrame,
        partitions: set[str],
        reset_dates: list[date],
        batch_label: str,
    ) -> None:
        days = set(map(day_of_path, partitions))
        incremental_dates = days.difference(reset_dates)

        def merge_totals() -> DataFrame:
            combined_df = self.sums.read(incremental_dates).unionByName(
                batch_df.drop("file_path")
            )
            return combined_df.groupBy("asset", *DAY_COLUMNS).agg(*build_merge_aggs())

        if incremental_dates:
            self.sums.rewrite(merge_totals, batch_label)
        else:
            # A retry can recompute these totals from the batch alone, so no staging is needed.
            self.sums.overwrite(merge_totals())
        # Skip the shuffle: the totals files are already partitioned by date and sized.
        metrics_df = self.sums.read(days).select(
            "asset", *build_metric_columns(), *DAY_COLUMNS
        )
        self.gold.overwrite(metrics_df, unshuffled)

    def result(self) -> DataFrame:
        return self.gold.read()


def stream_snapshot_ingest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest `snapshot_files` in arrival order, each exactly once, and return the ledger."""
    workspace = create_workspace(spark)
    bronze = Lake.temporary(spark).bronze
    loader = SnapshotLoader(workspace)
    lines_df = bronze.stream_lines()
    for files_df in split_into_deliveries(
        read_dataset(spark, inputs, "snapshot_files"), "landed_at"
    ):
        bronze.store_files(files_df)
        loader.drain(lines_df, workspace / "checkpoint")
    return loader.result()


def stream_bronze_to_silver(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `bronze_ticks` into silver in snapshot order, and return the silver table."""
    lake = Lake.temporary(spark)
    checkpoint = create_workspace(spark)
    appender = SilverAppender(lake)
    records_df = lake.bronze.stream()
    for snapshots_df in split_into_deliveries(
        read_dataset(spark, inputs, "bronze_ticks"), "snapshot_at"
    ):
        land_records(lake, snapshots_df)
        appender.drain(records_df, checkpoint)
    return appender.result()


def stream_gold_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `silver_bars` into daily metrics, and return the gold table."""
    silver_df = read_dataset(spark, inputs, "silver_bars")
    return replay_silver(GoldUpdater(Lake.temporary(spark)), silver_df)


def stream_lake_upkeep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream `bronze_ticks` and corrections into gold, interleaving compactions and rebuilds."""
    lake = Lake.temporary(spark)
    checkpoint_root = create_workspace(spark)
    lake.keep(DeduplicationStrategy.LATEST)
    upserter = SilverUpserter(lake)
    updater = GoldUpdater(lake)
    for snapshots_df in split_into_deliveries(
        read_dataset(spark, inputs, "bronze_ticks"), "snapshot_at"
    ):
        land_records(lake, snapshots_df)
        upserter.drain(lake.bronze.stream_deliveries(), checkpoint_root / "silver")
        compact_silver(lake)
        run_date_range(lake.bronze.days()[:1], rebuild, lake)
        updater.drain(lake.silver.stream(), checkpoint_root / "gold")
    return updater.result()
