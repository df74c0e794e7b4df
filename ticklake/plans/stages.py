"""The silver and gold stages, and the checkpoints (receipts) that track their processed dates."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import to_silver_schema, drop_superseded_records, refine
from ticklake.sources.bronze import BronzeTable
from ticklake.sources.lake import Lake, DeduplicationStrategy
from ticklake.sources.tables import DayTable, ParquetTable, unshuffled

log = logging.getLogger(__name__)

_CHECKPOINT_SCHEMA = "business_date date, fingerprint bigint"


@contextmanager
def logged_failure(stage: str, days: Collection[date]) -> Iterator[None]:
    """If the block raises, log the stage and date range on one line and re-raise."""
    try:
        yield
    except Exception as error:
        date_range = " to ".join(map(str, sorted({min(days), max(days)})))
        log.error("%s failed for %s: %s", stage, date_range, type(error).__name__)
        raise


@dataclass(frozen=True)
class Stage:
    """Builds full business-date partitions of a layer from the same dates in the upstream layer.

    After a date is written, a checkpoint records a fingerprint of its input and output files. A
    date is up to date only while a checkpoint matches the files in storage. A late or re-sent
    snapshot, a failure before checkpointing, or a missing or partial output file makes it stale.

    `derive` returns the target rows for the given dates. Each `variant` has its own checkpoints.
    """

    name: str
    source: BronzeTable | DayTable
    target: DayTable
    derive: Callable[[Collection[date]], DataFrame]
    variant: str = ""

    def build(self, days: Collection[date]) -> int:
        """Overwrite the dates in one plan and one commit, and return the number of rows written.

        Multi-date builds end with a shuffle that repartitions by date and splits large partitions.
        """
        if not days:
            return 0
        with logged_failure(self.name, days):
            # List files before reading, so a file that arrives mid-build leaves the date stale.
            input_files_df = self.source.files(days)
            output_df = self.derive(days)
            n_rows = self.target.overwrite(
                output_df, unshuffled if len(days) == 1 else None
            )
            self._receipts.append(
                _compute_fingerprints(input_files_df, self.target.files(days)),
                unshuffled,
            )
        log.info("%s: wrote %d rows for %d date(s)", self.name, n_rows, len(days))
        return n_rows

    def has_receipts(self) -> bool:
        """Return whether any date has been checkpointed by `build` or `adopt`."""
        return self._receipts.root.exists()

    def up_to_date(self, days: Collection[date]) -> set[date]:
        """Return the dates that either match a checkpoint or have no files."""
        if not (days and self.has_receipts()):
            return set()
        current_df = _compute_fingerprints(
            self.source.files(days), self.target.files(days)
        )
        stale_df = current_df.join(
            self._receipts.read(), current_df.columns, "left_anti"
        )
        return set(days) - {row.business_date for row in stale_df.collect()}

    def adopt(self, days: Collection[date]) -> None:
        """Checkpoint the dates whose output files are all newer than their latest input file."""
        if not self.target.days(days):
            return
        input_files_df = self.source.files(days)
        output_files_df = self.target.files(days)
        newest_input_df = input_files_df.groupBy("business_date").agg(
            F.max("modified_at").alias("newest")
        )
        oldest_output_df = output_files_df.groupBy("business_date").agg(
            F.min("modified_at").alias("oldest")
        )
        fresh_df = newest_input_df.join(oldest_output_df, "business_date").filter(
            F.col("oldest") > F.col("newest")
        )
        checkpoints_df = _compute_fingerprints(input_files_df, output_files_df)
        self._receipts.append(
            checkpoints_df.join(fresh_df, "business_date", "left_semi")
        )

    def exchange_files(self, deltas: Mapping[date, int]) -> None:
        """Keep checkpoints valid after files are rewritten with the same rows.

        `deltas` comes from `compute_fingerprint_deltas`. A fingerprint is the XOR of its file hashes,
        so files can be swapped without knowing the other hashes. A stale checkpoint stays stale.
        """
        if not deltas:
            return
        delta_by_date = F.create_map(
            *(F.lit(part) for entry in deltas.items() for part in entry)
        )
        affected_df = self._receipts.read().filter(
            F.col("business_date").isin(list(deltas))
        )
        new_fingerprint = F.col("fingerprint").bitwiseXOR(
            delta_by_date[F.col("business_date")]
        )
        self._receipts.append(
            affected_df.withColumn("fingerprint", new_fingerprint), unshuffled
        )

    @property
    def _receipts(self) -> ParquetTable:
        return ParquetTable(
            self.target.root / "_receipts" / (self.name + self.variant),
            _CHECKPOINT_SCHEMA,
        )


def build_silver_stage(lake: Lake, reproducible: bool = True) -> Stage:
    """Build the silver stage: deduplicate by the lake's strategy, parse timestamps, rename columns."""

    def derive_keeping_lowest(days: Collection[date]) -> DataFrame:
        return refine(lake.bronze.read(days), reproducible)

    def derive_keeping_latest(days: Collection[date]) -> DataFrame:
        return to_silver_schema(
            drop_superseded_records(lake.bronze.read_deliveries(days))
        )

    if lake.survivor() is DeduplicationStrategy.LATEST:
        return Stage(
            "silver", lake.bronze, lake.silver, derive_keeping_latest, variant="-latest"
        )
    return Stage("silver", lake.bronze, lake.silver, derive_keeping_lowest)


def build_gold_stage(lake: Lake) -> Stage:
    """Build the gold stage: aggregate silver into five metrics per asset and business date."""
    silver = lake.silver
    return Stage(
        "gold", silver, lake.gold, lambda days: summarise_days(silver.read(days))
    )


def compute_fingerprint_deltas(
    old_files_df: DataFrame, new_files_df: DataFrame
) -> dict[date, int]:
    """Return the XOR delta to each date's fingerprints when the new files replace the old ones."""
    return dict(_compute_fingerprints(old_files_df, new_files_df).collect())


def _compute_fingerprints(
    input_files_df: DataFrame, output_files_df: DataFrame
) -> DataFrame:
    file_hash = F.xxhash64("file_path", "n_bytes", "modified_at")
    files_df = input_files_df.unionByName(output_files_df)
    return files_df.groupBy("business_date").agg(
        F.bit_xor(file_hash).alias("fingerprint")
    )
