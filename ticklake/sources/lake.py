"""The bronze, silver and gold layers of a data lake."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import SparkSession

from ticklake.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from ticklake.sources.bronze import BronzeTable
from ticklake.sources.storage import Location, create_workspace
from ticklake.sources.tables import DayTable

LAYERS = ("bronze", "silver", "gold")
SILVER_SORT_COLUMNS = ("asset", "timestamp")


class DeduplicationStrategy(StrEnum):
    """How silver deduplicates bars: keep the lowest load ID or the latest snapshot."""

    LOWEST = "lowest"
    LATEST = "latest"


class Lake:
    """The bronze, silver and gold tables, each at its own path or URI."""

    def __init__(
        self, spark: SparkSession, bronze: str, silver: str, gold: str
    ) -> None:
        self.bronze = BronzeTable(Location(spark, bronze))
        self.silver = DayTable(
            Location(spark, silver), SILVER_SCHEMA, sort_by=SILVER_SORT_COLUMNS
        )
        self.gold = DayTable(Location(spark, gold), GOLD_SCHEMA, sort_by=("asset",))

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake backed by the `bronze`, `silver` and `gold` subdirectories of `root`."""
        return cls(spark, *((Location(spark, root) / layer).uri for layer in LAYERS))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared directory, deleted when the application exits."""
        return cls.under(spark, create_workspace(spark).uri)

    def survivor(self) -> DeduplicationStrategy:
        """Return the stored deduplication strategy used by every job that builds silver."""
        return DeduplicationStrategy(
            (self.silver.root / "_survivor").read_text() or DeduplicationStrategy.LOWEST
        )

    def keep(self, strategy: DeduplicationStrategy) -> None:
        """Save the deduplication strategy. Partitions built with a different one become stale."""
        (self.silver.root / "_survivor").write_text(strategy)

    def recover(self) -> None:
        """Complete any interrupted rewrites so that no job reads a partially written partition."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.recover()
