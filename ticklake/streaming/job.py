"""Base class and shared helpers for streaming jobs.

Jobs do not use watermarks, because late bars must never be dropped. State is therefore kept in
partitioned tables rather than in Spark's state store, and each batch reads and writes only the
hours, dates or shards it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.times import shift_time
from ticklake.sources.storage import Location


class StreamJob(ABC):
    """Base class for jobs that transform a stream's `input_columns` and write each micro-batch."""

    input_columns: tuple[str, ...]
    output_mode = "append"
    # Whether `store` reads its batch more than once, in which case the batch is cached.
    rereads_batch = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a prepared batch to what `store` needs. The result is computed only once."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write a condensed batch. After a restart, it may be retried with the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: Location,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint.

        Runs every `trigger_interval` (e.g. '1 minute') if given. Otherwise, processes all
        available input and stops.
        """
        prepared_df = self.prepare(stream_df.select(*self.input_columns))
        writer = prepared_df.writeStream.outputMode(self.output_mode)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).foreachBatch(self._on_batch)
        return writer.start(checkpointLocation=checkpoint.uri)

    def drain(self, stream_df: DataFrame, checkpoint: Location) -> None:
        """Process all input that has arrived since the checkpoint, then stop."""
        self.start(stream_df, checkpoint).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so the query ID keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # A backlog may write a small file for each of many hours, which AQE would coalesce into
        # one task. The batch has its own session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        )
        condensed_df = self.condense(batch_df)
        if self.rereads_batch:
            condensed_df.persist()
        try:
            self.store(condensed_df, f"{query_id}-{batch_id}")
        finally:
            condensed_df.unpersist()


def build_time_range_filter(bars_df: DataFrame, margin_seconds: int = 0) -> Column:
    """Build a pushdown filter for the bars' `timestamp` range plus a margin. Nulls also match."""
    bounds_micros = bars_df.agg(
        F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds_micros
    )
    time_range = shift_time(min_time, -margin_seconds), shift_time(
        max_time, margin_seconds
    )
    return F.col("timestamp").between(*time_range) | F.isnull("timestamp")
