"""Helpers for steps that run Python code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `n_bytes` of `text`, preserving row order.

    A slice exceeds `n_bytes` by at most the size of one text value.
    """
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(text_sizes) - text_sizes) // n_bytes
        (starts,) = np.nonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain each slice's working memory for seconds.
            pa.default_memory_pool().release_unused()


def broadcast_with_worker_cache[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast bounded-size data and return a getter caching `build(data)` per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build(broadcast_var.value["data"])
        return broadcast_var.value["built"]

    return get_or_build
