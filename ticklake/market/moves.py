"""Downsample a price series to its significant moves.

A bar is an event when its close breaches a threshold relative to the anchor price. That close
becomes the new anchor, so each event depends on all previous ones. However, for any incoming
anchor, a chunk's first event must be one of its early running highs or lows, and subsequent events
depend only on that first one. Each chunk therefore precomputes the outcome for these few
candidates, which allows chunks to be processed in parallel.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.bars import clean_bars
from ticklake.operators.chunks import map_chunks, pack_chunks, propagate_chunk_state
from ticklake.operators.lookback import CHUNK_BARS
from ticklake.operators.running import number_bars
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import materialise

_OPENINGS_SCHEMA = (
    "price array<double>, last_anchor array<double>, n_events array<bigint>"
)
_STATE_SCHEMA = "anchor double, n_earlier bigint"
_EVENTS_SCHEMA = "n_earlier bigint, micros array<bigint>, price array<double>, anchor_price array<double>"


@dataclass(frozen=True)
class _ThresholdBand:
    """Price-to-anchor ratio thresholds. Reaching or crossing either one triggers an event."""

    lower: float
    upper: float

    def first_event(
        self, prices: np.ndarray, anchor: float, start: int = 0
    ) -> int | None:
        """Return the index of the first threshold breach at or after `start`, or None."""
        batch_size = 128
        while start < len(prices):
            ratios = prices[start : start + batch_size] / anchor
            is_breach = (ratios >= self.upper) | (ratios <= self.lower)
            if is_breach[offset := is_breach.argmax()]:
                return start + int(offset)
            start = start + batch_size
            batch_size = 2 * batch_size
        return None

    def openings(self, chunk) -> tuple:
        """Return the price, final anchor and event count for each candidate first event."""
        prices = chunk.price
        high = np.maximum.accumulate(prices)[:-1]
        low = np.minimum.accumulate(prices)[:-1]
        prefix_fits_band = high / low <= self.upper / self.lower * (1 + 1e-9)
        is_new_extreme = (prices[1:] > high) | (prices[1:] < low)
        candidates = [
            0,
            *(np.flatnonzero(is_new_extreme & prefix_fits_band) + 1).tolist(),
        ]

        # Event paths from different candidates converge quickly; memoise to visit each bar once.
        outcomes = {}
        for idx in candidates:
            path = []
            while idx is not None and idx not in outcomes:
                path.append(idx)
                idx = self.first_event(prices, prices[idx], idx + 1)
            last_anchor, n_remaining = (
                (prices[path[-1]], 0) if idx is None else outcomes[idx]
            )
            for n_events, event_idx in enumerate(reversed(path), start=n_remaining + 1):
                outcomes[event_idx] = last_anchor, n_events
        return prices[candidates], *map(
            list, zip(*(outcomes[idx] for idx in candidates))
        )

    def advance(self, state: tuple | None, candidates) -> tuple:
        """Return the anchor and cumulative event count after processing a chunk."""
        anchor, n_events = state or (candidates.price[0], 0)
        idx = self.first_event(candidates.price, anchor)
        if idx is None:
            return anchor, n_events
        return candidates.last_anchor[idx], n_events + candidates.n_events[idx]

    def events(self, chunk) -> tuple:
        """Return the events in a chunk, starting from its incoming anchor."""
        event_indices = []
        anchors = [chunk.anchor]
        idx = -1
        while (idx := self.first_event(chunk.price, anchors[-1], idx + 1)) is not None:
            event_indices.append(idx)
            anchors.append(chunk.price[idx])
        return (
            chunk.n_earlier,
            chunk.micros[event_indices],
            chunk.price[event_indices],
            np.array(anchors[:-1]),
        )


def detect_significant_moves(
    silver: DataFrame, threshold: float = 0.01, chunk_bars: int = CHUNK_BARS
) -> DataFrame:
    """Emit an event whenever a close differs from the anchor by at least the fraction `threshold`.

    The anchor starts at the asset's first close and resets at each event.
    """
    if not 0 < threshold < 1:
        raise ValueError("a move is a fraction strictly between 0 and 1")
    band = _ThresholdBand(1 - threshold, 1 + threshold)
    bars = number_bars(clean_bars(silver, "price")).withColumn(
        "micros", F.unix_micros("timestamp")
    )
    chunks = materialise(pack_chunks(bars, ["micros", "price"], chunk_bars))

    long_series_chunks = chunks.filter(
        (F.col("chunk") > 0) | (F.array_size("price") == chunk_bars)
    )
    candidates = map_chunks(long_series_chunks, band.openings, _OPENINGS_SCHEMA)
    chunks_with_state = (
        chunks.join(
            propagate_chunk_state(candidates, band.advance, _STATE_SCHEMA),
            ["asset", "chunk"],
            "left",
        )
        .withColumn("anchor", F.coalesce("anchor", F.get("price", 0)))
        .fillna({"n_earlier": 0})
    )
    exploded_event = F.posexplode(
        F.arrays_zip("micros", "price", "anchor_price")
    ).alias("nth", "event")
    events = map_chunks(chunks_with_state, band.events, _EVENTS_SCHEMA).select(
        "asset", "n_earlier", exploded_event
    )
    is_up_move = F.col("event.price") > F.col("event.anchor_price")
    return events.select(
        "asset",
        (F.col("n_earlier") + F.col("nth") + 1).alias("event_no"),
        F.timestamp_micros("event.micros").alias("timestamp"),
        "event.price",
        "event.anchor_price",
        F.when(is_up_move, "up").otherwise("down").alias("direction"),
    )


def price_move_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Downsample each series in `silver_bars` to one event per price move of at least 1%."""
    return detect_significant_moves(read_dataset(spark, inputs, "silver_bars"))
