"""Streaming jobs that keep tables up to date. Each exported query takes `(spark, inputs)`."""

from ticklake.streaming.alerts import stream_price_jump_alerts
from ticklake.streaming.layers import (
    stream_bronze_to_silver,
    stream_gold_metrics,
    stream_lake_upkeep,
    stream_snapshot_ingest,
)
from ticklake.streaming.monitors import stream_feed_sessions, stream_latest_price
from ticklake.streaming.windows import stream_hourly_candles, stream_sliding_vwap

__all__ = [
    "stream_bronze_to_silver",
    "stream_feed_sessions",
    "stream_gold_metrics",
    "stream_hourly_candles",
    "stream_lake_upkeep",
    "stream_latest_price",
    "stream_price_jump_alerts",
    "stream_sliding_vwap",
    "stream_snapshot_ingest",
]
