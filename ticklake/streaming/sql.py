"""DuckDB reference queries for the streaming jobs' expected output after processing all input."""

from ticklake.operators.sql import (
    METRICS,
    VALID_VOLUME,
    STORED_SILVER,
    TICKS,
    all_positive,
    to_utc,
)

_VALID_PRICE_FILTER = (
    f'asset IS NOT NULL AND "timestamp" IS NOT NULL AND {all_positive("price")}'
)

_FEED_SUBQUERY = f"""(
    SELECT ticker AS asset, {to_utc("bar_time")} AS bar_time, close_px AS price,
           {to_utc("snapshot_at")} AS snapshot_at, attempt
    FROM feed_bars WHERE ticker IS NOT NULL AND bar_time IS NOT NULL)"""

CURRENT_GOLD = f"""
SELECT asset, {METRICS}, "year", "month", "day"
FROM silver_bars GROUP BY asset, "year", "month", "day"
"""

HOURLY_CANDLES = f"""
SELECT asset, date_trunc('hour', "timestamp") AS hour_start,
       arg_min(price, "timestamp") AS first_price, arg_max(price, "timestamp") AS last_price,
       max(price) AS max_price, min(price) AS min_price, sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT * FROM {TICKS} WHERE {_VALID_PRICE_FILTER} AND {VALID_VOLUME}
      QUALIFY row_number() OVER (PARTITION BY asset, "timestamp"
                                 ORDER BY snapshot_at DESC, price DESC, volume DESC) = 1)
GROUP BY asset, hour_start"""

SLIDING_VWAP = f"""
SELECT asset, time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(back) AS window_start,
       count(*) AS n_rows, sum(traded.volume) AS volume,
       sum(price * traded.volume) / sum(traded.volume) AS vwap
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {STORED_SILVER}
      WHERE {_VALID_PRICE_FILTER} AND {all_positive("volume")}) traded
GROUP BY asset, window_start"""

LATEST_PRICES = f"""
SELECT asset, bar_time, price, snapshot_at FROM {_FEED_SUBQUERY} WHERE {all_positive("price")}
QUALIFY row_number() OVER (
    PARTITION BY asset ORDER BY bar_time DESC, snapshot_at DESC, attempt DESC, price DESC) = 1"""

FEED_SESSIONS = f"""
SELECT asset, min(bar_time) AS first_at, max(bar_time) AS last_at, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY asset ORDER BY bar_time) AS pauses
      FROM (SELECT *, bar_time - INTERVAL 5 MINUTE
                    > lag(bar_time) OVER (PARTITION BY asset ORDER BY bar_time) AS after_pause
            FROM {_FEED_SUBQUERY}))
GROUP BY asset, pauses"""

PRICE_JUMPS = f"""
WITH closes AS (SELECT DISTINCT asset, "timestamp", price FROM {STORED_SILVER} WHERE {_VALID_PRICE_FILTER})
SELECT later.*, earlier.price AS prev_price, later.price / earlier.price AS ratio
FROM closes later JOIN closes earlier
  ON later.asset = earlier.asset AND later."timestamp" = earlier."timestamp" + INTERVAL 1 MINUTE
WHERE ratio > 1.02::DOUBLE OR ratio < 0.98::DOUBLE"""
