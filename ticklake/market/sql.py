"""DuckDB SQL equivalents of the market statistics, using window functions and recursive CTEs."""

from ticklake.operators.sql import (
    DAILY_RETURNS,
    PRICED_BARS,
    VALID_VOLUME,
    TRADED_BARS,
    as_decimal,
    clean_bars,
    all_positive,
    to_utc,
)

_ASSET_WINDOW = 'PARTITION BY asset ORDER BY "timestamp"'
_NUMBERED_BARS = (
    f"(SELECT *, row_number() OVER ({_ASSET_WINDOW}) AS bar_no FROM {PRICED_BARS})"
)
_OHLCV_BARS = clean_bars(
    f"{all_positive('price', 'price_open', 'price_high', 'price_low')} AND {VALID_VOLUME}",
    *("price", "volume", "price_open", "price_high", "price_low"),
)

CANDLES = f"""
SELECT asset, width_minutes, time_bucket(to_minutes(width_minutes), "timestamp") AS bucket_start,
       arg_min(price_open, "timestamp") AS price_open, max(price_high) AS price_high,
       min(price_low) AS price_low, arg_max(price, "timestamp") AS price_close,
       sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM {_OHLCV_BARS})
GROUP BY asset, width_minutes, bucket_start"""

FILLED_MINUTES = f"""
SELECT asset, date_trunc('minute', "timestamp") + to_minutes(age) AS "minute",
       arg_max(price, "timestamp") AS price, min(age)::INT AS age_minutes
FROM (SELECT *, unnest(range(16)) AS age FROM {PRICED_BARS})
GROUP BY asset, "minute"
"""

VOLUME_BUCKETS = f"""
SELECT asset, (cents_before // 100000000)::BIGINT AS bucket, min("timestamp") AS first_at,
       max("timestamp") AS last_at, arg_min(price, "timestamp") AS first_price,
       arg_max(price, "timestamp") AS last_price, max(price) AS max_price, min(price) AS min_price,
       sum(cents) / 100 AS volume, count(*) AS n_bars
FROM (SELECT *, sum(cents) OVER ({_ASSET_WINDOW}) - cents AS cents_before
      FROM (SELECT *, (round({as_decimal("volume")}, 2) * 100)::HUGEINT AS cents
            FROM {TRADED_BARS}))
GROUP BY asset, bucket"""

WEIGHTED_PRICES = f"""
SELECT asset, bar_date, count(*) AS n_bars, sum(price * volume) / nullif(sum(volume), 0) AS vwap,
       sum(price * stood_for) / sum(stood_for) AS twap
FROM (SELECT *, epoch_us(least(lead("timestamp") OVER ({_ASSET_WINDOW}), bar_date + INTERVAL 1 DAY))
              - epoch_us("timestamp") AS stood_for
      FROM {TRADED_BARS})
GROUP BY asset, bar_date"""

TURNOVER_SHARES = f"""
SELECT *, (row_number() OVER ranking)::INT AS turnover_rank,
       turnover / sum(turnover) OVER market AS share,
       sum(turnover) OVER ranking / sum(turnover) OVER market AS cumulative_share
FROM (SELECT bar_date, asset, sum(price * volume) AS turnover FROM {TRADED_BARS}
      GROUP BY bar_date, asset HAVING turnover > 0)
WINDOW market AS (PARTITION BY bar_date),
       ranking AS (PARTITION BY bar_date ORDER BY turnover DESC, asset)"""

TRAILING_DAY = f"""
SELECT asset, "timestamp", count(*) OVER span AS n_bars, sum(volume) OVER span AS trailing_volume,
       max(price) OVER span AS trailing_high, min(price) OVER span AS trailing_low
FROM {TRADED_BARS}
WINDOW span AS (PARTITION BY asset ORDER BY epoch_us("timestamp")
                RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

HOURLY_PROFILE = f"""
SELECT asset, hour("timestamp")::INT AS hour_of_day, count(*) AS n_bars,
       sum(volume) AS total_volume, median(volume) AS median_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY asset), 0) AS volume_share
FROM {TRADED_BARS} GROUP BY asset, hour_of_day"""

PRICE_PATHS = f"""
SELECT asset, step_at, n_steps,
       100 * product(factor) OVER (PARTITION BY asset ORDER BY step_at) AS price
FROM (SELECT asset, {to_utc("step_at")} AS step_at, count(*) AS n_steps,
             product(1 + CASE WHEN isfinite(step_return) THEN step_return ELSE 0 END) AS factor
      FROM step_returns WHERE asset IS NOT NULL AND step_at IS NOT NULL GROUP BY ALL)"""

EQUAL_WEIGHTED_INDEX = f"""
SELECT bar_date, count(*) AS n_assets, count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY bar_date) AS index_level
FROM {DAILY_RETURNS} GROUP BY bar_date"""

TOP_MOVERS = f"""
SELECT bar_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY bar_date, daily_return > 0
                           ORDER BY abs(daily_return) DESC, asset))::INT AS place,
       asset, daily_close, daily_return
FROM {DAILY_RETURNS} WHERE daily_return <> 0 QUALIFY place <= 5"""

DAILY_VOLATILITY = f"""
SELECT asset, bar_date, count(*) AS n_returns, sqrt(sum(log_return * log_return)) AS realized_vol,
       max(abs(log_return)) AS max_abs_return
FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY asset, bar_date ORDER BY "timestamp"))
          AS log_return
      FROM {PRICED_BARS})
WHERE log_return IS NOT NULL GROUP BY asset, bar_date"""

MAX_DRAWDOWNS = f"""
WITH bars AS (SELECT *, max(price) OVER ({_ASSET_WINDOW}) AS peak FROM {PRICED_BARS}),
     troughs AS (
        SELECT asset, peak, 1 - price / peak AS depth, "timestamp" AS trough_at
        FROM bars WHERE depth > 0
        QUALIFY row_number() OVER (PARTITION BY asset ORDER BY depth DESC, "timestamp") = 1)
SELECT asset, coalesce(depth, 0) AS max_drawdown,
       min("timestamp") FILTER (price = troughs.peak) AS peak_at, trough_at,
       min("timestamp") FILTER (price >= troughs.peak AND "timestamp" > trough_at) AS recovered_at
FROM bars LEFT JOIN troughs USING (asset) GROUP BY asset, depth, trough_at"""

TAIL_RISK = f"""
SELECT asset, n_returns, -worst[-1] AS var_95, -list_avg(worst) AS expected_shortfall
FROM (SELECT asset, count(*) AS n_returns,
             list(daily_return ORDER BY daily_return)[:(count(*) + 19) // 20] AS worst
      FROM {DAILY_RETURNS} GROUP BY asset HAVING n_returns >= 20)"""

BOLLINGER_BANDS = f"""
SELECT asset, "timestamp", price, moving_avg, moving_avg + 2 * spread AS upper_band,
       moving_avg - 2 * spread AS lower_band
FROM (SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(price) OVER recent END AS moving_avg,
             stddev_pop(price) OVER recent AS spread
      FROM {PRICED_BARS} WINDOW recent AS ({_ASSET_WINDOW} ROWS 19 PRECEDING))"""

MACD = f"""
WITH RECURSIVE bars AS MATERIALIZED {_NUMBERED_BARS},
     averages (asset, bar_no, "timestamp", ema_12, ema_26, macd_signal) AS (
        SELECT asset, bar_no, "timestamp", price, price, 0::DOUBLE FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT b.asset, b.bar_no, b."timestamp", ema_12 + (price - ema_12) * 2 / 13 AS fast,
               ema_26 + (price - ema_26) * 2 / 27 AS slow,
               macd_signal + (fast - slow - macd_signal) * 2 / 10
        FROM averages a JOIN bars b ON a.asset = b.asset AND a.bar_no + 1 = b.bar_no)
SELECT asset, "timestamp", ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE bars AS MATERIALIZED (
        SELECT *, greatest(price - lag(price) OVER ({_ASSET_WINDOW}), 0) AS gain,
                  greatest(lag(price) OVER ({_ASSET_WINDOW}) - price, 0) AS loss
        FROM {_NUMBERED_BARS}),
     levels (asset, bar_no, "timestamp", gains, losses) AS (
        SELECT asset, max(bar_no), max("timestamp"), sum(gain) / 14, sum(loss) / 14
        FROM bars WHERE bar_no <= 15 GROUP BY asset HAVING count(*) = 15
        UNION ALL
        SELECT b.asset, b.bar_no, b."timestamp", (13 * gains + gain) / 14, (13 * losses + loss) / 14
        FROM levels a JOIN bars b ON a.asset = b.asset AND a.bar_no + 1 = b.bar_no)
SELECT asset, "timestamp", coalesce(100 * gains / nullif(gains + losses, 0), 50) AS rsi
FROM levels"""


def _build_crossover_query(fast: int, slow: int) -> str:
    return f"""
    SELECT asset, {fast} AS fast, {slow} AS slow,
           count(*) FILTER (is_long AND was_long IS NOT TRUE) AS n_entries,
           count(next_price) FILTER (is_long) AS bars_held,
           coalesce(product(next_price / price) FILTER (is_long), 1) AS growth,
           arg_max(price, bar_no) / arg_min(price, bar_no) AS hold_growth
    FROM (SELECT *, lag(is_long) OVER ({_ASSET_WINDOW}) AS was_long,
                    lead(price) OVER ({_ASSET_WINDOW}) AS next_price
          FROM (SELECT *, bar_no >= {slow}
                      AND {slow} * sum(exact) OVER ({_ASSET_WINDOW} ROWS {fast - 1} PRECEDING)
                        > {fast} * sum(exact) OVER ({_ASSET_WINDOW} ROWS {slow - 1} PRECEDING) AS is_long
                FROM (SELECT *, {as_decimal("price")} AS exact FROM {_NUMBERED_BARS})))
    GROUP BY asset"""


CROSSOVERS = " UNION ALL ".join(
    [
        _build_crossover_query(5, 20),
        _build_crossover_query(10, 50),
        _build_crossover_query(20, 100),
    ]
)

SIGNIFICANT_MOVES = f"""
WITH RECURSIVE bars AS MATERIALIZED {_NUMBERED_BARS},
     moves (asset, event_no, "timestamp", price, anchor_price) AS (
        SELECT asset, 0::BIGINT, "timestamp", price, price FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT a.asset, event_no + 1, min(b."timestamp"), arg_min(b.price, b."timestamp"), a.price
        FROM moves a JOIN bars b ON a.asset = b.asset AND b."timestamp" > a."timestamp"
        WHERE b.price / a.price >= 1.01::DOUBLE OR b.price / a.price <= 0.99::DOUBLE
        GROUP BY a.asset, event_no, a.price)
SELECT *, CASE WHEN price > anchor_price THEN 'up' ELSE 'down' END AS direction
FROM moves WHERE event_no > 0"""

CROSS_RATES = f"""
WITH bars AS {PRICED_BARS}
SELECT own.asset, own."timestamp", own.price,
       CASE WHEN quote."timestamp" >= own."timestamp" - INTERVAL 15 MINUTE
            THEN quote."timestamp" END AS lead_at,
       CASE WHEN lead_at IS NOT NULL THEN quote.price END AS lead_price,
       own.price / lead_price AS cross_rate
FROM (SELECT * FROM bars WHERE asset <> 'XQOR') own
ASOF LEFT JOIN (SELECT * FROM bars WHERE asset = 'XQOR') quote
            ON own."timestamp" >= quote."timestamp"
"""

BETAS = f"""
WITH daily AS {DAILY_RETURNS},
     paired AS (
        SELECT own.asset, own.daily_return AS y, led.daily_return AS x
        FROM daily own JOIN daily led USING (bar_date)
        WHERE led.asset = 'XQOR' AND own.asset <> 'XQOR')
SELECT asset, count(*) AS n_days, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM paired GROUP BY asset HAVING n_days >= 10"""

CORRELATED_PAIRS = f"""
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM {DAILY_RETURNS} a JOIN {DAILY_RETURNS} b ON a.bar_date = b.bar_date AND a.asset < b.asset
GROUP BY asset_a, asset_b
HAVING n_days >= 20 AND correlation >= 0.8 AND min(a.daily_return) < max(a.daily_return)
   AND min(b.daily_return) < max(b.daily_return)"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}),
     links (asset, other) AS (
        SELECT asset_a, asset_b FROM pairs UNION ALL SELECT asset_b, asset_a FROM pairs),
     reached (asset, member) AS (
        SELECT asset, asset FROM {DAILY_RETURNS} GROUP BY asset HAVING count(*) >= 20
        UNION
        SELECT reached.asset, other FROM reached JOIN links ON member = links.asset)
SELECT asset, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.asset = reached.asset) AS n_links
FROM reached GROUP BY asset"""

PORTFOLIO_RETURNS = f"""
WITH closes AS (
        SELECT asset, bar_date, arg_max(price, "timestamp") AS price
        FROM {PRICED_BARS} GROUP BY ALL),
     members AS (
        SELECT own.asset, own.bar_date AS formed_on, later.price / own.price AS step,
               (1 + 5 * (row_number() OVER (market ORDER BY own.price / past.price, own.asset) - 1)
                    // count(*) OVER market)::INT AS portfolio
        FROM closes own
        JOIN closes past ON past.asset = own.asset AND past.bar_date = own.bar_date - 7
        LEFT JOIN closes later ON later.asset = own.asset AND later.bar_date = own.bar_date + 1
        WINDOW market AS (PARTITION BY own.bar_date))
SELECT *, product(1 + coalesce(next_return, 0))
          OVER (PARTITION BY portfolio ORDER BY formed_on) AS growth
FROM (SELECT a.formed_on, a.portfolio, count(*) AS n_assets, count(a.step) AS n_priced,
             avg(a.step) - 1 AS next_return, 1 - count(b.asset) / count(*) AS turnover
      FROM members a LEFT JOIN members b
        ON a.asset = b.asset AND a.portfolio = b.portfolio AND a.formed_on = b.formed_on + 1
      GROUP BY a.formed_on, a.portfolio)"""

FIRST_EXITS = f"""
WITH bars AS MATERIALIZED {_NUMBERED_BARS}
SELECT a.asset, a."timestamp" AS entry_at, a.price AS entry_price,
       CASE WHEN b.price IS NULL THEN 'no_bar' WHEN b.price / a.price >= 1.02::DOUBLE THEN 'target'
            WHEN b.price / a.price <= 0.99::DOUBLE THEN 'stop' ELSE 'timeout' END AS outcome,
       b."timestamp" AS exit_at, b.price AS exit_price,
       coalesce(b.bar_no - a.bar_no, 0) AS bars_held
FROM bars a LEFT JOIN bars b ON a.asset = b.asset AND b."timestamp" > a."timestamp"
                            AND b."timestamp" <= a."timestamp" + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.asset, a.bar_no ORDER BY outcome = 'timeout',
                           CASE WHEN outcome = 'timeout' THEN -b.bar_no ELSE b.bar_no END) = 1"""
