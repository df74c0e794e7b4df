"""DuckDB SQL reference queries for the data quality audits."""

from ticklake.operators.sql import (
    BUSINESS_DATE,
    PRICED_BARS,
    REQUESTS,
    STORED_SILVER,
    TICKS,
    bar_time,
    clean_bars,
    day_partition_columns,
    normalise_ticker,
    all_positive,
    to_utc,
)

_RECORDS = (
    f"(SELECT * REPLACE ({to_utc('snapshot_at')} AS snapshot_at) FROM bronze_ticks)"
)

_OHLC_IN_RANGE = """price_high >= price_open AND price_high >= price_close
    AND price_low <= price_open AND price_low <= price_close"""

_MINUTES = f"""(
    SELECT DISTINCT asset, date_trunc('minute', "timestamp") AS bar_minute FROM {STORED_SILVER}
    WHERE asset IS NOT NULL AND "timestamp" IS NOT NULL)"""

OHLC_FLAGS = f"""
SELECT *, coalesce(isfinite(price_open) AND isfinite(price_high) AND isfinite(price_low)
                   AND isfinite(price_close) AND {_OHLC_IN_RANGE}, false) AS ohlc_ok
FROM {_RECORDS}"""

REJECTED_RECORDS = f"""
SELECT *, CASE
    WHEN coalesce(trim(asset_ticker, ' '), '') = '' THEN 'no_ticker'
    WHEN {bar_time('"timestamp"')} IS NULL THEN 'bad_timestamp'
    WHEN ({all_positive("price_open", "price_high", "price_low", "price_close")}) IS NOT TRUE
        THEN 'bad_price'
    WHEN NOT ({_OHLC_IN_RANGE}) THEN 'bad_range'
    WHEN (isfinite(volume_24h) AND volume_24h >= 0) IS NOT TRUE THEN 'bad_volume' END AS reason
FROM {_RECORDS} WHERE reason IS NOT NULL"""

NUMERIC_PROFILE = """
WITH cells AS (
    SELECT business_date,
           unnest(['price_open', 'price_high', 'price_low', 'price_close', 'volume_24h'])
               AS column_name,
           unnest([price_open, price_high, price_low, price_close, volume_24h]) AS cell
    FROM bronze_ticks)
SELECT business_date, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(cell) - count(finite) AS n_not_finite, count(*) FILTER (finite <= 0) AS n_not_positive,
       count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS finite FROM cells)
GROUP BY business_date, column_name"""

DELIVERY_COUNTS = f"""
SELECT business_date, snapshot_at, count(*) AS n_rows, count(DISTINCT asset_ticker) AS n_assets,
       count(*) FILTER (nth = 1) AS n_new,
       (sum(count(*)) OVER (PARTITION BY business_date))::BIGINT AS day_rows
FROM (SELECT *, row_number() OVER (
          PARTITION BY business_date, asset_ticker, "timestamp" ORDER BY snapshot_at) AS nth
      FROM {_RECORDS})
GROUP BY business_date, snapshot_at"""

CONFLICTING_DUPLICATES = """
SELECT business_date, asset_ticker, "timestamp", count(*) AS n_rows,
       count(DISTINCT figures) AS n_variants, count(DISTINCT snapshot_at) AS n_snapshots,
       count(DISTINCT (figures, snapshot_at)) > n_snapshots AS within_snapshot,
       min(price_close) FILTER (isfinite(price_close)) AS min_close,
       max(price_close) FILTER (isfinite(price_close)) AS max_close
FROM (SELECT *, [price_open, price_high, price_low, price_close, volume_24h] AS figures
      FROM bronze_ticks)
GROUP BY business_date, asset_ticker, "timestamp" HAVING n_variants > 1"""

LATENESS = f"""
SELECT business_date, (business_date - "timestamp"::DATE)::INT AS days_late, count(*) AS n_rows,
       count(DISTINCT asset) AS n_assets, median(delay::DOUBLE) AS median_delay_s,
       max(delay) AS max_delay_s
FROM (SELECT *, date_diff('second', "timestamp", snapshot_at) AS delay FROM {TICKS})
GROUP BY business_date, days_late"""

TICKER_AUDIT = f"""
SELECT ticker, count(entry_id) AS n_entries, count(spelling) AS n_rows,
       count(DISTINCT spelling) AS n_spellings, max(business_date) AS last_delivered,
       CASE WHEN n_entries = 0 THEN 'unlisted' WHEN n_rows = 0 THEN 'silent'
            WHEN n_entries > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT {normalise_ticker("ticker")} AS ticker, entry_id FROM ticker_list
      UNION ALL BY NAME
      SELECT {normalise_ticker("asset_ticker")} AS ticker, asset_ticker AS spelling, business_date
      FROM bronze_ticks)
WHERE ticker <> '' GROUP BY ticker"""

CHECKED_REQUESTS = f"""
SELECT run_id, requested_date IS NOT NULL AS is_valid, {day_partition_columns("requested_date")},
       strftime(requested_date, '%Y-%m-%d') AS date_dashed,
       strftime(requested_date, '%Y%m%d') AS date_compact,
       strftime(requested_date, 'year=%Y/month=%m/day=%d') AS folder
FROM {REQUESTS}"""

CALENDAR = f"""
WITH loaded AS (SELECT {BUSINESS_DATE} AS business_date FROM silver_bars),
     held AS (SELECT business_date FROM bronze_ticks UNION SELECT business_date FROM loaded),
     dates AS (
        SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
            AS business_date
        FROM held),
     counts AS (
        SELECT business_date,
            (SELECT count(DISTINCT snapshot_at) FROM bronze_ticks b
             WHERE b.business_date = dates.business_date) AS n_snapshots,
            (SELECT count(*) FROM loaded WHERE loaded.business_date = dates.business_date)
                AS silver_rows,
            (SELECT count(*) FROM {REQUESTS} WHERE requested_date = business_date) AS n_requests
        FROM dates)
SELECT *, CASE WHEN silver_rows > 0 THEN 'loaded' WHEN n_snapshots > 0 THEN 'pending'
               ELSE 'missing' END AS status
FROM counts"""

RECONCILIATION = f"""
WITH delivered AS (
        SELECT business_date, asset, count(*) AS n_rows, count(DISTINCT [time_text]) AS n_texts,
               list_distinct(list("timestamp")) AS times
        FROM {TICKS} GROUP BY ALL),
     stored AS (
        SELECT {BUSINESS_DATE} AS business_date, asset, count(*) AS n_rows,
               list_distinct(list("timestamp")) AS times
        FROM {STORED_SILVER} GROUP BY ALL)
SELECT coalesce(d.business_date, s.business_date) AS business_date,
       coalesce(d.asset, s.asset) AS asset, coalesce(d.n_rows, 0) AS bronze_rows,
       coalesce(n_texts, 0) AS expected_rows, coalesce(s.n_rows, 0) AS silver_rows,
       list_unique(concat(d.times, s.times))::BIGINT - ifnull(len(s.times), 0) AS missing_in_silver,
       list_unique(concat(d.times, s.times))::BIGINT - ifnull(len(d.times), 0) AS extra_in_silver,
       CASE WHEN silver_rows = 0 THEN 'bronze_only' WHEN bronze_rows = 0 THEN 'silver_only'
            WHEN silver_rows = expected_rows AND missing_in_silver + extra_in_silver = 0
            THEN 'match' ELSE 'differs' END AS status
FROM delivered d FULL JOIN stored s
  ON d.business_date = s.business_date AND d.asset IS NOT DISTINCT FROM s.asset"""

EXPECTED_MINUTES = """
SELECT *, TIMESTAMP '2026-03-15' + to_minutes(minute_of_day) AS "minute"
FROM (SELECT entry_id, ticker AS asset, unnest(range(1440))::INT AS minute_of_day
      FROM ticker_list)"""

DAILY_COVERAGE = f"""
WITH minutes AS (SELECT *, bar_minute::DATE AS bar_date FROM {_MINUTES}),
     days AS (
        SELECT asset, unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE
            AS bar_date
        FROM minutes GROUP BY asset)
SELECT asset, bar_date, count(bar_minute)::INT AS minutes_present,
       minutes_present / 1440 AS coverage, minutes_present = 1440 AS is_complete
FROM days LEFT JOIN minutes USING (asset, bar_date)
WHERE bar_date BETWEEN (SELECT min({BUSINESS_DATE}) FROM silver_bars)
                   AND (SELECT max({BUSINESS_DATE}) FROM silver_bars)
GROUP BY asset, bar_date"""

GAPS = f"""
SELECT asset,
       lag(bar_minute) OVER (PARTITION BY asset ORDER BY bar_minute) + INTERVAL 1 MINUTE
           AS gap_start,
       bar_minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', gap_start, bar_minute) AS missing_minutes
FROM {_MINUTES} QUALIFY missing_minutes > 0"""

STALE_PRICE_RUNS = f"""
SELECT asset, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS n_bars, price
FROM (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY "timestamp")
              - row_number() OVER (PARTITION BY asset, price ORDER BY "timestamp") AS run
      FROM {PRICED_BARS})
GROUP BY asset, price, run HAVING n_bars >= 5"""

SPIKES = f"""
WITH centred AS (
        SELECT *, median(price) OVER asset_day AS median_price FROM {PRICED_BARS}
        WINDOW asset_day AS (PARTITION BY asset, bar_date) QUALIFY count(*) OVER asset_day >= 10),
     scaled AS (
        SELECT *, median(abs(price - median_price)) OVER (PARTITION BY asset, bar_date) AS mad
        FROM centred)
SELECT asset, "timestamp", price, median_price, mad,
       (price - median_price) / (1.4826::DOUBLE * mad) AS robust_z
FROM scaled WHERE mad > 0 AND abs(robust_z) > 5"""

TIME_DEFECTS = rf"""
SELECT business_date, CASE
    WHEN coalesce(trim(time_text, ' '), '') = '' THEN 'missing'
    WHEN "timestamp" IS NOT NULL THEN 'off_minute'
    WHEN {bar_time("trim(time_text, ' ')")} IS NOT NULL THEN 'padded'
    WHEN regexp_full_match(time_text, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'impossible'
    WHEN regexp_full_match(time_text, '\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') THEN 'unpadded'
    WHEN regexp_matches(time_text, '\d:\d\d') THEN 'other_layout'
    ELSE 'junk' END AS defect,
    count(*) AS n_rows, count(DISTINCT asset) AS n_assets, min(time_text) AS example
FROM {TICKS} WHERE second("timestamp") IS DISTINCT FROM 0 GROUP BY ALL"""

RETRY_CHANGES = f"""
WITH fetched AS (
        SELECT *, max(attempt) OVER (PARTITION BY business_date, snapshot_at) AS final_attempt
        FROM feed_bars),
     bars AS (
        SELECT business_date, snapshot_at, final_attempt,
               bool_or(attempt = final_attempt) AS in_final,
               bool_or(attempt < final_attempt) AS in_earlier,
               count(DISTINCT close_px) > 1 AS closes_differ
        FROM fetched
        GROUP BY business_date, snapshot_at, final_attempt, ticker,
                 date_trunc('minute', {to_utc("bar_time")}))
SELECT business_date, {to_utc("snapshot_at")} AS snapshot_at, final_attempt,
       count(*) FILTER (in_final) AS n_bars, count(*) FILTER (NOT in_earlier) AS n_gained,
       count(*) FILTER (in_final AND in_earlier AND closes_differ) AS n_revised,
       count(*) FILTER (NOT in_final) AS n_lost
FROM bars WHERE final_attempt > 1 GROUP BY ALL"""

PRICE_DISCONTINUITIES = f"""
SELECT asset, "timestamp", lag(price) OVER series AS previous_close, price_open,
       price_open / previous_close - 1 AS opening_gap
FROM {clean_bars(all_positive("price", "price_open"), "price", "price_open")}
WINDOW series AS (PARTITION BY asset ORDER BY "timestamp")
QUALIFY abs(opening_gap) > 0.002::DOUBLE
    AND "timestamp" <= lag("timestamp") OVER series + INTERVAL 1 MINUTE"""

METRIC_BOUNDS = """
SELECT business_date, asset_ticker AS asset, count(*) AS n_bars,
       count(*) FILTER (closes[1] < closes[-1] OR volumes[1] < volumes[-1]) AS n_disputed,
       avg(closes[1]) AS least_avg_price, avg(closes[-1]) AS most_avg_price,
       max(closes[1]) AS least_max_price, max(closes[-1]) AS most_max_price,
       min(closes[1]) AS least_min_price, min(closes[-1]) AS most_min_price,
       sum(volumes[1]) AS least_total_volume, sum(volumes[-1]) AS most_total_volume
FROM (SELECT business_date, asset_ticker, list_sort(list(price_close)) AS closes,
             list_sort(list(volume_24h)) AS volumes
      FROM bronze_ticks WHERE isfinite(price_close) AND isfinite(volume_24h)
      GROUP BY business_date, asset_ticker, "timestamp")
GROUP BY business_date, asset_ticker HAVING n_disputed > 0"""

GRID_COMPLETENESS = f"""
WITH filled AS (
    SELECT business_date, count(DISTINCT date_trunc('minute', "timestamp")) AS n_minutes
    FROM {TICKS}
    WHERE "timestamp"::DATE = business_date AND asset IN (SELECT ticker FROM ticker_list)
    GROUP BY business_date, asset)
SELECT *, minutes_present / nullif(1440 * n_listed, 0) AS completeness
FROM (SELECT business_date, (SELECT count(DISTINCT ticker) FROM ticker_list) AS n_listed,
             count(n_minutes) AS n_delivered, count(*) FILTER (n_minutes = 1440) AS n_complete,
             coalesce(sum(n_minutes), 0)::BIGINT AS minutes_present
      FROM (SELECT DISTINCT business_date FROM bronze_ticks) LEFT JOIN filled USING (business_date)
      GROUP BY business_date)"""

DAILY_HEALTH = f"""
WITH rejected AS (SELECT business_date, count(*) AS n FROM ({REJECTED_RECORDS}) GROUP BY ALL),
     sizes AS (
        SELECT business_date, count(*) AS n_rows,
               count(DISTINCT [asset_ticker, "timestamp"]) AS n_bars
        FROM bronze_ticks GROUP BY business_date)
SELECT *, CASE WHEN rejected_share > 0.05 THEN 'dirty'
               WHEN n_bars / usual_bars - 1 < -0.3 THEN 'thin'
               WHEN n_bars / usual_bars - 1 > 0.3 THEN 'swollen' ELSE 'ok' END AS verdict
FROM (SELECT business_date, n_rows, n_bars, 1 - n_bars / n_rows AS duplicate_share,
             coalesce(rejected.n, 0) / n_rows AS rejected_share,
             median(n_bars::DOUBLE) OVER (
                 ORDER BY business_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_bars
      FROM sizes LEFT JOIN rejected USING (business_date))"""

INPUT_PER_RUN = f"""
SELECT run_id, requested_date AS business_date, {to_utc("r.requested_at")} AS requested_at,
       count(DISTINCT snapshot_at) FILTER (snapshot_at <= r.requested_at) AS snapshots_seen,
       count(*) FILTER (snapshot_at <= r.requested_at) AS rows_seen,
       count(DISTINCT snapshot_at) FILTER (snapshot_at > r.requested_at) AS snapshots_missed,
       count(*) FILTER (snapshot_at > r.requested_at) AS rows_missed
FROM run_requests r JOIN {REQUESTS} USING (run_id)
LEFT JOIN bronze_ticks b ON b.business_date = requested_date
WHERE requested_date IS NOT NULL GROUP BY run_id, requested_date, r.requested_at"""

ASSET_INVENTORY = f"""
WITH held AS (SELECT asset, {BUSINESS_DATE} AS filed FROM silver_bars)
SELECT asset, min(filed) AS first_date, max(filed) AS last_date, count(DISTINCT filed) AS n_days,
       count(*) AS n_rows, greatest(max(step) - 1, 0)::INT AS longest_absence_days,
       (SELECT max(filed) FROM held) - max(filed) > 3 AS is_dormant
FROM (SELECT *, filed - lag(filed) OVER (PARTITION BY asset ORDER BY filed) AS step FROM held)
WHERE asset IS NOT NULL GROUP BY asset"""
