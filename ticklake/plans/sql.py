"""DuckDB SQL equivalents of the lake jobs, computing their output without writing files."""

from ticklake.operators.sql import (
    BUSINESS_DATE,
    TIE_BREAK_ORDER,
    METRICS,
    REQUESTS,
    STORED_SILVER,
    TICKS,
    day_partition_columns,
    normalise_ticker,
    round_half_up,
    to_utc,
)

_DAY_COLUMNS = '"year", "month", "day"'
_VALUE_COLUMNS = (
    "price_open, price_high, price_low, price, volume, engine_metadata_load_id"
)
_SILVER_COLUMNS = f'"timestamp", asset, {_VALUE_COLUMNS}, {_DAY_COLUMNS}'
_BRONZE_COLUMNS = """time_text AS "timestamp", asset AS asset_ticker, price_open, price_high,
    price_low, price AS price_close, volume AS volume_24h, engine_metadata_load_id"""

_METRIC_NAMES = (
    "avg_daily_price",
    "max_daily_price",
    "min_daily_price",
    "total_daily_volume",
    "total_ticks_processed",
)


def _deduplicate(ticks: str, order_by: str = TIE_BREAK_ORDER) -> str:
    return f"""(SELECT * FROM {ticks} QUALIFY row_number() OVER (
        PARTITION BY {_DAY_COLUMNS}, asset, time_text ORDER BY {order_by}) = 1)"""


def _aggregate_gold(silver: str) -> str:
    return f"SELECT asset, {METRICS}, {_DAY_COLUMNS} FROM {silver} GROUP BY asset, {_DAY_COLUMNS}"


def _format_feed(feed: str) -> str:
    return f"""
    SELECT strftime({to_utc("bar_time")}, '%Y-%m-%d %H:%M:00') AS "timestamp", ticker AS asset_ticker,
           {round_half_up("open_px", 4)} AS price_open, {round_half_up("high_px", 4)} AS price_high,
           {round_half_up("low_px", 4)} AS price_low, {round_half_up("close_px", 4)} AS price_close,
           {round_half_up("volume", 2)} AS volume_24h, load_id AS engine_metadata_load_id,
           business_date, {to_utc("snapshot_at")} AS snapshot_at
    FROM {feed}"""


_FINAL_ATTEMPTS = """(SELECT * FROM feed_bars
    QUALIFY attempt = max(attempt) OVER (PARTITION BY business_date, snapshot_at))"""

FORMATTED_FEED = _format_feed("feed_bars")

LANDED_FEED = f"""
SELECT * EXCLUDE (business_date, snapshot_at), {day_partition_columns("business_date")},
       strftime(snapshot_at, '%Y%m%dT%H%M%S') AS snapshot
FROM ({_format_feed(_FINAL_ATTEMPTS)})"""

_LANDED_TICKS = f"""(
    SELECT "timestamp"::TIMESTAMP AS "timestamp", landed."timestamp" AS time_text,
           asset_ticker AS asset, price_open, price_high, price_low, price_close AS price,
           volume_24h AS volume, engine_metadata_load_id, {_DAY_COLUMNS}
    FROM ({LANDED_FEED}) landed)"""

DEDUPLICATED_RECORDS = (
    f"SELECT {_BRONZE_COLUMNS}, {_DAY_COLUMNS} FROM {_deduplicate(TICKS)}"
)

SILVER_FROM_TICKS = f"SELECT {_SILVER_COLUMNS} FROM {_deduplicate(TICKS)}"

GOLD_FROM_FEED = _aggregate_gold(_deduplicate(_LANDED_TICKS))

GOLD_FROM_TICKS = _aggregate_gold(_deduplicate(TICKS))

_LATEST_FIRST = f"snapshot_at DESC, {TIE_BREAK_ORDER}"
_TICKS_AS_OF = (
    f"(SELECT * FROM {TICKS} WHERE snapshot_at <= TIMESTAMP '2026-03-11 20:42:02')"
)

SILVER_AS_OF = (
    f"SELECT {_SILVER_COLUMNS} FROM {_deduplicate(_TICKS_AS_OF, _LATEST_FIRST)}"
)

CORRECTED_GOLD = _aggregate_gold(_deduplicate(TICKS, _LATEST_FIRST))

PURGE_COUNTS = f"""
WITH stored AS (
        SELECT 'bronze' AS layer, business_date, asset_ticker AS asset FROM bronze_ticks
        UNION ALL SELECT 'silver', {BUSINESS_DATE}, asset FROM silver_bars
        UNION ALL SELECT DISTINCT 'gold', {BUSINESS_DATE}, asset FROM silver_bars),
     judged AS (
        SELECT *, coalesce({normalise_ticker("asset")}, '') AS name,
               name = '' OR name IN (SELECT {normalise_ticker("ticker")} FROM ticker_list) AS stays
        FROM stored)
SELECT layer, business_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT name) FILTER (NOT stays) AS assets_deleted
FROM judged GROUP BY layer, business_date"""

GOLD_FROM_SILVER = _aggregate_gold("silver_bars")

GOLD_AFTER_RERUN = _aggregate_gold(f"""(
    SELECT {_SILVER_COLUMNS} FROM {STORED_SILVER} WHERE {BUSINESS_DATE} <> DATE '2026-02-14'
    UNION ALL
    {SILVER_FROM_TICKS} WHERE business_date = DATE '2026-02-14')""")

GOLD_FOR_LATE_DATES = f"""
WITH ticks AS (SELECT *, snapshot_at::DATE > business_date + 1 AS is_late FROM {TICKS}),
     punctual AS (SELECT * FROM ticks WHERE NOT is_late),
     affected AS (SELECT * FROM ticks QUALIFY bool_or(is_late) OVER (PARTITION BY business_date))
SELECT rebuilt.*, earlier.total_ticks_processed AS ticks_before
FROM ({_aggregate_gold(_deduplicate("affected"))}) rebuilt
LEFT JOIN ({_aggregate_gold(_deduplicate("punctual"))}) earlier
       ON rebuilt.asset IS NOT DISTINCT FROM earlier.asset AND rebuilt."year" = earlier."year"
      AND rebuilt."month" = earlier."month" AND rebuilt."day" = earlier."day"
"""

LAYER_COUNTS = f"""
SELECT business_date, count(*) AS silver_rows, count(DISTINCT [asset]) AS gold_rows,
       count("timestamp") AS total_ticks
FROM {_deduplicate(TICKS)} GROUP BY business_date"""

SILVER_AFTER_LOAD = f"""
{SILVER_FROM_TICKS}
UNION ALL
SELECT {_SILVER_COLUMNS} FROM {STORED_SILVER}
WHERE {BUSINESS_DATE} NOT IN (SELECT business_date FROM bronze_ticks)"""

SILVER_AFTER_MERGE = f"""
WITH stored AS (SELECT {_SILVER_COLUMNS} FROM {STORED_SILVER}),
     delivered AS (
        SELECT {_SILVER_COLUMNS} FROM {TICKS} WHERE asset IS NOT NULL AND "timestamp" IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_date, asset, "timestamp"
                                   ORDER BY snapshot_at DESC, {TIE_BREAK_ORDER}) = 1)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN delivered USING (asset, "timestamp", {_DAY_COLUMNS})
UNION ALL
SELECT *, 'updated' FROM delivered SEMI JOIN stored USING (asset, "timestamp", {_DAY_COLUMNS})
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (asset, "timestamp", {_DAY_COLUMNS})"""

SILVER_BY_BAR_DATE = f"""
SELECT "timestamp", asset, {_VALUE_COLUMNS}, {day_partition_columns('coalesce("timestamp"::DATE, delivered_date)')},
       delivered_date
FROM (SELECT *, {BUSINESS_DATE} AS delivered_date FROM {STORED_SILVER})
QUALIFY "timestamp" IS NULL OR row_number() OVER (
    PARTITION BY asset, "timestamp" ORDER BY delivered_date DESC, {TIE_BREAK_ORDER}) = 1"""

LATEST_VERSIONS = f"""
SELECT {_BRONZE_COLUMNS}, business_date, snapshot_at,
       count(*) OVER (PARTITION BY business_date, asset, time_text) AS n_copies
FROM {TICKS}
QUALIFY row_number() OVER (
    PARTITION BY business_date, asset, time_text ORDER BY snapshot_at DESC, {TIE_BREAK_ORDER}) = 1"""

REVISIONS = f"""
WITH states AS (
        SELECT * FROM {TICKS} WHERE asset IS NOT NULL AND "timestamp" IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY asset, "timestamp", snapshot_at ORDER BY {TIE_BREAK_ORDER}) = 1),
     changes AS (
        SELECT * FROM states
        WINDOW bar AS (PARTITION BY asset, "timestamp" ORDER BY snapshot_at)
        QUALIFY row_number() OVER bar = 1 OR price IS DISTINCT FROM lag(price) OVER bar
             OR volume IS DISTINCT FROM lag(volume) OVER bar)
SELECT asset, "timestamp", (row_number() OVER bar)::INT AS version, price, volume,
       snapshot_at AS valid_from, lead(snapshot_at) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY asset, "timestamp" ORDER BY snapshot_at)"""

RESTATEMENTS = f"""
WITH ticks AS {TICKS},
     moments AS (SELECT DISTINCT business_date, snapshot_at, asset FROM ticks),
     known AS (
        SELECT m.*, t."timestamp", price, volume
        FROM moments m JOIN ticks t
          ON m.business_date = t.business_date AND m.asset IS NOT DISTINCT FROM t.asset
         AND t.snapshot_at <= m.snapshot_at
        QUALIFY row_number() OVER (PARTITION BY m.business_date, m.snapshot_at, m.asset, time_text
                                   ORDER BY t.snapshot_at DESC, {TIE_BREAK_ORDER}) = 1)
SELECT business_date, snapshot_at, asset, {METRICS}
FROM known GROUP BY business_date, snapshot_at, asset"""

PERIOD_METRICS = f"""
SELECT * FROM (
    SELECT asset, period, date_trunc(period, {BUSINESS_DATE})::DATE AS period_start, {METRICS}
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM silver_bars)
    GROUP BY asset, period, period_start
) periods (asset, period, period_start, avg_price, max_price, min_price, total_volume, total_ticks)
"""

REQUEST_OUTCOMES = f"""
SELECT run_id, requested_date AS business_date,
       CASE WHEN requested_date IS NULL THEN 'rejected' WHEN silver_rows IS NULL THEN 'no_input'
            ELSE 'done' END AS outcome, silver_rows, gold_rows
FROM {REQUESTS} LEFT JOIN ({LAYER_COUNTS}) built ON requested_date = built.business_date"""

_OLD_AND_NEW_METRICS = ", ".join(
    f"any_value({metric}) FILTER (version = '{version}') AS {version}_{metric}"
    for metric in _METRIC_NAMES
    for version in ("old", "new")
)

GOLD_CHANGES = f"""
SELECT asset, {_DAY_COLUMNS},
       CASE WHEN count(*) = 2 THEN 'restated' WHEN min(version) = 'new' THEN 'added'
            ELSE 'removed' END AS change, {_OLD_AND_NEW_METRICS}
FROM (SELECT *, 'new' AS version FROM ({GOLD_FROM_TICKS})
      UNION ALL
      SELECT *, 'old' FROM ({GOLD_FROM_SILVER})
      WHERE {BUSINESS_DATE} IN (SELECT business_date FROM bronze_ticks))
GROUP BY asset, {_DAY_COLUMNS}
HAVING count(*) = count(DISTINCT [{", ".join(_METRIC_NAMES)}])"""

SNAPSHOT_CHANGES = f"""
WITH states AS (
    SELECT *, [price, volume] AS figures FROM {TICKS}
    QUALIFY row_number() OVER (
        PARTITION BY business_date, asset, time_text, snapshot_at ORDER BY {TIE_BREAK_ORDER}) = 1)
SELECT business_date, snapshot_at, count(*) - count(earlier) AS n_new,
       count(*) FILTER (figures IS NOT DISTINCT FROM earlier) AS n_repeated,
       count(earlier) - n_repeated AS n_corrected,
       max(abs(price / earlier[1] - 1)) FILTER (isfinite(price / earlier[1])) AS max_close_shift
FROM (SELECT *, lag(figures) OVER (
          PARTITION BY business_date, asset, time_text ORDER BY snapshot_at) AS earlier
      FROM states)
GROUP BY business_date, snapshot_at"""

_LENIENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})[ T](\d\d?:\d\d?(:\d\d?)?)Z?\s*$"
)

_TIMESTAMP_CANDIDATES = ", ".join(
    f"try_strptime(bare, ['{date_format} %H:%M:%S', '{date_format} %H:%M'])"
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")
)

REPAIRED_RECORDS = f"""
WITH texts AS (
        SELECT *, regexp_extract("timestamp", '{_LENIENT_TIME_PATTERN}', 1) || ' '
                  || regexp_extract("timestamp", '{_LENIENT_TIME_PATTERN}', 2) AS bare
        FROM (SELECT DISTINCT business_date, "timestamp" FROM bronze_ticks)),
     meant AS (
        SELECT business_date, "timestamp", strftime(reading, '%Y-%m-%d %H:%M:%S') AS respelt
        FROM (SELECT *, unnest([{_TIMESTAMP_CANDIDATES}]) AS reading FROM texts) WHERE reading IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_date, "timestamp"
                                   ORDER BY abs(reading::DATE - business_date), reading) = 1)
SELECT * FROM (
    SELECT coalesce(respelt, b."timestamp") AS "timestamp",
           {normalise_ticker("b.asset_ticker")} AS asset_ticker, price_open, price_high, price_low,
           price_close, volume_24h, engine_metadata_load_id, business_date,
           {to_utc("snapshot_at")} AS snapshot_at, b."timestamp" AS raw_timestamp,
           b.asset_ticker AS raw_ticker
    FROM bronze_ticks b LEFT JOIN meant USING (business_date, "timestamp"))
WHERE "timestamp" <> raw_timestamp OR asset_ticker <> raw_ticker"""
