"""Shared DuckDB SQL fragments for each package's `sql` module.

Those modules provide a plain SQL reference implementation of each query over the same tables, and
the tests compare the Spark jobs against them. All timestamps are timezone-naive UTC.
"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def bar_time(text: str) -> str:
    """Return SQL that parses a timestamp string, giving null unless the format matches exactly."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    is_exact = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text}"
    return f"CASE WHEN {is_exact} AND year({parsed}) > 0 THEN {parsed} END"


def day_partition_columns(day: str) -> str:
    """Return SQL for a date's three zero-padded partition columns."""
    return f"""strftime({day}, '%Y') AS "year", strftime({day}, '%m') AS "month",
        strftime({day}, '%d') AS "day\""""


def normalise_ticker(ticker: str) -> str:
    """Return SQL that trims spaces and maps ASCII and full-width Latin letters to uppercase ASCII."""
    return f"""translate(trim({ticker}, ' '),
        'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ'
        || 'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ' || 'abcdefghijklmnopqrstuvwxyz',
        repeat('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 3))"""


def all_positive(*exprs: str) -> str:
    """Return a SQL predicate checking that all expressions are finite and positive."""
    return " AND ".join(f"isfinite({expr}) AND {expr} > 0" for expr in exprs)


def as_decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"TRY_CAST({expr}::VARCHAR AS DECIMAL(38, 15))"


def round_half_up(expr: str, places: int) -> str:
    """Return SQL that rounds half up as a decimal; values that cannot be cast are left unchanged."""
    return f"coalesce(round({as_decimal(expr)}, {places})::VARCHAR::DOUBLE, {expr})"


def rounded_sum(expr: str, places: int, divisor: str = "1") -> str:
    """Return SQL for the exact sum divided by `divisor`, rounded half up using integer arithmetic."""
    exact_sum = f"sum({as_decimal(expr)}) FILTER (abs({expr}) < 1e15)"
    unscaled_sum = f"replace(({exact_sum})::VARCHAR, '.', '')::HUGEINT"
    step = f"({divisor}::HUGEINT * {10 ** (15 - places)})"
    return f"""CASE WHEN isfinite(sum({expr})) AND max(abs({expr})) < 1e15
        THEN sign({unscaled_sum}) * ((2 * abs({unscaled_sum}) + {step}) // (2 * {step})) / 1e{places}
        ELSE sum({expr}) / {divisor} END"""


BUSINESS_DATE = 'make_date("year"::INT, "month"::INT, "day"::INT)'

METRICS = f"""{rounded_sum("price", 4, "count(price)")} AS avg_daily_price,
    max(price) AS max_daily_price, min(price) AS min_daily_price,
    {rounded_sum("volume", 2)} AS total_daily_volume,
    count("timestamp") AS total_ticks_processed"""

TIE_BREAK_ORDER = (
    "engine_metadata_load_id, price, volume, price_open, price_high, price_low"
)

# bronze_ticks with silver column names, including both the raw and the parsed timestamp.
TICKS = f"""(
    SELECT {bar_time('b."timestamp"')} AS "timestamp", asset_ticker AS asset, price_open,
           price_high, price_low, price_close AS price, volume_24h AS volume,
           engine_metadata_load_id, {day_partition_columns("business_date")}, b."timestamp" AS time_text,
           business_date, {to_utc("snapshot_at")} AS snapshot_at
    FROM bronze_ticks b)"""

REQUESTS = """(
    SELECT run_id, CASE WHEN regexp_full_match(date_arg, '[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}')
                        THEN try_strptime(date_arg, '%Y-%m-%d')::DATE END AS requested_date
    FROM run_requests)"""

STORED_SILVER = (
    f"""(SELECT * REPLACE ({to_utc('"timestamp"')} AS "timestamp") FROM silver_bars)"""
)


def clean_bars(condition: str, *value_columns: str) -> str:
    """Return SQL for one bar per asset and timestamp.

    Prefers the latest business date, then the highest `value_columns`.
    """
    return f"""(
        SELECT asset, "timestamp", "timestamp"::DATE AS bar_date, {", ".join(value_columns)}
        FROM {STORED_SILVER}
        WHERE asset IS NOT NULL AND "timestamp" IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY asset, "timestamp"
            ORDER BY {BUSINESS_DATE} DESC, {" DESC, ".join(value_columns)} DESC) = 1)"""


VALID_VOLUME = "isfinite(volume) AND volume >= 0"
PRICED_BARS = clean_bars(all_positive("price"), "price")
TRADED_BARS = clean_bars(
    f"{all_positive('price')} AND {VALID_VOLUME}", "price", "volume"
)

DAILY_RETURNS = f"""(
    WITH closes AS (
        SELECT asset, bar_date, arg_max(price, "timestamp") AS price
        FROM {PRICED_BARS} GROUP BY ALL)
    SELECT a.asset, a.bar_date, a.price AS daily_close, a.price / b.price - 1 AS daily_return
    FROM closes a JOIN closes b ON a.asset = b.asset AND a.bar_date = b.bar_date + 1)"""
