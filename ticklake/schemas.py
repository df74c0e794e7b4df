"""Spark DDL schemas for the feed and the bronze, silver and gold layers."""


def parse_column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, in order."""
    return tuple(field.split()[0] for field in schema.split(","))


# Business date partition columns, as the zero-padded strings used in directory names.
DAY_PARTITION_SCHEMA = "year string, month string, day string"
HOUR_PARTITION_SCHEMA = f"{DAY_PARTITION_SCHEMA}, hour string"

# A raw feed bar with its target snapshot and fetch attempt number.
FEED_SCHEMA = """bar_time timestamp, ticker string, open_px double, high_px double, low_px double,
    close_px double, volume double, load_id bigint, business_date date, snapshot_at timestamp,
    attempt int"""

# One record of a JSON snapshot. Despite its name, volume_24h is the volume of this bar alone.
BRONZE_SCHEMA = """timestamp string, asset_ticker string, price_open double, price_high double,
    price_low double, price_close double, volume_24h double, engine_metadata_load_id bigint"""

# A bronze record with its snapshot metadata, and a whole snapshot file as a single row.
DELIVERED_SCHEMA = f"{BRONZE_SCHEMA}, business_date date, snapshot_at timestamp"
SNAPSHOT_FILE_SCHEMA = "file_path string, landed_at timestamp, body string"

SILVER_SCHEMA = f"""timestamp timestamp, asset string, price_open double, price_high double,
    price_low double, price double, volume double, engine_metadata_load_id bigint, {DAY_PARTITION_SCHEMA}"""

GOLD_SCHEMA = f"""asset string, avg_daily_price double, max_daily_price double, min_daily_price double,
    total_daily_volume double, total_ticks_processed bigint, {DAY_PARTITION_SCHEMA}"""

DAY_COLUMNS = parse_column_names(DAY_PARTITION_SCHEMA)
HOUR_COLUMNS = parse_column_names(HOUR_PARTITION_SCHEMA)
BRONZE_COLUMNS = parse_column_names(BRONZE_SCHEMA)
SILVER_COLUMNS = parse_column_names(SILVER_SCHEMA)
GOLD_COLUMNS = parse_column_names(GOLD_SCHEMA)

BRONZE_TEXT_FIELDS = ("timestamp", "asset_ticker")
BRONZE_PRICE_FIELDS = ("price_open", "price_high", "price_low", "price_close")
BRONZE_NUMERIC_FIELDS = (*BRONZE_PRICE_FIELDS, "volume_24h")
LOAD_ID = "engine_metadata_load_id"

# Column renames from bronze to silver.
SILVER_NAMES = {"asset_ticker": "asset", "price_close": "price", "volume_24h": "volume"}

# Decimal places of prices and volumes in both bronze records and gold metrics.
PRICE_DECIMALS = 4
VOLUME_DECIMALS = 2
