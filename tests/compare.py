"""Order-insensitive table comparison, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.sources.datasets import SCHEMAS

# These columns are rounded or passed through unchanged, so they must match exactly.
EXACT_COLUMNS = {
    "avg_daily_price",
    "total_daily_volume",
    "avg_price",
    "price_close",
    "volume_24h",
}

# Differences of large values, each mapped to the column that scales its absolute tolerance.
SCALED_COLUMNS = {"macd": "ema_26", "macd_signal": "ema_26", "lower_band": "moving_avg"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def records(table: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Return a table's rows as dicts, with timestamps converted to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return [
        {name: _strip_timezone(value) for name, value in row.items()} for row in rows
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = records(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows), key=lambda row: [*map(rank, row)]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables contain the same rows, in any order."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        return [rank(row[name]) for name in sorted(row, key=float_columns.__contains__)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        for name in expected_row:
            assert _values_match(
                name, actual_row[name], expected_row
            ), f"{name} differs:\n{actual_row}\nexpected\n{expected_row}"


def _values_match(column: str, actual, expected_row: dict) -> bool:
    expected = expected_row[column]
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return type(actual) is type(expected) and actual == expected
    if math.isnan(expected) or column in EXACT_COLUMNS:
        return actual == expected or (math.isnan(actual) and math.isnan(expected))
    scale = expected_row[SCALED_COLUMNS[column]] if column in SCALED_COLUMNS else 1
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12 * scale)


def rank(value) -> tuple:
    """Return a sort key that orders NaN after numbers and nulls last."""
    if value is None:
        return (2,)
    return (1,) if value != value else (0, value)


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
