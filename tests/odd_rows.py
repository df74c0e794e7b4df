"""Synthetic edge-case data and helpers that add it to the input tables."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DAY_1,
    INFINITY,
    NAN,
    time_at,
    make_bar,
    as_snapshot_rows,
    make_feed_bar,
    record,
)
from ticklake.functions.dates import partition_path
from ticklake.sources.datasets import SCHEMAS

NUMERIC_VALUES = (
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -3.5,
    0.0001,
    10.0001,
    10.0004,
)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
TICKERS = (None, "", " ", "odd", " ODD ", "ＯＤＤ", "𝕆dd")

TIMESTAMP_STRINGS = (
    None,
    "",
    "junk",
    "2026-02-14 10:00:00",
    "2026-02-14 10:00:30",
    "2026-02-14 10:00:00\n",
    " 2026-02-14 10:00:00",
    "2026-2-14 10:00:00",
    "2026-02-30 10:00:00",
    "2026-02-14 24:00:00",
    "2026-02-14 23:59:60",
    "2026-02-14T10:00:00",
    "２０２６-02-14 10:00:00",
    "2026-03-08 02:30:00",
    "1969-12-31 23:59:00",
    "0000-01-01 00:00:00",
    "02/03/2026 10:00",
    "2/14/2026 9:05:00Z",
)

_RECORD = json.dumps(record("AAA", time_at(0), 1.5))

# Deliberately malformed snapshot contents, keyed by file name suffix.
_BODIES = {
    "array.json": f"[{_RECORD}, {_RECORD}]",
    "lines.json": f"{_RECORD}\r\n\n  \nnot json\n{_RECORD}\n",
    "cut_off.json": f"[{_RECORD}, {_RECORD[:40]}",
    "pretty.json": json.dumps(
        [record("AAA", time_at(1)), record("BBB", time_at(1))], indent=2
    ),
    "no_records.json": "[]",
    "empty.json": "",
    "error_page.json": "<html>\n<body>503</body>\n</html>",
    "scalars.json": '42\n"text"\n[1, 2]',
    "single_quotes.json": "{'asset_ticker': 'AAA'}",
    "unfinished.json.tmp": f"[{_RECORD}]",
    "plus+and space.json": _RECORD,
    "one_per_line.json": f"[\n{_RECORD},\n{_RECORD}\n]",
    "trailing.json": f"{_RECORD} junk\n{_RECORD}{_RECORD}\n{_RECORD}",
    "two_arrays.json": f"[{_RECORD}][{_RECORD}]",
    "stray_member.json": f'[{_RECORD}],"count":1',
    "repeated_names.json": '[{"x": {"k": 1, "k": 2}, "y": 1, "y": "\\"{"}]',
    "odd_texts.json": '{"asset_ticker": true, "timestamp": {"a":1}}\n{"asset_ticker": 2.5}',
    "quoted_numbers.json": '[{"price_close": "NaN", "price_open": "-INF", "price_low": "nan"}]',
    "fields.json": json.dumps(
        [
            record(777, time_at(2), "12.5", 3, load_id=1.5),
            record("}{ ]", None, NAN, INFINITY, load_id=2**63),
            record(
                "CCC",
                time_at(3),
                True,
                [1],
                load_id="123456",
                note={"asset_ticker": "INNER"},
            ),
            {"Asset_Ticker": "DDD", "price_close": 2},
            {},
        ]
    ),
}

MALFORMED_FILES = {
    f"{partition_path(DAY_1)}/snapshot_{name}": body for name, body in _BODIES.items()
}

_DAY = date(2026, 2, 14)
_TEN_AM = datetime(2026, 2, 14, 10)
_MINUTE = timedelta(minutes=1)
_MICROSECOND = timedelta(microseconds=1)

# Timestamps at, just before and just after the 1-, 5- and 15-minute and 24-hour window boundaries.
_BOUNDARY_TIMES = [
    _TEN_AM + minutes * _MINUTE + micros * _MICROSECOND
    for minutes in (0, 1, 5, 15, 14 * 60, 24 * 60)
    for micros in (-1, 0, 1)
]


def _bronze_ticks() -> list[dict]:
    rows = [record(ticker, text) for ticker in TICKERS for text in TIMESTAMP_STRINGS]
    rows += [
        record(f"F{n}", _TEN_AM, value, value) for n, value in enumerate(NUMERIC_VALUES)
    ]
    duplicates = [
        record("COPY", _TEN_AM, close, volume)
        for close in NUMERIC_VALUES
        for volume in NUMERIC_VALUES
    ]
    corrections = [
        row
        for hour in range(40)
        for row in as_snapshot_rows(
            _DAY, [record("FIX", _TEN_AM + hour**2 % 11 * _MINUTE, 1.0 + hour)], hour
        )
    ]
    return (
        as_snapshot_rows(_DAY, rows + duplicates * 3)
        + as_snapshot_rows(_DAY, duplicates, 50)
        + corrections
    )


def _silver_bars() -> list[dict]:
    rows = [
        make_bar(ticker, time, filed=_DAY)
        for ticker in TICKERS
        for time in (None, _TEN_AM, _TEN_AM)
    ]
    rows += [
        make_bar(f"F{n}", _TEN_AM, value, value)
        for n, value in enumerate(NUMERIC_VALUES)
    ]
    rows += [
        make_bar("COPY", _TEN_AM, price, volume)
        for price in NUMERIC_VALUES
        for volume in NUMERIC_VALUES
    ]
    rows += [make_bar("COPY", _TEN_AM + _MINUTE, 9.5 + n / 64) for n in range(64)]
    rows += [
        make_bar("EDGE", time, 20.0 + n, 300_000.0)
        for n, time in enumerate(_BOUNDARY_TIMES)
    ]
    rows += [
        make_bar("XQOR", time, 25_000.0 + n)
        for n, time in enumerate(_BOUNDARY_TIMES[::4])
    ]
    rows += [
        make_bar("FLAT", _TEN_AM - timedelta(hours=7 * n), 0.1, 0.0) for n in range(130)
    ]
    rows += [
        make_bar("OLD", datetime(1970, 1, 1) + n * _MINUTE / 2, filed=_DAY)
        for n in range(-9, 9)
    ]
    return rows


def _feed_bars() -> list[dict]:
    rows = [
        make_feed_bar(ticker, time)
        for ticker in TICKERS
        for time in (None, _TEN_AM, _TEN_AM)
    ]
    values = (*NUMERIC_VALUES, 2.675, -2.675, 10.00025, 1e-7)
    rows += [
        make_feed_bar(f"F{n}", _TEN_AM, value, value, attempt=2)
        for n, value in enumerate(values)
    ]
    rows += [
        make_feed_bar("EDGE", time, attempt=attempt)
        for time in _BOUNDARY_TIMES
        for attempt in (1, 2)
    ]
    return as_snapshot_rows(_DAY, rows) + as_snapshot_rows(_DAY, rows[:9], hours_late=1)


def _step_returns() -> list[dict]:
    returns = (0.5, None, NAN, INFINITY, -3.0, 0.25, 0.25, -1.0, 7.0)
    return [
        {
            "asset": asset,
            "step_at": _TEN_AM + timedelta(hours=11 * (n // 2)),
            "step_return": step_return,
        }
        for asset in TICKERS
        for n, step_return in enumerate(returns)
    ]


def _ticker_list() -> list[dict]:
    return [
        {"entry_id": -n, "ticker": ticker}
        for n, ticker in enumerate(TICKERS[1:], start=1)
    ]


def _run_requests() -> list[dict]:
    date_args = (
        "2026-2-14",
        "2026-02-14",
        "0999-01-01",
        "1582-10-10",
        "2026-02-29",
        "２０２６-2-1",
    )
    return [
        {"run_id": -n, "requested_at": _TEN_AM, "date_arg": date_arg}
        for n, date_arg in enumerate(date_args, start=1)
    ]


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the input tables to `output_dir`, appending their edge-case rows."""
    edge_case_rows = {
        "bronze_ticks": _bronze_ticks(),
        "silver_bars": _silver_bars(),
        "feed_bars": _feed_bars(),
        "step_returns": _step_returns(),
        "ticker_list": _ticker_list(),
        "run_requests": _run_requests(),
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(data_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each input table to `output_dir`, preserving its schema."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
