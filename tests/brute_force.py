"""Pure-Python, record-by-record reference implementation of snapshot parsing."""

import json
import re
from collections.abc import Callable, Iterator
from datetime import date, datetime

from tests.builders import partition_values
from ticklake.schemas import (
    BRONZE_NUMERIC_FIELDS,
    BRONZE_TEXT_FIELDS,
    LOAD_ID,
    SILVER_NAMES,
)

NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def parse_partition_date(file_path: str) -> date:
    return date(*map(int, re.findall(r"=(\d+)", file_path)[:3]))


def leading_value(line: str):
    return json.JSONDecoder().raw_decode(line.lstrip())[0]


def parse_snapshot_lines(
    bodies: dict[str, str], parse: Callable = json.loads
) -> Iterator[tuple[str, list[dict] | None]]:
    """Yield (path, objects) per non-blank line of each `.json` file; objects is None if malformed."""
    for path, body in bodies.items():
        lines = re.split(r"[\r\n]", body) if path.endswith(".json") else []
        for line in filter(str.strip, lines):
            try:
                value = parse(line)
            except ValueError:
                value = None
            objects = value if isinstance(value, list) else [value]
            yield path, (
                objects if all(isinstance(item, dict) for item in objects) else None
            )


def parse_bronze_fields(fields: dict) -> dict:
    def cast_field(name: str, accepted_types: tuple[type, ...], target_type: type):
        return (
            target_type(fields[name])
            if type(fields.get(name)) in accepted_types
            else None
        )

    load_id = cast_field(LOAD_ID, (int,), int)
    return {
        **{
            name: cast_field(name, (str, int, float), str)
            for name in BRONZE_TEXT_FIELDS
        },
        **{
            name: cast_field(name, (int, float), float)
            for name in BRONZE_NUMERIC_FIELDS
        },
        LOAD_ID: (
            load_id if load_id is not None and -(2**63) <= load_id < 2**63 else None
        ),
    }


def parse_permissive_fields(fields: dict) -> dict:
    """Parse bronze fields, also accepting any JSON value as text and quoted non-finite numbers."""
    non_finite_fields = (
        name
        for name in BRONZE_NUMERIC_FIELDS
        if fields.get(name) in NON_FINITE_LITERALS
    )
    coerced = {name: float(fields[name]) for name in non_finite_fields}
    for name in BRONZE_TEXT_FIELDS:
        if isinstance(fields.get(name), bool | dict | list):
            coerced[name] = json.dumps(fields[name], separators=(",", ":"))
    return parse_bronze_fields(fields | coerced)


def read_snapshots(bodies: dict[str, str]) -> list[dict]:
    """Read all records in permissive mode, adding each one's file path and business date."""
    return [
        {
            **parse_permissive_fields(fields),
            "file_path": path,
            **partition_values(parse_partition_date(path)),
        }
        for path, objects in parse_snapshot_lines(bodies, leading_value)
        for fields in ([{}] if objects is None else objects)
    ]


def bar_time(text: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


def dedup_key(record: dict) -> tuple:
    return tuple(
        record[name] for name in ("year", "month", "day", "asset_ticker", "timestamp")
    )


def silver_row(record: dict) -> dict:
    """Convert a bronze record, which must include `year`, `month` and `day`, to a silver row."""
    names = (
        *BRONZE_TEXT_FIELDS,
        *BRONZE_NUMERIC_FIELDS,
        LOAD_ID,
        "year",
        "month",
        "day",
    )
    row = {SILVER_NAMES.get(name, name): record[name] for name in names}
    return {**row, "timestamp": bar_time(row["timestamp"])}
