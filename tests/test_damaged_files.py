"""Tests for salvaging records from malformed snapshots and reporting bronze schema drift."""

import json
from collections import Counter, defaultdict

from tests import brute_force
from tests.builders import DAY_1, snapshot_files, read_snapshot_bodies
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.odd_rows import MALFORMED_FILES
from ticklake.functions.dates import partition_path
from ticklake.plans.salvage import salvage, snapshot_salvage
from ticklake.quality.drift import profile_fields, schema_drift_report
from ticklake.schemas import BRONZE_COLUMNS, BRONZE_TEXT_FIELDS
from ticklake.sources.bronze import BronzeTable

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parsed_or_none(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def parse_complete_objects(body: str) -> list[dict]:
    """Parse the complete objects in a JSON array or JSON Lines body.

    A truncated array is repaired by trying "]" after each "}", last to first, until it parses.
    """
    if body.lstrip().startswith("["):
        end_offsets = (end for end in range(len(body), 0, -1) if body[end - 1] == "}")
        values = next(
            filter(None, (parsed_or_none(body[:end] + "]") for end in end_offsets)), []
        )
    else:
        values = map(parsed_or_none, body.split("\n"))
    return [value for value in values if isinstance(value, dict)]


def reference_salvaged_records(bodies: dict[str, str]) -> list[dict]:
    return [
        {
            "file_path": path,
            "record_no": record_no,
            **brute_force.parse_bronze_fields(fields),
        }
        for path, body in bodies.items()
        if path.endswith(".json")
        for record_no, fields in enumerate(parse_complete_objects(body), start=1)
    ]


def reference_field_profile(bodies: dict[str, str]) -> list[tuple]:
    occurrences = defaultdict(Counter)
    for path, objects in brute_force.parse_snapshot_lines(bodies):
        for fields in objects or []:
            for name in {*fields, *BRONZE_COLUMNS}:
                json_type = (
                    JSON_TYPES[type(fields[name])] if name in fields else "absent"
                )
                occurrences[brute_force.parse_partition_date(path), name, json_type][
                    path
                ] += 1

    def classify_field(name: str, json_type: str) -> str:
        if name not in BRONZE_COLUMNS:
            return "unknown"
        if json_type in ("null", "absent"):
            return "empty"
        expected_type = "string" if name in BRONZE_TEXT_FIELDS else "number"
        return "ok" if json_type == expected_type else "mistyped"

    return [
        (
            day,
            name,
            json_type,
            counts_by_file.total(),
            len(counts_by_file),
            classify_field(name, json_type),
        )
        for (day, name, json_type), counts_by_file in sorted(occurrences.items())
    ]


def test_salvage_writes_complete_records_and_reports_damaged_files(spark, folder):
    result = salvage(snapshot_files(spark, MALFORMED_FILES), folder)

    assert_same_rows(result.records, reference_salvaged_records(MALFORMED_FILES))
    report = {
        path.partition("snapshot_")[2]: rest
        for path, *rest in to_sorted_tuples(result.damaged_files)
    }
    assert report == {
        "cut_off.json": [True, 1],
        "empty.json": [False, 0],
        "error_page.json": [False, 0],
        "no_records.json": [False, 0],
        "scalars.json": [False, 0],
        "single_quotes.json": [False, 0],
    }
    assert BronzeTable(folder / "records").read([DAY_1]).count() == len(
        reference_salvaged_records(MALFORMED_FILES)
    )


def test_well_formed_files_bypass_python_parser(spark, folder, monkeypatch):
    monkeypatch.setattr("ticklake.plans.salvage._file_rows", None)
    line = json.dumps(
        {"asset_ticker": 777, "price_close": "1.5", "volume_24h": float("nan")}
    )
    formats = {"array": f" [{line}, {line}]\n", "lines": f"{line}\r\n\n{line}"}
    bodies = {
        f"{partition_path(DAY_1)}/snapshot_{name}.json": body
        for name, body in formats.items()
    }
    assert_same_rows(
        salvage(snapshot_files(spark, bodies), folder).records,
        reference_salvaged_records(bodies),
    )


def test_salvage_handles_array_truncated_at_any_offset(spark, folder):
    # The body and its truncations are synthetic test data.
    body = json.dumps(
        [{"asset_ticker": '}"\\', "more": {"a": [{}]}}, 7, {"price_close": 1.5}]
    )
    bodies = {
        f"{partition_path(DAY_1)}/snapshot_{n}.json": body[:n]
        for n in range(len(body) + 1)
    }
    assert_same_rows(
        salvage(snapshot_files(spark, bodies), folder).records,
        reference_salvaged_records(bodies),
    )


def test_salvage_matches_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        snapshot_salvage(spark, data_dir),
        reference_salvaged_records(read_snapshot_bodies(data_dir)),
    )


def test_field_profile_matches_reference_on_malformed_files(spark):
    assert to_sorted_tuples(
        profile_fields(snapshot_files(spark, MALFORMED_FILES))
    ) == reference_field_profile(MALFORMED_FILES)


def test_schema_drift_report_matches_reference_on_sample_data(spark, data_dir):
    assert to_sorted_tuples(
        schema_drift_report(spark, data_dir)
    ) == reference_field_profile(read_snapshot_bodies(data_dir))
