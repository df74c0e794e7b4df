"""Recover records that a standard read drops from truncated or pretty-printed snapshots.

Spark parses the well-formed files. It rejects an entire array if it is truncated, so malformed
files are parsed on the executors with Python's JSON decoder.
"""

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake.functions.dates import partition_values_from_path
from ticklake.functions.text import is_blank, parse_json_records
from ticklake.schemas import (
    BRONZE_SCHEMA,
    BRONZE_COLUMNS,
    BRONZE_NUMERIC_FIELDS,
    BRONZE_TEXT_FIELDS,
    DAY_COLUMNS,
    LOAD_ID,
)
from ticklake.sources.datasets import Inputs, read_dataset
from ticklake.sources.storage import Location, materialise, scratch, create_workspace
from ticklake.sources.tables import ParquetTable, well_sized, write_and_count

log = logging.getLogger(__name__)

_RECORD_SCHEMA = f"record_no int, {BRONZE_SCHEMA}"
_FILE_STATUS_SCHEMA = "file_path string, cut_off boolean, n_records int"
_ROW_BATCH_SIZE = 10_000

# Patterns suggesting that Spark coerced a mistyped field: a string that looks like another JSON
# type, and a quoted NaN or infinity.
_AMBIGUOUS_TEXT = r'\A(?:true|false|[\[{"]|0\z|-?\d+\.\d+(?:E|\z))'
_QUOTED_NUMBER = r'"[+-]?(?:NaN|Infinity|INF)"'

_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
_LINE_BREAK = re.compile(r"[\r\n]")
_STRING = re.compile(r'"(?:[^"\\]|\\.)*"?')
_INTEGER = re.compile(r"-?\d{1,19}")


@dataclass(frozen=True)
class SalvageResult:
    """The recovered records, and the files that were truncated or contained no records."""

    records: DataFrame
    damaged_files: DataFrame
    n_records: int
    n_damaged_files: int


def salvage(files_df: DataFrame, target: Location) -> SalvageResult:
    """Write every complete record in the `.json` files to a new directory as JSON Lines.

    `target/records` is partitioned by day like bronze, so the silver job can read it. Each record
    includes its source `file_path` and its `record_no` within that file.
    """
    bodies_df = files_df.where(F.col("file_path").endswith(".json")).select(
        "file_path", "body"
    )
    well_formed_df = bodies_df.select(
        "file_path", F.posexplode(_parse_well_formed_records())
    ).select("file_path", (F.col("pos") + 1).alias("record_no"), "col.*")
    records_dir = target / "records"
    report_table = ParquetTable(target / "damaged_files", _FILE_STATUS_SCHEMA)
    with scratch(files_df.sparkSession) as scratch_dir:
        recovered_df = materialise(
            _extract_records(bodies_df.where(_parse_well_formed_records().isNull())),
            scratch_dir,
        )
        records_df = well_formed_df.union(
            recovered_df.where(F.isnotnull("record_no")).select(well_formed_df.columns)
        )
        partitioned_df = well_sized(
            records_df.withColumns(partition_values_from_path("file_path")), DAY_COLUMNS
        )
        n_records = write_and_count(
            partitioned_df, records_dir, "json", "errorifexists", DAY_COLUMNS
        )
        n_damaged = report_table.create(
            recovered_df.where(F.col("cut_off") | (F.col("n_records") == 0))
        )
    log.info(
        "salvaged %d records; %s lists %d files",
        n_records,
        report_table.root.uri,
        n_damaged,
    )

    reader = files_df.sparkSession.read.schema(f"file_path string, {_RECORD_SCHEMA}")
    rewritten_df = reader.json(records_dir.uri, recursiveFileLookup=True)
    return SalvageResult(rewritten_df, report_table.read(), n_records, n_damaged)


def _parse_well_formed_records() -> Column:
    """Parse a body that is either a single-line JSON array or one JSON object per line.

    Return null for any other format, or if the body has no records or a possibly mistyped field.
    """
    body = F.col("body")
    lines = F.filter(F.split(body, _LINE_BREAK.pattern), lambda line: ~is_blank(line))
    records = F.flatten(
        F.transform(
            lines, lambda line: parse_json_records(line, f"struct<{BRONZE_SCHEMA}>")
        )
    )

    def has_ambiguous_field(record: Column) -> Column:
        return F.greatest(
            *(record[name].rlike(_AMBIGUOUS_TEXT) for name in BRONZE_TEXT_FIELDS)
        )

    def are_valid_records(candidates: Column) -> Column:
        return (F.array_size(candidates) > 0) & ~F.exists(
            candidates, has_ambiguous_field
        ).eqNullSafe(True)

    has_supported_format = (F.size(lines) == 1) | F.forall(
        lines, lambda line: line.rlike(r"\A\s*\{")
    )
    parsed = F.get(F.filter(F.array(records), are_valid_records), 0)
    return F.when(has_supported_format & ~body.rlike(_QUOTED_NUMBER), parsed)


def _extract_records(bodies_df: DataFrame) -> DataFrame:
    """Return one row per complete record, plus one status row per file."""
    schema = StructType.fromDDL(f"{_FILE_STATUS_SCHEMA}, {_RECORD_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.columns))
        rows = (
            row
            for path, body in files
            for row in _file_rows(path.as_py(), body.as_py())
        )
        for row_batch in batched(rows, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(row_batch), arrow_schema)

    return bodies_df.mapInArrow(parse_batches, schema)


def _file_rows(file_path: str, body: str) -> Iterator[dict]:
    # Keep numeric literals as raw bytes to distinguish them from quoted numbers.
    decoder = json.JSONDecoder(
        parse_float=str.encode, parse_int=str.encode, parse_constant=str.encode
    )
    values, is_truncated = _decode_json_values(body.lstrip(" \t\r\n"), decoder)
    objects = [value for value in values if isinstance(value, dict)]
    for record_no, fields in enumerate(objects, start=1):
        yield {"file_path": file_path, **_to_bronze_record(record_no, fields)}
    yield {"file_path": file_path, "cut_off": is_truncated, "n_records": len(objects)}


def _decode_json_values(body: str, decoder: json.JSONDecoder) -> tuple[list, bool]:
    """Return the complete values in a JSON array or JSON Lines body, and whether it is truncated."""
    if body.startswith("["):
        return _decode_array_elements(body, decoder)
    values, is_truncated = [], False
    for line in filter(str.strip, _LINE_BREAK.split(body)):
        try:
            values.append(decoder.decode(line))
            is_truncated = False
        except (ValueError, RecursionError):
            is_truncated = _is_unclosed_object(line)
    return values, is_truncated


def _is_unclosed_object(line: str) -> bool:
    structure = _STRING.sub("", line).lstrip()
    return structure.startswith("{") and structure.count("{") > structure.count("}")


def _decode_array_elements(body: str, decoder: json.JSONDecoder) -> tuple[list, bool]:
    elements, pos = [], 0
    while True:
        pos = _WHITE_SPACE.match(body, pos + 1).end()
        try:
            element, pos = decoder.raw_decode(body, pos)
        except (ValueError, RecursionError):
            break
        elements.append(element)
        pos = _WHITE_SPACE.match(body, pos).end()
        if not body.startswith(",", pos):
            break
    return elements, not body.startswith("]", pos)


def _to_bronze_record(record_no: int, fields: dict) -> dict:
    """Extract the bronze fields from a decoded object, ignoring missing or mistyped values."""
    numbers = {
        name: value.decode()
        for name, value in fields.items()
        if isinstance(value, bytes)
    }
    record = {
        name: float(numbers[name]) for name in BRONZE_NUMERIC_FIELDS if name in numbers
    }
    for name in BRONZE_TEXT_FIELDS:
        text = numbers.get(name, fields.get(name))
        record[name] = text.encode(errors="replace") if isinstance(text, str) else None
    if (
        _INTEGER.fullmatch(load_id := numbers.get(LOAD_ID, ""))
        and -(2**63) <= int(load_id) < 2**63
    ):
        record[LOAD_ID] = int(load_id)
    return {"record_no": record_no, **record}


def snapshot_salvage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Salvage `snapshot_files` and return the rewritten records."""
    result = salvage(
        read_dataset(spark, inputs, "snapshot_files"), create_workspace(spark)
    )
    return result.records.select("file_path", "record_no", *BRONZE_COLUMNS)
