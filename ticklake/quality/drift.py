"""Detect schema drift: incoming JSON fields that the fixed bronze schema drops or reads as null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.dates import business_date, partition_values_from_path
from ticklake.functions.text import parse_json_records
from ticklake.schemas import BRONZE_COLUMNS, BRONZE_TEXT_FIELDS
from ticklake.sources.datasets import Inputs, read_dataset

# Spark can return any JSON value as text, but it strips the quotes from strings. Prefix every
# string, including keys, with a marker before parsing so that strings remain identifiable.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MARKED_STRING = '"~$1"'

# JSON type by the value's first character; anything else is a number.
_JSON_TYPES = {
    "~": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Count records and files and classify drift per business date, top-level field and JSON type."""
    lines_df = files_df.filter(F.col("file_path").endswith(".json")).select(
        "file_path", F.explode(F.split("body", r"[\r\n]+")).alias("line")
    )
    lines_df = lines_df.withColumn(
        "line", F.regexp_replace("line", _STRING, _MARKED_STRING)
    )
    record = F.explode(parse_json_records("line", "map<string, string>"))
    fields_df = _explode_fields(lines_df.select("file_path", record.alias("record")))
    per_file_counts_df = fields_df.groupBy("file_path", "field", "json_type").count()
    return (
        per_file_counts_df.withColumns(partition_values_from_path("file_path"))
        .groupBy(business_date().alias("business_date"), "field", "json_type")
        .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_files"))
        .withColumn("verdict", _classify_field())
    )


def _explode_fields(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per `field` with its `json_type`, appending missing bronze fields.

    A duplicate key within a record counts once, using its last value.
    """
    present_keys = F.map_keys("record")
    expected_keys = F.lit([f"~{name}" for name in BRONZE_COLUMNS])
    all_keys = F.concat(present_keys, F.array_except(expected_keys, present_keys))
    entries = F.arrays_zip(
        all_keys.alias("field"), F.map_values("record").alias("value")
    )
    last_entries = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(all_keys, i + 2, F.size(all_keys)), entry.field
        ),
    )
    n_distinct = F.size(F.array_distinct(present_keys))
    unique_entries = F.when(n_distinct == F.size(present_keys), entries).otherwise(
        last_entries
    )
    is_absent = F.col("place") >= F.col("n_present")
    json_type = F.when(is_absent, "absent").otherwise(
        _infer_json_type(F.col("entry.value"))
    )
    return (
        records_df.withColumn("n_present", n_distinct)
        .select(
            "file_path",
            "n_present",
            F.posexplode(unique_entries).alias("place", "entry"),
        )
        .withColumns(
            {"field": F.substr("entry.field", F.lit(2)), "json_type": json_type}
        )
    )


def _infer_json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPES.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def _classify_field() -> Column:
    expected_type = F.when(
        F.col("field").isin(*BRONZE_TEXT_FIELDS), "string"
    ).otherwise("number")
    return (
        F.when(~F.col("field").isin(*BRONZE_COLUMNS), "unknown")
        .when(F.col("json_type").isin("null", "absent"), "empty")
        .when(F.col("json_type") == expected_type, "ok")
        .otherwise("mistyped")
    )


def schema_drift_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify the fields in `snapshot_files` as unknown, empty, mistyped or ok per business date."""
    return profile_fields(read_dataset(spark, inputs, "snapshot_files"))
