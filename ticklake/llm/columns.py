"""Text column expressions, and helpers that add result columns without name collisions."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters matched by `\s` in Spark's regular expressions.
WHITE_SPACE = " \t\n\v\f\r"


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that results do not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separator: str = r"\s") -> Column:
    """Split on a regex character class (ASCII whitespace by default), dropping empty tokens."""
    return F.array_remove(F.split(text, f"{separator}+"), "")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at each reference, and per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Null fields join as equal."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of a struct.

    The struct passes through a generator, so that it is evaluated once even if a filter follows.
    """
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join to `lookup_df` on its `key` column and set the columns from `build_columns`.

    `build_columns` receives the matched lookup row as a struct, or null. A materialised lookup
    table is broadcast only if it is small; otherwise Spark shuffles both sides and splits skewed
    partitions.
    """
    key_name = unique_column_name(df, "_key")
    match_name = unique_column_name(df, "_found")
    value_columns = [name for name in lookup_df.columns if name != "key"]
    packed_df = lookup_df.select(
        F.col("key").alias(key_name), F.struct(*value_columns).alias(match_name)
    )
    joined_df = df.withColumn(key_name, join_key).join(packed_df, key_name, "left")
    return joined_df.withColumns(dict(build_columns(F.col(match_name)))).drop(
        key_name, match_name
    )
