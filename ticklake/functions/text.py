"""Ticker normalisation and JSON line parsing."""

from string import ascii_letters, ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName, as_column

# By default, Spark accepts single-quoted strings, which are not valid JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

_FULL_WIDTH_LETTERS = "".join(
    chr(ord(letter) - ord("A") + ord("Ａ")) for letter in ascii_letters
)


def normalise_ticker(ticker: ColumnOrName) -> Column:
    """Convert full-width and lower-case Latin letters to A-Z and trim surrounding spaces."""
    variants = _FULL_WIDTH_LETTERS + ascii_lowercase
    return F.translate(
        F.trim(ticker), variants, (ascii_letters + ascii_lowercase).upper()
    )


def is_blank(line: ColumnOrName) -> Column:
    """Return whether a line is empty or contains only JSON whitespace."""
    return ~as_column(line).rlike(r"[^ \t\r\n]")


def parse_json_records(line: ColumnOrName, record_type: str) -> Column:
    """Parse one JSON object or one array of objects into records. Any other line yields null.

    Spark ignores everything after a line's first value, so the line is wrapped in an outer object
    to detect trailing content. The wrapper must have exactly one other key: a sentinel derived
    from the line's own hash, so that malformed input cannot spoof it.
    """
    line = as_column(line)
    is_object = line.rlike(r"\A\s*\{")
    sentinel_key = F.xxhash64(line).cast("string")
    json_array = F.when(is_object, F.concat(F.lit("["), line, F.lit("]"))).otherwise(
        line
    )
    wrapped = F.concat(
        F.lit('{"records":'), json_array, F.lit(',"'), sentinel_key, F.lit('":[]}')
    )
    parsed = F.from_json(wrapped, f"map<string, array<{record_type}>>", JSON_OPTIONS)

    def is_valid(wrapper: Column) -> Column:
        has_expected_keys = (F.size(wrapper) == 2) & wrapper[sentinel_key].isNotNull()
        is_single_value = ~is_object | (F.array_size(wrapper["records"]) == 1)
        return (
            has_expected_keys
            & is_single_value
            & F.forall(wrapper["records"], F.isnotnull)
        )

    # Filtering a single-element array lets the validation and the result share one parse.
    return F.get(F.filter(F.array(parsed), is_valid), 0)["records"]
