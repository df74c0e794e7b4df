"""Tests for the date, time, numeric and text functions."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import DAY_1, DAY_2, DAY_3, INFINITY, NAN, create_df
from tests.compare import assert_same_rows, records
from tests.odd_rows import TIMESTAMP_STRINGS
from ticklake.functions import dates, numbers, text, times

VALID_DATES = {
    "2026-01-05": date(2026, 1, 5),
    "2026-1-5": date(2026, 1, 5),
    "2024-02-29": date(2024, 2, 29),
}
INVALID_DATES = [
    None,
    "",
    "2026-13-01",
    "2026-02-29",
    "20260105",
    " 2026-01-05",
    "2026-01-05\n",
]


def apply(spark, column_fn, data_type: str, values) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"] for row in records(df.select(column_fn("value").alias("result")))
    ]


@pytest.mark.parametrize("argument", VALID_DATES)
def test_parse_date_accepts_optional_leading_zeros(argument):
    assert dates.parse_date(argument) == VALID_DATES[argument]


@pytest.mark.parametrize("argument", [*INVALID_DATES, datetime(2026, 1, 5), 20260105])
def test_parse_date_rejects_invalid_input(argument):
    with pytest.raises(ValueError):
        dates.parse_date(argument)


def test_parse_date_column_is_consistent_with_parse_date(spark):
    parsed = apply(
        spark, dates.parse_date_column, "string", [*VALID_DATES, *INVALID_DATES]
    )
    assert parsed == [*VALID_DATES.values(), *[None] * len(INVALID_DATES)]


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    assert dates.date_range(DAY_1, str(DAY_3)) == [DAY_1, DAY_2, DAY_3]
    assert dates.date_range(DAY_1) == [DAY_1]
    with pytest.raises(ValueError, match="before it starts"):
        dates.date_range(DAY_2, DAY_1)


def test_partition_values_ignore_directories_above_table_root(spark):
    path = "file:/year=1999/day=31/lake/year=2026/month=03/day=07/snapshot_day=09.json"
    actual = apply(
        spark,
        lambda column: F.concat(*dates.partition_values_from_path(column).values()),
        "string",
        [path],
    )
    assert actual == ["20260307"]


def test_bar_times_parse_strictly_and_in_utc(spark):
    parsed = apply(spark, times.parse_bar_time, "string", TIMESTAMP_STRINGS)
    assert parsed == [
        brute_force.bar_time(time_text) for time_text in TIMESTAMP_STRINGS
    ]


def test_floor_time_rounds_down(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]

    def floor_and_format(timestamp):
        return times.format_bar_time(times.floor_time(timestamp, times.MINUTE))

    assert apply(spark, floor_and_format, "timestamp", [*timestamps, None]) == [
        "2026-03-08 02:30:00",
        "1969-12-31 23:59:00",
        None,
    ]


def test_means_match_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    groups = [
        [round(rng.uniform(-50, 90_000), places) for _ in range(size)]
        for places in (4, 4, 4, 7)
        for size in (1, 2, 2, 4, 10) * 20
    ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    mean = numbers.round_sum(numbers.exact_sum("value"), 4, F.count("value"))
    means_df = (
        create_df(spark, "id int, value double", rows)
        .repartition(3)
        .groupBy("id")
        .agg(mean)
    )

    def decimal_mean(values: list[float]) -> float:
        exact = sum(Decimal(str(value)) for value in values) / len(values)
        return float(exact.quantize(Decimal("0.0001"), ROUND_HALF_UP))

    assert dict(means_df.collect()) == dict(enumerate(map(decimal_mean, groups)))


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_sums_of_large_values_are_exact(spark, n_partitions):
    rng = random.Random(2)
    groups = [
        [0.125, *(round(rng.uniform(1, 9) * 10**power, 2) for _ in range(100))]
        for power in [*range(11, 18)] * 10
    ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    df = create_df(spark, "id int, value double", rows).repartition(n_partitions)
    totals_df = df.groupBy("id").agg(numbers.round_sum(numbers.exact_sum("value"), 2))

    def decimal_total(values: list[float]) -> float:
        exact = sum(Decimal(str(value)) for value in values)
        return float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert dict(totals_df.collect()) == dict(enumerate(map(decimal_total, groups)))


def test_decimal_digits_match_string_representation_of_doubles(spark):
    values = [
        0.1,
        -12.5,
        1.0000000000001,
        1e-300,
        123456789012.3,
        2.82879384806159e17,
        1e300,
    ]
    actual = apply(spark, numbers.decimal_digits, "double", values)
    decimals = [Decimal(parts["digits"]).scaleb(parts["exponent"]) for parts in actual]
    assert decimals == [Decimal(str(value)) for value in values]


def test_sums_handle_values_not_representable_as_decimal(spark):
    groups = [[1e300, 1.0], [INFINITY, 1.0], [INFINITY, -INFINITY], [NAN, 1.0], [None]]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    total = numbers.round_sum(numbers.exact_sum("value"), 2).alias("total")
    assert_same_rows(
        create_df(spark, "id int, value double", rows).groupBy("id").agg(total),
        [
            {"id": n, "total": value}
            for n, value in enumerate([1e300, INFINITY, NAN, NAN, None])
        ],
    )


def test_magnitude_bands_preserve_sort_order(spark):
    values = [-1e308, -7.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.03, 1e308]
    bands = apply(spark, numbers.magnitude_band, "double", values)
    assert bands == sorted(set(bands))


def test_normalise_ticker_changes_only_latin_letters_and_spaces(spark):
    raw_tickers = [" btc ", "ＢｔＣ", "\tbtc", "straße１", None]
    normalised = apply(spark, text.normalise_ticker, "string", raw_tickers)
    assert normalised == ["BTC", "BTC", "\tBTC", "STRAßE１", None]


def test_parse_json_records_requires_single_object_or_array_of_objects(spark):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        '{"a": 1}': [{"a": 1}],
        ' [{"a": "text"}, {"b": 2}] ': [{"a": None}, {"a": None}],
        "[]": [],
        '{"a": 1} junk': None,
        '{"a": 1},{"a": 2}': None,
        '[{"a": 1}, 2]': None,
        '[{"a": 1}': None,
        '[{"a": 1}],"count":1': None,
        '[{"a": 1}],"more":[]': None,
        '[{"a": 1}],"more":[]} junk': None,
        "null": None,
    }
    parsed = apply(
        spark,
        lambda line: text.parse_json_records(line, "struct<a int>"),
        "string",
        expected_by_line,
    )
    assert parsed == list(expected_by_line.values())
