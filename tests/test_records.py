"""Tests for deduplication and the transformation of bronze records into daily metrics."""

import random

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    NAN,
    time_at,
    as_snapshot_rows,
    create_df,
    record,
    create_ticks_df,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from ticklake.operators.dedup import deduplicate, prefer_lowest, upsert
from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import refine, with_day_partitions
from ticklake.schemas import GOLD_COLUMNS, SILVER_COLUMNS

FIRST_SNAPSHOT = [
    record("AAA", time_at(0), 10.0001, 100.25, 100_001),
    record("AAA", time_at(1), 10.0004, 200.5, 100_002),
    record("AAA", time_at(1), 99.0, 999.0, 100_003),
    record("BBB", time_at(0), 2.0, 10.0, 100_004),
    record("BBB", time_at(1), None, 20.0, 100_005),
]
SECOND_SNAPSHOT = [
    record("AAA", time_at(0), 77.0, 777.0, 100_006),
    record("BBB", time_at(-1), 4.0, None, 100_007),
    record("CCC", "junk", 1.0, 1.0, 100_008),
    record("CCC", "2026-02-30 00:00:00", 3.0, 2.0, 100_009),
    record(None, None, 5.0, 5.0, 100_010),
    record(None, None, 6.0, 6.0, 100_011),
    record("DDD", time_at(0), None, None, 100_012),
]


def test_daily_metrics_match_hand_computed_values(spark):
    rows = as_snapshot_rows(DAY_1, FIRST_SNAPSHOT) + as_snapshot_rows(
        DAY_1, SECOND_SNAPSHOT, hours_late=1
    )
    silver_df = refine(with_day_partitions(create_ticks_df(spark, rows)))
    gold_df = summarise_days(silver_df)

    assert (tuple(silver_df.columns), tuple(gold_df.columns)) == (
        SILVER_COLUMNS,
        GOLD_COLUMNS,
    )
    assert silver_df.count() == 9
    assert to_sorted_tuples(gold_df) == [
        ("AAA", 10.0003, 10.0004, 10.0001, 300.75, 2, "2026", "03", "07"),
        ("BBB", 3.0, 4.0, 2.0, 30.0, 3, "2026", "03", "07"),
        ("CCC", 2.0, 3.0, 1.0, 3.0, 0, "2026", "03", "07"),
        ("DDD", None, None, None, None, 1, "2026", "03", "07"),
        (None, 5.0, 5.0, 5.0, 5.0, 0, "2026", "03", "07"),
    ]


@pytest.mark.parametrize("reproducible", [True, False])
def test_deduplicates_repeated_tickers_over_full_day(spark, reproducible):
    tickers = [f"T{index % 48}" for index in range(50)]
    rows = [
        record(ticker, time_at(minute), 1.0 + index)
        for index, ticker in enumerate(tickers)
        for minute in range(1440)
    ]
    gold_df = summarise_days(
        refine(
            with_day_partitions(create_ticks_df(spark, as_snapshot_rows(DAY_1, rows))),
            reproducible,
        )
    )
    assert to_sorted_tuples(gold_df, "total_ticks_processed") == [(1440,)] * 48


def test_does_not_deduplicate_across_business_dates(spark):
    rows = [
        row
        for day in (DAY_1, DAY_2)
        for row in as_snapshot_rows(day, [record("AAA", time_at(0))])
    ]
    assert to_sorted_tuples(
        refine(with_day_partitions(create_ticks_df(spark, rows))), "day"
    ) == [("07",), ("08",)]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_deduplicate_prefers_number_then_nan_then_null_in_any_row_order(
    spark, n_partitions
):
    rows = [
        ("a", None, 1),
        ("a", NAN, 2),
        ("a", 7.0, 3),
        (None, None, 4),
        (None, NAN, 5),
    ]
    rows += [("tie", 1.0, tag) for tag in range(6, 9)]
    random.Random(n_partitions).shuffle(rows)
    duplicates_df = create_df(
        spark, "key string, value double, tag int", rows
    ).repartition(n_partitions)
    assert_same_rows(
        deduplicate(duplicates_df, ["key"], prefer_lowest("value"), count_as="n"),
        [
            {"key": "a", "value": 7.0, "tag": 3, "n": 3},
            {"key": None, "value": NAN, "tag": 5, "n": 2},
            {"key": "tie", "value": 1.0, "tag": 6, "n": 3},
        ],
    )


def test_upsert_matches_null_keys(spark):
    target_df = create_df(
        spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)]
    )
    updates_df = create_df(
        spark, "key string, value int", [("b", 20), ("c", 40), (None, 30)]
    )
    assert to_sorted_tuples(upsert(target_df, updates_df, ["key"])) == [
        ("a", 1),
        ("b", 20),
        ("c", 40),
        (None, 30),
    ]
