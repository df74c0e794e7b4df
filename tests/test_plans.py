"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.builders import DAY_1, time_at, make_bar, write_snapshot_file, record, silver
from ticklake import market, plans, quality
from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import drop_superseded_records, refine

# Queries that do all their work in the returned plan.
SINGLE_PLAN_QUERIES = [
    plans.daily_metrics,
    plans.dedup_latest_snapshot,
    plans.gold_restatements,
    quality.duplicate_conflicts,
    quality.layer_reconciliation,
    quality.minute_coverage,
    quality.minute_grid,
    quality.missing_business_days,
    quality.schema_drift_report,
    market.compound_returns,
    market.crossover_backtest,
    market.ema_macd,
    market.relative_strength_index,
    market.rolling_24h_volume,
]

# Queries that carry running totals across blocks, mapped to their number of block partitionings.
BLOCK_SHUFFLES = {
    quality.delivery_lateness: 1,
    quality.missing_minute_gaps: 1,
    market.compound_returns: 1,
    market.daily_market_share: 1,
    market.filled_minute_prices: 1,
    market.max_drawdown: 1,
    market.volume_bars: 1,
    market.ema_macd: 2,
    market.relative_strength_index: 3,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> list[str]:
    return re.findall(
        r"(\w+)#", re.search(r"FileScan \w+ \[(.*?)\]", get_executed_plan(df))[1]
    )


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("query", BLOCK_SHUFFLES, ids=lambda query: query.__name__)
def test_block_totals_reuse_scan_and_shuffle(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    result_df.collect()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert (
        len(re.findall("- Exchange .*REPARTITION_BY_COL", final_plan))
        == BLOCK_SHUFFLES[query]
    )


@pytest.mark.parametrize("reproducible", [True, False])
def test_silver_partially_deduplicates_before_single_shuffle(
    lake, tmp_path, reproducible
):
    write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))])
    plan = get_executed_plan(refine(lake.bronze.read([DAY_1]), reproducible))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_" in before_shuffle
    assert "UrlCodec" not in plan


def test_superseded_records_are_dropped_before_single_shuffle(lake, tmp_path):
    write_snapshot_file(tmp_path, DAY_1, [record("AAA", time_at(0))])
    _, before_shuffle = get_executed_plan(
        drop_superseded_records(lake.bronze.read_deliveries())
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_gold_prunes_columns_and_aggregates_before_single_shuffle(spark, lake):
    lake.silver.overwrite(silver(spark, [make_bar("AAA", time_at(0))]))
    gold_df = summarise_days(lake.silver.read([DAY_1]))
    _, before_shuffle = get_executed_plan(gold_df).split("Exchange")
    assert "HashAggregate" in before_shuffle
    assert get_scanned_columns(gold_df) == [
        "timestamp",
        "asset",
        "price",
        "volume",
        "year",
        "month",
        "day",
    ]


def test_invalid_bar_filter_is_pushed_down_to_scan(spark, data_dir):
    volatility_df = market.realized_volatility(spark, data_dir)
    assert re.search(r"PushedFilters: \[IsNotNull", get_executed_plan(volatility_df))
    assert get_scanned_columns(volatility_df) == [
        "timestamp",
        "asset",
        "price",
        "year",
        "month",
        "day",
    ]


def test_top_movers_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(market.daily_top_movers(spark, data_dir)),
    )
