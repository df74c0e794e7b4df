"""Property-based tests of silver and gold against a per-date Python reference implementation."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import (
    DAY_1,
    DAY_2,
    time_at,
    as_snapshot_rows,
    partition_values,
    record,
    create_ticks_df,
)
from tests.compare import assert_same_rows, rank
from ticklake.operators.metrics import summarise_days
from ticklake.operators.records import TIE_BREAKERS, refine, with_day_partitions


def near_tie_values(decimal_places: int) -> st.SearchStrategy:
    """Generate nulls and closely spaced values whose means and sums often hit a rounding tie."""
    return st.none() | st.integers(-9, 9).map(lambda units: units / 10**decimal_places)


SNAPSHOTS = st.lists(
    st.builds(
        record,
        ticker=st.sampled_from(["AAA", "aaa", None]),
        timestamp=st.sampled_from(
            [time_at(0), time_at(1), time_at(days=1), "junk", "", None]
        ),
        close=near_tie_values(4),
        volume=near_tie_values(3),
        load_id=st.sampled_from([100_000, 100_001, None]),
    ),
    min_size=8,
    max_size=40,
)


def rounded_sum(values: list[float], step: str, divisor: int = 1) -> float | None:
    if not values:
        return None
    total = sum(Decimal(str(value)) for value in values)
    return float((total / divisor).quantize(Decimal(step), ROUND_HALF_UP))


def reference_daily_gold(records: list[dict]) -> list[dict]:
    preferred_last = sorted(
        records, key=lambda row: [rank(row[name]) for name in TIE_BREAKERS]
    )[::-1]
    deduplicated = {
        (row["asset_ticker"], row["timestamp"]): row for row in preferred_last
    }.values()

    def compute_metrics(asset: str | None) -> dict:
        rows = [row for row in deduplicated if row["asset_ticker"] == asset]
        closes = [row["price_close"] for row in rows if row["price_close"] is not None]
        volumes = [row["volume_24h"] for row in rows if row["volume_24h"] is not None]
        timestamps = [brute_force.bar_time(row["timestamp"]) for row in rows]
        return {
            "asset": asset,
            "avg_daily_price": rounded_sum(closes, "0.0001", len(closes)),
            "max_daily_price": max(closes, default=None),
            "min_daily_price": min(closes, default=None),
            "total_daily_volume": rounded_sum(volumes, "0.01"),
            "total_ticks_processed": len(timestamps) - timestamps.count(None),
        }

    return [
        compute_metrics(asset)
        for asset in {row["asset_ticker"] for row in deduplicated}
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(first=SNAPSHOTS, second=SNAPSHOTS, n_partitions=st.integers(1, 5))
def test_date_range_matches_per_date_reference_for_any_partitioning(
    spark, first, second, n_partitions
):
    ticks_df = create_ticks_df(
        spark, as_snapshot_rows(DAY_1, first) + as_snapshot_rows(DAY_2, second)
    )
    expected = [
        row | partition_values(day)
        for day, records in ((DAY_1, first), (DAY_2, second))
        for row in reference_daily_gold(records)
    ]
    assert_same_rows(
        summarise_days(refine(with_day_partitions(ticks_df.repartition(n_partitions)))),
        expected,
    )
