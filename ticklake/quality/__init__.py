"""Data quality checks on delivered and stored data. Each export is a query taking (spark, inputs)."""

from ticklake.quality.coverage import (
    minute_coverage,
    minute_grid,
    missing_minute_gaps,
    snapshot_completeness,
)
from ticklake.quality.deliveries import (
    delivery_lateness,
    feed_retry_changes,
    landed_row_count,
    ticker_list_audit,
)
from ticklake.quality.drift import schema_drift_report
from ticklake.quality.duplicates import duplicate_conflicts, duplicate_sensitivity
from ticklake.quality.health import delivery_health
from ticklake.quality.inventory import (
    asset_directory,
    business_date_parts,
    layer_reconciliation,
    missing_business_days,
    run_input_audit,
)
from ticklake.quality.prices import (
    price_continuity_breaks,
    price_outliers,
    stale_price_runs,
)
from ticklake.quality.sketches import (
    approx_distinct_bars,
    approx_price_volume_quantiles,
    frequent_tickers,
)
from ticklake.quality.validation import (
    bronze_column_profile,
    bronze_quarantine,
    ohlc_check,
    timestamp_defects,
)

__all__ = [
    "approx_distinct_bars",
    "approx_price_volume_quantiles",
    "asset_directory",
    "bronze_column_profile",
    "bronze_quarantine",
    "business_date_parts",
    "delivery_health",
    "delivery_lateness",
    "duplicate_conflicts",
    "duplicate_sensitivity",
    "feed_retry_changes",
    "frequent_tickers",
    "landed_row_count",
    "layer_reconciliation",
    "minute_coverage",
    "minute_grid",
    "missing_business_days",
    "missing_minute_gaps",
    "ohlc_check",
    "price_continuity_breaks",
    "price_outliers",
    "run_input_audit",
    "schema_drift_report",
    "snapshot_completeness",
    "stale_price_runs",
    "ticker_list_audit",
    "timestamp_defects",
]
