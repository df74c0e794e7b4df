"""Reference SQL for each query that can be expressed in SQL."""

from ticklake import market, plans, quality, streaming
from ticklake.market import sql as market_sql
from ticklake.plans import sql as plans_sql
from ticklake.quality import sql as quality_sql
from ticklake.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.bar_revision_history: plans_sql.REVISIONS,
    plans.bronze_land: plans_sql.LANDED_FEED,
    plans.bronze_repair: plans_sql.REPAIRED_RECORDS,
    plans.daily_metrics: plans_sql.GOLD_FROM_TICKS,
    plans.dedup_latest_snapshot: plans_sql.LATEST_VERSIONS,
    plans.dedup_ticks: plans_sql.DEDUPLICATED_RECORDS,
    plans.feed_to_gold: plans_sql.GOLD_FROM_FEED,
    plans.format_ticks: plans_sql.FORMATTED_FEED,
    plans.gold_period_rollup: plans_sql.PERIOD_METRICS,
    plans.gold_reload_preview: plans_sql.GOLD_CHANGES,
    plans.gold_restatements: plans_sql.RESTATEMENTS,
    plans.lake_backfill: plans_sql.GOLD_FROM_TICKS,
    plans.late_snapshot_refresh: plans_sql.GOLD_FOR_LATE_DATES,
    plans.object_store_refresh: plans_sql.GOLD_FROM_TICKS,
    plans.requested_runs: plans_sql.REQUEST_OUTCOMES,
    plans.resume_after_stop: plans_sql.LAYER_COUNTS,
    plans.silver_as_of: plans_sql.SILVER_AS_OF,
    plans.silver_partition_overwrite: plans_sql.SILVER_AFTER_LOAD,
    plans.silver_refile_by_bar_date: plans_sql.SILVER_BY_BAR_DATE,
    plans.silver_to_gold: plans_sql.GOLD_FROM_SILVER,
    plans.silver_upsert: plans_sql.SILVER_AFTER_MERGE,
    plans.single_day_rerun: plans_sql.GOLD_AFTER_RERUN,
    plans.snapshot_changes: plans_sql.SNAPSHOT_CHANGES,
    plans.unlisted_asset_purge: plans_sql.PURGE_COUNTS,
    quality.asset_directory: quality_sql.ASSET_INVENTORY,
    quality.bronze_column_profile: quality_sql.NUMERIC_PROFILE,
    quality.bronze_quarantine: quality_sql.REJECTED_RECORDS,
    quality.business_date_parts: quality_sql.CHECKED_REQUESTS,
    quality.delivery_health: quality_sql.DAILY_HEALTH,
    quality.delivery_lateness: quality_sql.LATENESS,
    quality.duplicate_conflicts: quality_sql.CONFLICTING_DUPLICATES,
    quality.duplicate_sensitivity: quality_sql.METRIC_BOUNDS,
    quality.feed_retry_changes: quality_sql.RETRY_CHANGES,
    quality.landed_row_count: quality_sql.DELIVERY_COUNTS,
    quality.layer_reconciliation: quality_sql.RECONCILIATION,
    quality.minute_coverage: quality_sql.DAILY_COVERAGE,
    quality.minute_grid: quality_sql.EXPECTED_MINUTES,
    quality.missing_business_days: quality_sql.CALENDAR,
    quality.missing_minute_gaps: quality_sql.GAPS,
    quality.ohlc_check: quality_sql.OHLC_FLAGS,
    quality.price_continuity_breaks: quality_sql.PRICE_DISCONTINUITIES,
    quality.price_outliers: quality_sql.SPIKES,
    quality.run_input_audit: quality_sql.INPUT_PER_RUN,
    quality.snapshot_completeness: quality_sql.GRID_COMPLETENESS,
    quality.stale_price_runs: quality_sql.STALE_PRICE_RUNS,
    quality.ticker_list_audit: quality_sql.TICKER_AUDIT,
    quality.timestamp_defects: quality_sql.TIME_DEFECTS,
    market.comovement_groups: market_sql.CORRELATED_GROUPS,
    market.compound_returns: market_sql.PRICE_PATHS,
    market.correlated_asset_pairs: market_sql.CORRELATED_PAIRS,
    market.crossover_backtest: market_sql.CROSSOVERS,
    market.daily_market_share: market_sql.TURNOVER_SHARES,
    market.daily_top_movers: market_sql.TOP_MOVERS,
    market.daily_vwap_twap: market_sql.WEIGHTED_PRICES,
    market.ema_macd: market_sql.MACD,
    market.filled_minute_prices: market_sql.FILLED_MINUTES,
    market.intraday_volume_profile: market_sql.HOURLY_PROFILE,
    market.lead_asset_beta: market_sql.BETAS,
    market.lead_asset_cross_rates: market_sql.CROSS_RATES,
    market.market_index: market_sql.EQUAL_WEIGHTED_INDEX,
    market.max_drawdown: market_sql.MAX_DRAWDOWNS,
    market.momentum_portfolios: market_sql.PORTFOLIO_RETURNS,
    market.price_move_events: market_sql.SIGNIFICANT_MOVES,
    market.realized_volatility: market_sql.DAILY_VOLATILITY,
    market.relative_strength_index: market_sql.RELATIVE_STRENGTH,
    market.resampled_candles: market_sql.CANDLES,
    market.rolling_24h_volume: market_sql.TRAILING_DAY,
    market.rolling_price_bands: market_sql.BOLLINGER_BANDS,
    market.stop_target_outcomes: market_sql.FIRST_EXITS,
    market.value_at_risk: market_sql.TAIL_RISK,
    market.volume_bars: market_sql.VOLUME_BUCKETS,
    streaming.stream_feed_sessions: streaming_sql.FEED_SESSIONS,
    streaming.stream_gold_metrics: streaming_sql.CURRENT_GOLD,
    streaming.stream_hourly_candles: streaming_sql.HOURLY_CANDLES,
    streaming.stream_lake_upkeep: plans_sql.CORRECTED_GOLD,
    streaming.stream_latest_price: streaming_sql.LATEST_PRICES,
    streaming.stream_price_jump_alerts: streaming_sql.PRICE_JUMPS,
    streaming.stream_sliding_vwap: streaming_sql.SLIDING_VWAP,
}
