"""Jobs that build and maintain the lake. Each exported query takes (spark, inputs)."""

from ticklake.plans.backlog import requested_runs
from ticklake.plans.compaction import silver_compaction
from ticklake.plans.corrections import silver_refile_by_bar_date, silver_upsert
from ticklake.plans.history import (
    bar_revision_history,
    dedup_latest_snapshot,
    gold_restatements,
    silver_as_of,
    snapshot_changes,
)
from ticklake.plans.landing import (
    bronze_day_snapshots,
    bronze_json_scan,
    bronze_land,
    format_ticks,
)
from ticklake.plans.preview import gold_reload_preview
from ticklake.plans.purge import unlisted_asset_purge
from ticklake.plans.recovery import late_snapshot_refresh, resume_after_stop
from ticklake.plans.refresh import (
    bronze_to_silver,
    delivered_snapshot_retry,
    feed_to_gold,
    lake_backfill,
    object_store_refresh,
    silver_partition_overwrite,
    silver_to_gold,
    single_day_rerun,
    snapshot_files_to_silver,
)
from ticklake.plans.repair import bronze_repair
from ticklake.plans.salvage import snapshot_salvage
from ticklake.plans.summaries import daily_metrics, dedup_ticks, gold_period_rollup

__all__ = [
    "bar_revision_history",
    "bronze_day_snapshots",
    "bronze_json_scan",
    "bronze_land",
    "bronze_repair",
    "bronze_to_silver",
    "daily_metrics",
    "dedup_latest_snapshot",
    "dedup_ticks",
    "delivered_snapshot_retry",
    "feed_to_gold",
    "format_ticks",
    "gold_period_rollup",
    "gold_reload_preview",
    "gold_restatements",
    "lake_backfill",
    "late_snapshot_refresh",
    "object_store_refresh",
    "requested_runs",
    "resume_after_stop",
    "silver_as_of",
    "silver_compaction",
    "silver_partition_overwrite",
    "silver_refile_by_bar_date",
    "silver_to_gold",
    "silver_upsert",
    "single_day_rerun",
    "snapshot_changes",
    "snapshot_files_to_silver",
    "snapshot_salvage",
    "unlisted_asset_purge",
]
