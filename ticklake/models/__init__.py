"""Models trained on bar data. Each export is a query function that takes (spark, inputs)."""

from ticklake.models.anomalies import bar_anomaly_scores
from ticklake.models.clusters import asset_behaviour_clusters
from ticklake.models.factors import market_factors
from ticklake.models.forecasts import next_bar_direction, next_bar_volume_forecast
from ticklake.models.garch import garch_volatility

__all__ = [
    "asset_behaviour_clusters",
    "bar_anomaly_scores",
    "garch_volatility",
    "market_factors",
    "next_bar_direction",
    "next_bar_volume_forecast",
]
