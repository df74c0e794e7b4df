"""Price and volume statistics. Each exported name is a query taking (spark, inputs)."""

from ticklake.market.backtest import crossover_backtest
from ticklake.market.comovement import comovement_groups, correlated_asset_pairs
from ticklake.market.exits import stop_target_outcomes
from ticklake.market.indicators import (
    ema_macd,
    relative_strength_index,
    rolling_price_bands,
)
from ticklake.market.lead import lead_asset_beta, lead_asset_cross_rates
from ticklake.market.momentum import momentum_portfolios
from ticklake.market.moves import price_move_events
from ticklake.market.patterns import similar_price_patterns
from ticklake.market.resampling import (
    filled_minute_prices,
    resampled_candles,
    volume_bars,
)
from ticklake.market.returns import compound_returns, daily_top_movers, market_index
from ticklake.market.risk import max_drawdown, realized_volatility, value_at_risk
from ticklake.market.volume import (
    daily_market_share,
    daily_vwap_twap,
    intraday_volume_profile,
    rolling_24h_volume,
)

__all__ = [
    "comovement_groups",
    "compound_returns",
    "correlated_asset_pairs",
    "crossover_backtest",
    "daily_market_share",
    "daily_top_movers",
    "daily_vwap_twap",
    "ema_macd",
    "filled_minute_prices",
    "intraday_volume_profile",
    "lead_asset_beta",
    "lead_asset_cross_rates",
    "market_index",
    "max_drawdown",
    "momentum_portfolios",
    "price_move_events",
    "realized_volatility",
    "relative_strength_index",
    "resampled_candles",
    "rolling_24h_volume",
    "rolling_price_bands",
    "similar_price_patterns",
    "stop_target_outcomes",
    "value_at_risk",
    "volume_bars",
]
