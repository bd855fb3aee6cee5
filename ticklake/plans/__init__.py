"""Whole jobs over a folder of stored tables, by name.

``JOBS`` maps a job name to a function ``(spark, base_dir) -> DataFrame``;
``python -m ticklake.plans <job> <base_dir>`` runs one and prints a sample.
"""

from __future__ import annotations

from ticklake.plans import accounts, feeds, market

JOBS = {
    name: getattr(market, name)
    for name in (
        "clean_ticks",
        "select_coins",
        "trailing_ticks",
        "between_dates",
        "moving_averages",
        "price_changes",
        "rsi_14",
        "bollinger_bands",
        "ema_recursive",
        "ema_adjusted",
        "macd",
        "macd_adjusted",
        "dashboard_indicators",
        "coin_market_data",
        "volatility",
        "price_anomalies",
        "trade_alerts",
        "coin_overview",
        "latest_prices",
        "list_coins",
        "top_by_market_cap",
        "big_movers",
        "sentiment_price_corr",
        "market_reports",
        "price_history",
        "market_cap_grid",
        "ohlc_bars",
        "ticks_with_hourly_average",
        "write_tick_lake",
        "hourly_rollup",
        "daily_rollup",
        "sentiment_scatter",
        "daily_returns",
        "sliding_hourly_rollup",
        "signal_performance",
        "total_market_cap",
        "coin_correlations",
        "rollup_views",
    )
}
JOBS.update(
    {
        name: getattr(accounts, name)
        for name in (
            "settle_orders",
            "positions",
            "trade_counts",
            "recent_trades",
            "market_buys",
            "market_sells",
            "limit_orders",
            "open_orders",
            "portfolio_valuation",
            "portfolio_summary",
            "account_report_text",
            "holdings_report_text",
            "format_time_columns",
            "price_orders",
            "realized_gains",
            "portfolio_history",
            "portfolio_risk",
        )
    }
)
JOBS.update(
    {
        name: getattr(feeds, name)
        for name in (
            "parse_ticks",
            "feed_quality_report",
            "encode_messages",
            "parse_market_quotes",
            "parse_exchange_quotes",
            "consensus_price",
            "flatten_posts",
            "score_posts",
            "published_valence_scores",
            "coin_sentiment",
            "sentiment_trend",
            "post_feed",
            "word_returns",
            "produce_ticks",
        )
    }
)
