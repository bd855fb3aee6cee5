"""Market-data jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.operators import cleaning, indicators, market_cap, reports, risk, rollups, signals
from ticklake.schemas import TICK
from ticklake.session import new_work_dir
from ticklake.sources import lake as L
from ticklake.sources.tables import price_ticks

SERIES_COLUMNS = ("seq", "coin", "timestamp", "price", "market_cap", "vol_24h", "change_24h", "sentiment")


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.series_ticks(price_ticks(spark, base_dir)).select(*SERIES_COLUMNS)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    ticks = price_ticks(spark, base_dir).select(
        "seq", "coin", "price", "market_cap", "vol_24h", "change_24h", "sentiment", "timestamp"
    )
    return cleaning.clean_ticks(ticks)


# ------------------------------------------------------------------ cleaning and filters


def clean_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks with bad prices dropped, metrics zero-filled and the UTC date added."""
    return _clean(spark, base_dir)


def select_coins(spark: SparkSession, base_dir: str, coins=("solvaro", "dorpawenx-token")) -> DataFrame:
    """Cleaned ticks of the listed coins (exact match)."""
    return cleaning.select_coins(_clean(spark, base_dir), coins)


def trailing_ticks(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, hours: float = 24.0) -> DataFrame:
    """Cleaned ticks from ``as_of - hours`` on; ``as_of`` defaults to the latest tick."""
    clean = _clean(spark, base_dir)
    return cleaning.trailing(clean.filter(F.col("timestamp").isNotNull()), as_of, hours)


def between_dates(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2026, 3, 8), end: dt.date = dt.date(2026, 3, 14)
) -> DataFrame:
    """Cleaned ticks whose UTC date lies in ``[start, end]``."""
    return cleaning.between_dates(_clean(spark, base_dir), start, end)


# ------------------------------------------------------------------ indicators


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.moving_averages(_series(spark, base_dir))


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    out = indicators.price_changes(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))
    return out.select("seq", "coin", "timestamp", "price", "delta", "pct_change")


def rsi_14(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.rsi(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.bollinger(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))


def ema_recursive(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.ema(_series(spark, base_dir), adjust=False)


def ema_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.ema(_series(spark, base_dir), adjust=True)


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.macd(_series(spark, base_dir), adjust=False)


def macd_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.macd(_series(spark, base_dir), adjust=True)


def dashboard_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's set: bias-adjusted MACD, gated on twenty ticks per coin."""
    return indicators.technical_indicators(_series(spark, base_dir), adjust=True, min_rows=20)


def coin_market_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market-data API's set: metrics plus recursive-MACD indicators, gated on twenty ticks."""
    return indicators.technical_indicators(_series(spark, base_dir), adjust=False, min_rows=20, with_metrics=True)


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.volatility(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))


def price_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.price_anomalies(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))


def trade_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.trade_alerts(_series(spark, base_dir).select(*indicators.BASE_COLUMNS))


def signal_performance(spark: SparkSession, base_dir: str, horizon_hours: float = 24.0) -> DataFrame:
    """How each coin's price moved in the day after its overbought and oversold alerts."""
    ticks = _series(spark, base_dir).select(*indicators.BASE_COLUMNS)
    return signals.signal_performance(indicators.trade_alerts(ticks), ticks, horizon_hours)


def coin_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.coin_overview(_series(spark, base_dir))


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.latest_prices(_series(spark, base_dir))


# ------------------------------------------------------------------ reports


def list_coins(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.list_coins(_clean(spark, base_dir))


def top_by_market_cap(spark: SparkSession, base_dir: str, as_of=None, hours: float = 24.0, k: int = 10) -> DataFrame:
    return reports.top_by_market_cap(_series(spark, base_dir), as_of, hours, k)


def big_movers(spark: SparkSession, base_dir: str, as_of=None, hours: float = 1.0, threshold: float = 0.10) -> DataFrame:
    return reports.big_movers(_series(spark, base_dir), as_of, hours, threshold)


def sentiment_price_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_price_corr(_series(spark, base_dir))


def market_reports(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Top coins by market cap, big one-hour movers and the sentiment correlation, in one table.

    The ticks and both rollups are exposed to SQL as views for further queries.
    """
    series = _series(spark, base_dir)
    L.register_views(spark, _clean(spark, base_dir), rollups.hourly_rollup(series), rollups.daily_rollup(series))
    return reports.market_reports(series, as_of)


def price_history(spark: SparkSession, base_dir: str, coin: str = "solvaro") -> DataFrame:
    return reports.price_history(_series(spark, base_dir), coin)


# ------------------------------------------------------------------ rollups


def market_cap_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.market_cap_grid(_series(spark, base_dir))


def total_market_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole market's capitalisation per hour, with the leading coin."""
    return market_cap.total_market_cap(price_ticks(spark, base_dir))


def ohlc_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.ohlc_bars(_series(spark, base_dir))


def ticks_with_hourly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.ticks_with_hourly_average(_series(spark, base_dir))


# ------------------------------------------------------------------ tables written to the shared folder


def write_tick_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned ticks to a batch lake folder and read the lake back."""
    path = new_work_dir(spark, "batch-lake")
    L.write_tick_lake(_clean(spark, base_dir), path, mode="errorifexists")
    extra = T.StructType([T.StructField("seq", T.LongType())])
    back = L.read_tick_lake(spark, path, extra)
    return back.select("seq", *[f.name for f in TICK.fields], "date")


def hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean-price rollup, written as Parquet for the hourly view and read back."""
    path = new_work_dir(spark, "agg_1h")
    L.write_rollup(rollups.hourly_rollup(_series(spark, base_dir)), path)
    return L.read_rollup(spark, path, L.HOURLY)


def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean-price rollup, written as Parquet for the daily view and read back."""
    path = new_work_dir(spark, "agg_24h")
    L.write_rollup(rollups.daily_rollup(_series(spark, base_dir)), path)
    return L.read_rollup(spark, path, L.DAILY)


def sliding_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling one-hour mean price of every coin, moved on in steps of five minutes."""
    return rollups.sliding_hourly_rollup(_series(spark, base_dir))


def rollup_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both rollups, expose them with the cleaned ticks as views, and read them back by name."""
    L.register_views(spark, _clean(spark, base_dir), hourly_rollup(spark, base_dir), daily_rollup(spark, base_dir))
    parts = [
        spark.table(view).select(
            F.lit(view).alias("view"),
            "coin",
            F.col(f"window_start_{size}").alias("window_start"),
            F.col(f"window_end_{size}").alias("window_end"),
            F.col(f"rolling_avg_{size}").alias("rolling_avg"),
            "tick_count",
        )
        for view, size in (("agg_1h", "1h"), ("agg_24h", "24h"))
    ]
    return parts[0].unionAll(parts[1])


# ------------------------------------------------------------------ chart tables


def sentiment_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tick's sentiment against its tick-to-tick return: the points of the sentiment scatter chart."""
    returns = reports.series_returns(_series(spark, base_dir))
    return returns.filter(F.col("pct_change").isNotNull()).select("seq", "coin", "timestamp", "sentiment", "pct_change")


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and UTC day: the day's closing price and its return over the previous trading day's close."""
    return rollups.daily_returns(_series(spark, base_dir))


def coin_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which coins move together: the correlation of the daily returns of every two coins."""
    return risk.coin_correlations(_series(spark, base_dir))
