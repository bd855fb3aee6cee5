"""Time rollups: hourly and daily means, OHLC bars, the market-cap grid.

All are per-coin aggregates over clock buckets, so Spark's partial
aggregation shrinks each task's output to one row per bucket before the
shuffle; a coin with many ticks spreads over its many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.indicators import order_key


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


#: Bar sizes and how a tick's bar start is found (UTC).
TIMEFRAMES = ("1H", "4H", "1D", "1W", "1M")


def bar_start(timeframe: str, ts: Column | str = "timestamp") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    if timeframe == "1H":
        return F.date_trunc("hour", t)
    if timeframe == "4H":
        return F.timestamp_seconds(F.floor(F.unix_seconds(t) / F.lit(14_400)) * F.lit(14_400))
    if timeframe == "1D":
        return F.date_trunc("day", t)
    if timeframe == "1W":
        return F.date_trunc("week", t)
    if timeframe == "1M":
        return F.date_trunc("month", t)
    raise ValueError(f"unknown timeframe {timeframe!r}")


def hourly_rollup(ticks: DataFrame) -> DataFrame:
    """Mean price and tick count per coin and UTC clock hour (tumbling)."""
    start = F.date_trunc("hour", "timestamp")
    return (
        ticks.groupBy("coin", start.alias("window_start_1h"))
        .agg(F.avg("price").alias("rolling_avg_1h"), F.count(F.lit(1)).alias("tick_count"))
        .select("coin", "window_start_1h", (F.col("window_start_1h") + _hours(1)).alias("window_end_1h"), "rolling_avg_1h", "tick_count")
    )


def sliding_hourly_rollup(ticks: DataFrame, slide_minutes: int = 5) -> DataFrame:
    """Mean price and tick count per coin of one-hour windows that begin every ``slide_minutes``.

    Ticks are summed once per step; every window adds up the steps it holds,
    so only these sums are repeated, not the ticks.
    """
    if slide_minutes < 1 or 60 % slide_minutes:
        raise ValueError("slide_minutes must divide an hour")
    step = slide_minutes * 60
    began = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(step * 1_000_000)) * step)
    steps = ticks.groupBy("coin", began.alias("_step")).agg(F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    starts = F.sequence(F.col("_step") - F.make_dt_interval(mins=F.lit(60 - slide_minutes)), F.col("_step"), F.make_dt_interval(mins=F.lit(slide_minutes)))
    return (
        steps.select("coin", "_sum", "_n", F.explode(starts).alias("window_start_1h"))
        .groupBy("coin", "window_start_1h")
        .agg((F.sum("_sum") / F.sum("_n")).alias("rolling_avg_1h"), F.sum("_n").alias("tick_count"))
        .select("coin", "window_start_1h", (F.col("window_start_1h") + _hours(1)).alias("window_end_1h"), "rolling_avg_1h", "tick_count")
    )


def daily_rollup(ticks: DataFrame) -> DataFrame:
    """Mean price and tick count per coin and UTC day."""
    start = F.date_trunc("day", "timestamp")
    return (
        ticks.groupBy("coin", start.alias("window_start_24h"))
        .agg(F.avg("price").alias("rolling_avg_24h"), F.count(F.lit(1)).alias("tick_count"))
        .select("coin", "window_start_24h", (F.col("window_start_24h") + _hours(24)).alias("window_end_24h"), "rolling_avg_24h", "tick_count")
    )


def ohlc_bars(ticks: DataFrame, timeframes=TIMEFRAMES) -> DataFrame:
    """Open, high, low, close and tick count per coin, timeframe and bar.

    Ticks are first put into hourly bars; the longer bars, whose borders are
    all on the hour, are built from those.  Open and close are the prices of
    the first and last tick by (timestamp, seq).
    """
    key = order_key()
    hourly = ticks.groupBy("coin", F.date_trunc("hour", "timestamp").alias("timestamp")).agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    frames = F.array(*[F.struct(F.lit(tf).alias("timeframe"), bar_start(tf).alias("bar_start")) for tf in timeframes])
    bars = hourly.select("*", F.explode(frames).alias("_b"))
    return bars.groupBy("coin", "_b.timeframe", "_b.bar_start").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("ticks").alias("ticks"),
    )


def market_cap_grid(ticks: DataFrame) -> DataFrame:
    """Mean market cap per coin and UTC date (metrics already zero-filled)."""
    return ticks.groupBy("coin", F.to_date("timestamp").alias("date")).agg(F.avg("market_cap").alias("avg_market_cap"))


def ticks_with_hourly_average(ticks: DataFrame, hourly: DataFrame | None = None) -> DataFrame:
    """Every tick with each hourly window whose inclusive bounds contain it.

    A tick's own hour always matches; a tick exactly on the hour also matches
    the previous hour's window.  The BETWEEN condition becomes an equi-join on
    (coin, window start) after listing each tick's one or two candidates.
    """
    if hourly is None:
        hourly = hourly_rollup(ticks)
    own = F.date_trunc("hour", "timestamp")
    candidates = F.when(F.col("timestamp") == own, F.array(own, own - _hours(1))).otherwise(F.array(own))
    probe = ticks.select("seq", "coin", "timestamp", "price", F.explode(candidates).alias("window_start_1h"))
    windows = hourly.select("coin", "window_start_1h", "window_end_1h", "rolling_avg_1h")
    return (
        probe.join(windows, ["coin", "window_start_1h"])
        .filter((F.col("timestamp") >= F.col("window_start_1h")) & (F.col("timestamp") <= F.col("window_end_1h")))
        .select("seq", "coin", "timestamp", "price", "window_start_1h", "rolling_avg_1h")
    )


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Close of each coin's UTC day and the return against the coin's previous day with ticks.

    Days are first reduced to one close per (coin, day) by a partial
    aggregate, so the per-coin window runs over days, not ticks.
    """
    closes = ticks.groupBy("coin", F.to_date("timestamp").alias("date")).agg(
        F.max_by("price", order_key()).alias("close")
    )
    prev = F.lag("close").over(Window.partitionBy("coin").orderBy("date"))
    return closes.select("coin", "date", "close", (F.col("close") / prev - F.lit(1.0)).alias("daily_return"))
