"""The periodic market reports and simple coin listings.

Reports take an explicit ``as_of`` (default: the latest tick timestamp,
computed first and used as a literal so the cutoff reaches the Parquet scan)
instead of the wall clock, so a run over stored data is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators import series as S
from ticklake.operators.cleaning import epoch_micros, latest_micros
from ticklake.operators.indicators import DEFAULT_CHUNKING, Chunking, change_columns, order_key


def _as_of_column(ticks: DataFrame, as_of) -> Column:
    """``as_of`` as a column; by default the latest tick time, fixed as a literal."""
    if as_of is None:
        as_of = latest_micros(ticks)
        if as_of is None:
            return F.lit(None).cast("timestamp")
    if isinstance(as_of, dt.datetime):
        as_of = epoch_micros(as_of)
    if isinstance(as_of, int):
        return F.timestamp_micros(F.lit(as_of))
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return as_of


def _cutoff(as_of: Column, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(as_of) - F.lit(int(round(hours * 3_600_000_000))))


def list_coins(clean: DataFrame) -> DataFrame:
    """Distinct non-null coins; case and white space make coins differ."""
    return clean.filter(F.col("coin").isNotNull()).select("coin").distinct()


def top_by_market_cap(ticks: DataFrame, as_of=None, hours: float = 24.0, k: int = 10) -> DataFrame:
    """The ``k`` coins with the greatest mean market cap since ``as_of - hours``.

    Ties go to the smaller coin name; ``rank`` runs 1..k.  The global top-k
    is a TakeOrderedAndProject over per-coin partial aggregates.
    """
    cutoff = _cutoff(_as_of_column(ticks, as_of), hours)
    means = ticks.filter(F.col("timestamp") >= cutoff).groupBy("coin").agg(F.avg("market_cap").alias("avg_market_cap"))
    order = [F.desc("avg_market_cap"), F.asc("coin")]
    top = means.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "coin", "avg_market_cap"
    )


def big_movers(
    ticks: DataFrame,
    as_of=None,
    hours: float = 1.0,
    threshold: float = 0.10,
    chunking: Chunking | None = None,
    order=S.SERIES_ORDER,
) -> DataFrame:
    """Coins whose greatest tick-to-tick return since the cutoff is above ``threshold``.

    Returns are taken over the whole series, so the first tick after the
    cutoff is compared with the last one before it.  Only the ticks after the
    cutoff plus one earlier tick per coin enter the window step.
    """
    cutoff = _cutoff(_as_of_column(ticks, as_of), hours)
    cols = ["coin", "timestamp", "price", *[c for c in order if c != "timestamp"]]
    recent = ticks.filter(F.col("timestamp") >= cutoff).select(*cols)
    earlier = ticks.filter(F.col("timestamp") < cutoff).groupBy("coin")
    if tuple(order) == S.SERIES_ORDER:
        before = earlier.agg(F.max("timestamp").alias("timestamp"), *[F.max_by(c, order_key()).alias(c) for c in ("price", "seq")])
    else:
        before = earlier.agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_t")).select("_t.*")
    c = chunking or DEFAULT_CHUNKING
    changed = S.finish(
        S.chunked_series(recent.unionByName(before), 1, c.chunk_rows, c.bucket_seconds).withColumns(change_columns(order))
    )
    return (
        changed.filter(F.col("timestamp") >= cutoff)
        .groupBy("coin")
        .agg(F.max("pct_change").alias("max_pct_change"))
        .filter(F.col("max_pct_change") > F.lit(threshold))
    )


def sentiment_price_corr(
    ticks: DataFrame, chunking: Chunking | None = None, order=S.SERIES_ORDER
) -> DataFrame:
    """Sample Pearson correlation of sentiment with return over every tick.

    Written with ``regr_*`` sums and ``try_divide`` so a constant column or
    fewer than two ticks give null instead of a division error.
    """
    return _correlation(series_returns(ticks, chunking, order))


def series_returns(ticks: DataFrame, chunking: Chunking | None = None, order=S.SERIES_ORDER) -> DataFrame:
    """Every tick with ``pct_change`` against the previous tick of its coin."""
    c = chunking or DEFAULT_CHUNKING
    cols = list(dict.fromkeys(["coin", "timestamp", "price", "sentiment", *order]))
    return S.finish(
        S.chunked_series(ticks.select(*cols), 1, c.chunk_rows, c.bucket_seconds).withColumns(change_columns(order))
    )


def _correlation(returns: DataFrame) -> DataFrame:
    y, x = F.col("pct_change"), F.col("sentiment")
    return returns.filter(y.isNotNull()).agg(
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("sentiment_price_corr")
    )


def market_reports(ticks: DataFrame, as_of=None, chunking: Chunking | None = None, order=S.SERIES_ORDER) -> DataFrame:
    """The three reports as one table of (report, rank, coin, value).

    Returns over the whole series are computed once and serve both the
    one-hour movers and the correlation.
    """
    as_of_col = _as_of_column(ticks, as_of)
    top = top_by_market_cap(ticks, as_of_col, 24.0, 10).select(
        F.lit("top_market_cap").alias("report"), "rank", "coin", F.col("avg_market_cap").alias("value")
    )
    returns = series_returns(ticks, chunking, order)
    movers = (
        returns.filter(F.col("timestamp") >= _cutoff(as_of_col, 1.0))
        .groupBy("coin")
        .agg(F.max("pct_change").alias("value"))
        .filter(F.col("value") > F.lit(0.10))
        .select(F.lit("big_mover").alias("report"), F.lit(None).cast("int").alias("rank"), "coin", "value")
    )
    corr = _correlation(returns).select(
        F.lit("sentiment_corr").alias("report"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("coin"),
        F.col("sentiment_price_corr").alias("value"),
    )
    return top.unionByName(movers).unionByName(corr)


def price_history(ticks: DataFrame, coin: str, chunking: Chunking | None = None) -> DataFrame:
    """One coin's ticks, oldest first, numbered from 1 (chunked, so a long coin still splits)."""
    c = chunking or DEFAULT_CHUNKING
    one = ticks.filter(F.col("coin") == F.lit(coin))
    numbered = S.numbered_series(one, 0, c.chunk_rows, c.bucket_seconds)
    return S.finish(numbered).select(
        F.col("n").alias("rn"), "seq", "timestamp", "price", "market_cap", "vol_24h", "change_24h", "sentiment"
    )
