"""Technical indicators for every coin at once.

Inputs are series ticks (see :func:`ticklake.operators.cleaning.series_ticks`):
one row per tick with ``coin``, ``timestamp``, ``seq`` and ``price``.  A coin's
series is ordered by ``(timestamp, seq)`` and windows count ticks, not time.

Fixed-size windows (moving means, RSI, Bollinger bands, volatility, returns)
run as JVM window functions over the chunks of
:mod:`ticklake.operators.series`.  Exponential averages are recurrences with
no window function; they run in ``mapInPandas`` over partitions clustered by
chunk and sorted in series order, each chunk warmed up by the halo rows
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.labels import rsi_signal
from ticklake.operators import series as S

BASE_COLUMNS = ("seq", "coin", "timestamp", "price")
METRIC_COLUMNS = ("market_cap", "vol_24h", "change_24h", "sentiment")


class Chunking:
    """How series are cut into parallel chunks (see :mod:`series`)."""

    def __init__(self, chunk_rows: int = S.DEFAULT_CHUNK_ROWS, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS):
        self.chunk_rows = chunk_rows
        self.bucket_seconds = bucket_seconds


DEFAULT_CHUNKING = Chunking()


def _numbered(ticks: DataFrame, halo: int, chunking: Chunking | None, order=S.SERIES_ORDER, offsets=None) -> DataFrame:
    c = chunking or DEFAULT_CHUNKING
    return S.numbered_series(ticks, halo, c.chunk_rows, c.bucket_seconds, order, offsets)


def _frame(lo: int, hi: int = 0, order=S.SERIES_ORDER):
    return S.chunk_window(order).rowsBetween(lo, hi)


# ---------------------------------------------------------------- columns


def moving_average_columns(windows: Sequence[int] = (7, 20, 50), order=S.SERIES_ORDER) -> dict:
    """``ma_N``: mean price of the last N ticks, partial frames from tick 1."""
    return {f"ma_{n}": F.avg("price").over(_frame(1 - n, 0, order)) for n in windows}


def change_columns(order=S.SERIES_ORDER) -> dict:
    """``delta`` and ``pct_change`` (a fraction) against the previous tick."""
    prev = F.lag("price").over(S.chunk_window(order))
    delta = F.col("price") - prev
    return {"delta": delta, "pct_change": F.try_divide(delta, prev)}


def rsi_column(period: int = 14, order=S.SERIES_ORDER):
    """Relative strength index from plain means of gains and losses.

    The first tick counts as a zero move; values start at tick ``period``.
    No losses with some gain gives 100; a flat window gives null.
    """
    w = S.chunk_window(order)
    d = F.coalesce(F.col("price") - F.lag("price").over(w), F.lit(0.0))
    # The move itself is materialised by the caller as `_d`.
    gain = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(_frame(1 - period, 0, order))
    loss = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(_frame(1 - period, 0, order))
    rsi = (
        F.when(F.col("n") < period, F.lit(None).cast("double"))
        .when(loss == 0, F.when(gain > 0, F.lit(100.0)))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    )
    return d, rsi


def bollinger_columns(period: int = 20, k: float = 2.0, order=S.SERIES_ORDER) -> dict:
    """Mean of the last ``period`` ticks and ± ``k`` sample standard deviations."""
    fr = _frame(1 - period, 0, order)
    mid = F.avg("price").over(fr)
    sd = F.stddev_samp("price").over(fr)
    ready = F.col("n") >= period
    return {
        "bb_middle": F.when(ready, mid),
        "bb_upper": F.when(ready, mid + F.lit(k) * sd),
        "bb_lower": F.when(ready, mid - F.lit(k) * sd),
    }


# ---------------------------------------------------------------- operators


def moving_averages(ticks: DataFrame, windows: Sequence[int] = (7, 20, 50), chunking: Chunking | None = None) -> DataFrame:
    halo = max(max(windows) - 1, 0)
    df = _numbered(ticks, halo, chunking).withColumns(moving_average_columns(windows))
    return S.finish(df).select(*BASE_COLUMNS, *[f"ma_{n}" for n in windows])


def price_changes(ticks: DataFrame, chunking: Chunking | None = None, order=S.SERIES_ORDER) -> DataFrame:
    df = S.chunked_series(ticks, 1, *_chunk_args(chunking)).withColumns(change_columns(order))
    return S.finish(df)


def _chunk_args(chunking: Chunking | None):
    c = chunking or DEFAULT_CHUNKING
    return c.chunk_rows, c.bucket_seconds


def rsi(ticks: DataFrame, period: int = 14, chunking: Chunking | None = None) -> DataFrame:
    d, r = rsi_column(period)
    df = _numbered(ticks, period, chunking).withColumn("_d", d).withColumn("rsi", r)
    df = df.withColumn("rsi_signal", rsi_signal("rsi"))
    return S.finish(df).select(*BASE_COLUMNS, "rsi", "rsi_signal")


def bollinger(ticks: DataFrame, period: int = 20, k: float = 2.0, chunking: Chunking | None = None) -> DataFrame:
    df = _numbered(ticks, period - 1, chunking).withColumns(bollinger_columns(period, k))
    return S.finish(df).select(*BASE_COLUMNS, "bb_middle", "bb_upper", "bb_lower")


def volatility(ticks: DataFrame, period: int = 20, chunking: Chunking | None = None) -> DataFrame:
    """Sample standard deviation of the last ``period`` returns, once all are defined."""
    df = _numbered(ticks, period, chunking).withColumns(change_columns())
    vol = F.stddev_samp("pct_change").over(_frame(1 - period, 0))
    df = df.withColumn("volatility_20", F.when(F.col("n") >= period + 1, vol))
    return S.finish(df).select(*BASE_COLUMNS, "volatility_20")


def price_anomalies(ticks: DataFrame, period: int = 20, z: float = 3.0, chunking: Chunking | None = None) -> DataFrame:
    """Ticks more than ``z`` sample deviations from the mean of the ``period`` ticks before."""
    fr = _frame(-period, -1)
    df = (
        _numbered(ticks, period, chunking)
        .withColumn("mean_20", F.avg("price").over(fr))
        .withColumn("std_20", F.stddev_samp("price").over(fr))
    )
    df = S.finish(df).filter(
        (F.col("n") >= period + 1)
        & (F.col("std_20") > 0)
        & (F.abs(F.col("price") - F.col("mean_20")) > F.lit(z) * F.col("std_20"))
    )
    return df.withColumn("z", (F.col("price") - F.col("mean_20")) / F.col("std_20")).select(
        *BASE_COLUMNS, "mean_20", "std_20", "z"
    )


def trade_alerts(ticks: DataFrame, period: int = 14, chunking: Chunking | None = None) -> DataFrame:
    """One row each time the RSI signal enters 'Overbought' or 'Oversold'."""
    d, r = rsi_column(period)
    w = S.chunk_window()
    df = (
        _numbered(ticks, period + 1, chunking)
        .withColumn("_d", d)
        .withColumn("rsi", r)
        .withColumn("rsi_signal", rsi_signal("rsi"))
        .withColumn("_prev", F.coalesce(F.lag("rsi_signal").over(w), F.lit("Neutral")))
    )
    df = S.finish(df).filter(F.col("rsi_signal").isin("Overbought", "Oversold") & (F.col("rsi_signal") != F.col("_prev")))
    return df.select(*BASE_COLUMNS, "rsi", "rsi_signal")


# ---------------------------------------------------------------- exponential averages


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def _ewm_run(x: np.ndarray, a: float, adjust: bool, carry):
    """One run of an exponential average continuing from ``carry``.

    Recursive: y1 = x1 (or continues from the carried y).  Adjusted: the
    weighted numerator and denominator are themselves recursive
    (num = b num + x, den = b den + 1), so both continue from the carry.
    Each is evaluated by pandas' compiled ``ewm(adjust=False)``.
    """
    if not adjust:
        if carry is None:
            y = pd.Series(x).ewm(alpha=a, adjust=False).mean().to_numpy()
        else:
            y = pd.Series(np.concatenate(([carry], x))).ewm(alpha=a, adjust=False).mean().to_numpy()[1:]
        return y, y[-1]
    num0, den0 = carry if carry is not None else (0.0, 0.0)
    num = pd.Series(np.concatenate(([a * num0], x))).ewm(alpha=a, adjust=False).mean().to_numpy()[1:] / a
    den = pd.Series(np.concatenate(([a * den0], np.ones(len(x))))).ewm(alpha=a, adjust=False).mean().to_numpy()[1:] / a
    return num / den, (num[-1], den[-1])


#: Position and averages of a series at a tick from which they are to go on.
KNOWN_COLUMNS = ("known_n", "known_fast", "known_slow", "known_signal")


def _known_state(pdf: pd.DataFrame, row: int, spans, signal_span: int, adjust: bool) -> dict:
    """What the recurrences carry after a row whose averages are known."""
    n, *values = (float(pdf[c].iat[row]) for c in KNOWN_COLUMNS)
    state = {}
    for name, span, value in zip((*spans, "signal"), (*spans, signal_span), values):
        weight = (1 - (1 - _alpha(span)) ** n) / _alpha(span)
        state[name] = (value * weight, weight) if adjust else value
    return state


def _ema_function(spans, adjust, with_macd, signal_span, out_columns):

    def compute(batches):
        carry_key, carry = None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            coin = pdf["coin"].to_numpy()
            chunk = pdf["chunk"].to_numpy()
            price = pdf["price"].to_numpy(dtype="float64")
            starts = np.flatnonzero(np.r_[True, (coin[1:] != coin[:-1]) | (chunk[1:] != chunk[:-1])])
            ends = np.r_[starts[1:], len(pdf)]
            cols = {f"ema_{s}": np.empty(len(pdf)) for s in spans}
            if with_macd:
                cols.update({c: np.empty(len(pdf)) for c in ("macd", "macd_signal", "macd_histogram")})
            for lo, hi in zip(starts, ends):
                key = (coin[lo], chunk[lo])
                state = carry if key == carry_key else {}
                if "known_n" in pdf:
                    known = np.flatnonzero(pdf["known_n"].iloc[lo:hi].notna().to_numpy())
                    if len(known):
                        # Rows up to here only warm up the windows.
                        state = _known_state(pdf, lo + known[-1], spans, signal_span, adjust)
                        for c in cols.values():
                            c[lo : lo + known[-1] + 1] = np.nan
                        lo += known[-1] + 1
                        if lo == hi:
                            carry_key, carry = key, state
                            continue
                new_state = {}
                x = price[lo:hi]
                emas = {}
                for s in spans:
                    emas[s], new_state[s] = _ewm_run(x, _alpha(s), adjust, state.get(s))
                    cols[f"ema_{s}"][lo:hi] = emas[s]
                if with_macd:
                    fast, slow = spans
                    line = emas[fast] - emas[slow]
                    sig, new_state["signal"] = _ewm_run(line, _alpha(signal_span), adjust, state.get("signal"))
                    cols["macd"][lo:hi] = line
                    cols["macd_signal"][lo:hi] = sig
                    cols["macd_histogram"][lo:hi] = line - sig
                carry_key, carry = key, new_state
            out = pdf.assign(**cols)
            yield out.loc[~out["is_halo"].to_numpy(), list(out_columns)]

    return compute


def _with_ema(
    chunked: DataFrame,
    spans=(12, 26),
    adjust: bool = False,
    with_macd: bool = False,
    signal_span: int = 9,
    order=S.SERIES_ORDER,
    clustered: bool = False,
) -> DataFrame:
    """Add EMA (and MACD) columns; halo rows are used for warm-up and dropped.

    Rows are clustered by (coin, chunk) and sorted in series order within
    each partition (a window step before this one already did both, so the
    planner adds no exchange or sort then), and ``mapInPandas`` runs the
    recurrences over each partition's Arrow batches, carrying the state when
    a chunk continues into the next batch.
    """
    keep = [c for c in chunked.columns if c not in S.INTERNAL or c == "coin_rows"]
    new = [f"ema_{s}" for s in spans] + (["macd", "macd_signal", "macd_histogram"] if with_macd else [])
    fields = [f for f in chunked.schema.fields if f.name in keep] + [T.StructField(c, T.DoubleType()) for c in new]
    schema = T.StructType(fields)
    fn = _ema_function(spans, adjust, with_macd, signal_span, [f.name for f in fields])
    rows = chunked if clustered else chunked.repartition("coin", "chunk")
    return rows.sortWithinPartitions("coin", "chunk", *order).mapInPandas(fn, schema)


def ema(ticks: DataFrame, spans=(12, 26), adjust: bool = False, chunking: Chunking | None = None) -> DataFrame:
    """Exponential moving averages of price.

    ``adjust=False``: y1 = x1, yn = (1 - a) y(n-1) + a xn with a = 2 / (span + 1).
    ``adjust=True``: yn = sum (1 - a)^i x(n-i) / sum (1 - a)^i over all ticks so far.
    """
    chunked = S.chunked_series(ticks.select(*BASE_COLUMNS), S.ema_halo(max(spans)), *_chunk_args(chunking))
    return _with_ema(chunked, spans, adjust).select(*BASE_COLUMNS, *[f"ema_{s}" for s in spans])


def macd(
    ticks: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    adjust: bool = False,
    chunking: Chunking | None = None,
) -> DataFrame:
    """MACD line (fast EMA - slow EMA), its EMA signal and their difference."""
    chunked = S.chunked_series(ticks.select(*BASE_COLUMNS), S.ema_halo(max(fast, slow), signal), *_chunk_args(chunking))
    out = _with_ema(chunked, (fast, slow), adjust, True, signal)
    return out.select(*BASE_COLUMNS, "macd", "macd_signal", "macd_histogram")


INDICATOR_COLUMNS = (
    "ma_7",
    "ma_20",
    "ma_50",
    "rsi",
    "bb_middle",
    "bb_upper",
    "bb_lower",
    "macd",
    "macd_signal",
    "macd_histogram",
)


def technical_indicators(
    ticks: DataFrame,
    adjust: bool = False,
    min_rows: int = 20,
    with_metrics: bool = False,
    chunking: Chunking | None = None,
    offsets: DataFrame | None = None,
    warm: str | None = None,
    known: bool = False,
    with_state: bool = False,
) -> DataFrame:
    """Moving averages, RSI, Bollinger bands and MACD in one pass.

    A coin with fewer than ``min_rows`` ticks in total gets null indicators on
    every row; ``min_rows=0`` disables the gate.  ``adjust`` picks the MACD
    flavour (recursive or bias-adjusted averages).

    For a series that continues earlier ticks, ``offsets`` gives each coin's
    count of ticks before the given rows, and ``warm`` names a boolean column
    marking given rows that only warm up the windows and averages; those rows
    are not returned.  With ``known``, :data:`KNOWN_COLUMNS` hold, on a coin's last
    warm-up row, the averages to go on from.  ``with_state`` adds what a later
    call needs for that: the position ``n`` and both averages.
    """
    cols = list(BASE_COLUMNS) + (list(METRIC_COLUMNS) if with_metrics else [])
    d, r = rsi_column(14)
    source = ticks.select(*cols, *([warm] if warm else []), *(KNOWN_COLUMNS if known else []))
    df = (
        _numbered(source, S.EMA_HALO, chunking, offsets=offsets)
        .withColumns(moving_average_columns())
        .withColumn("_d", d)
        .withColumn("rsi", r)
        .withColumns(bollinger_columns())
        .drop("_d")
    )
    df = _with_ema(df, (12, 26), adjust, True, 9, clustered=True)
    if warm:
        df = df.filter(~F.col(warm))
    gate = F.col("coin_rows") >= F.lit(min_rows)
    state = ("n", "ema_12", "ema_26") if with_state else ()
    return df.select(*cols, *[F.when(gate, F.col(c)).alias(c) for c in INDICATOR_COLUMNS], *state)


# ---------------------------------------------------------------- per-coin summaries


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Last tick per coin by (timestamp, seq): its price, timestamp and seq."""
    key = order_key()
    return ticks.groupBy("coin").agg(
        F.max_by("price", key).alias("price"), F.max("timestamp").alias("timestamp"), F.max_by("seq", key).alias("seq")
    )


def order_key() -> Column:
    """(timestamp, seq) as one fixed-width number, so aggregates on it can hash instead of sorting all ticks."""
    micros = F.unix_micros("timestamp").cast("decimal(17,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)")
    return (micros + F.col("seq").cast("decimal(19,0)")).cast("decimal(38,0)")


def coin_overview(ticks: DataFrame, recent: int = 24, period: int = 14, min_rows: int = 20) -> DataFrame:
    """Headline figures per coin from its last ``recent + 1`` ticks.

    Only the newest ticks of each coin are needed, so a per-coin top-k
    (limited before the shuffle) replaces a pass over the whole series.
    """
    keep = max(recent, period + 1) + 1
    w = Window.partitionBy("coin").orderBy(F.desc("timestamp"), F.desc("seq"))
    tail = ticks.select("coin", "timestamp", "seq", "price").withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= keep
    )
    older = F.lead("price").over(Window.partitionBy("coin").orderBy("_r"))
    tail = tail.withColumn("_d", F.col("price") - older)
    in_rsi = F.col("_r") <= period
    agg = tail.groupBy("coin").agg(
        F.min_by("price", "_r").alias("latest_price"),
        F.max(F.when(F.col("_r") == 2, F.col("price"))).alias("_prev"),
        F.max(F.when(F.col("_r") <= recent, F.col("price"))).alias("_high"),
        F.min(F.when(F.col("_r") <= recent, F.col("price"))).alias("_low"),
        F.avg(F.when(in_rsi, F.greatest(F.col("_d"), F.lit(0.0)))).alias("_g"),
        F.avg(F.when(in_rsi, F.greatest(-F.col("_d"), F.lit(0.0)))).alias("_l"),
    )
    counts = ticks.groupBy("coin").agg(F.count(F.lit(1)).alias("_rows"))
    g, lo = F.col("_g"), F.col("_l")
    rsi = (
        F.when(F.col("_rows") < min_rows, F.lit(None).cast("double"))
        .when(lo == 0, F.when(g > 0, F.lit(100.0)))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
    )
    single = F.col("_prev").isNull()
    change = F.col("latest_price") - F.col("_prev")
    return (
        agg.join(counts, "coin")
        .select(
            "coin",
            "latest_price",
            F.when(single, F.lit(0.0)).otherwise(change).alias("price_change"),
            F.when(single, F.lit(0.0)).otherwise(change / F.col("_prev") * F.lit(100.0)).alias("change_pct"),
            F.when(~single, F.col("_high")).alias("high_recent"),
            F.when(~single, F.col("_low")).alias("low_recent"),
            rsi.alias("rsi"),
        )
        .withColumn("rsi_signal", rsi_signal("rsi"))
    )


def latest_change(ticks: DataFrame) -> DataFrame:
    """Per coin: last price, its change from the previous tick and that change in percent (0.0 for one tick)."""
    return coin_overview(ticks).select("coin", "latest_price", "price_change", "change_pct")


def recent_high_low(ticks: DataFrame, n: int = 24) -> DataFrame:
    """Per coin: highest and lowest price of the last ``n`` ticks (all if fewer); null for a single tick."""
    return coin_overview(ticks, recent=n).select("coin", "high_recent", "low_recent")
