"""Cutting series into small chunks (with halo rows) changes no indicator value."""

import datetime as dt

import pandas as pd
import pytest

from ticklake.operators import indicators as I
from ticklake.operators import reports
from ticklake.operators.cleaning import series_ticks
from ticklake.sources.tables import price_ticks

TINY = I.Chunking(chunk_rows=7, bucket_seconds=60)
FEW_ROWS_PER_BUCKET = I.Chunking(chunk_rows=13, bucket_seconds=1)


@pytest.fixture(scope="module")
def ticks(spark, sf0001):
    return series_ticks(price_ticks(spark, sf0001)).select(
        "seq", "coin", "timestamp", "price", "market_cap", "vol_24h", "change_24h", "sentiment"
    ).cache()


def _same(a, b, key="seq"):
    pa = a.toPandas().sort_values(key).reset_index(drop=True)
    pb = b.toPandas().sort_values(key).reset_index(drop=True)
    assert list(pa.columns) == list(pb.columns)
    assert len(pa) == len(pb)
    pd.testing.assert_frame_equal(pa, pb, check_exact=False, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("chunking", [TINY, FEW_ROWS_PER_BUCKET])
def test_window_indicators_do_not_depend_on_chunking(ticks, chunking):
    base = ticks.select(*I.BASE_COLUMNS)
    _same(I.moving_averages(base), I.moving_averages(base, chunking=chunking))
    _same(I.rsi(base), I.rsi(base, chunking=chunking))
    _same(I.bollinger(base), I.bollinger(base, chunking=chunking))
    _same(I.volatility(base), I.volatility(base, chunking=chunking))
    _same(I.price_anomalies(base), I.price_anomalies(base, chunking=chunking))
    _same(I.trade_alerts(base), I.trade_alerts(base, chunking=chunking))
    _same(I.price_changes(base), I.price_changes(base, chunking=chunking))


def test_exponential_averages_do_not_depend_on_chunking(ticks):
    _same(I.macd(ticks, adjust=False), I.macd(ticks, adjust=False, chunking=TINY))
    _same(I.macd(ticks, adjust=True), I.macd(ticks, adjust=True, chunking=TINY))
    _same(
        I.technical_indicators(ticks, adjust=True, with_metrics=True),
        I.technical_indicators(ticks, adjust=True, with_metrics=True, chunking=TINY),
    )


def test_reports_do_not_depend_on_chunking(ticks):
    a = reports.sentiment_price_corr(ticks).first()[0]
    b = reports.sentiment_price_corr(ticks, chunking=TINY).first()[0]
    assert a == pytest.approx(b, rel=1e-12)


def _series(spark, prices, coin="c", start=dt.datetime(2026, 3, 1)):
    rows = [(i + 1, coin, start + dt.timedelta(minutes=i), float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "seq long, coin string, timestamp timestamp, price double")


def test_known_indicator_values(spark):
    # Made-up series (rising, falling, alternating, flat, short) with hand-derived values.
    rising = _series(spark, range(1, 21))
    r = I.technical_indicators(rising.withColumns({m: rising.price * 0 for m in I.METRIC_COLUMNS}), adjust=False, with_metrics=True)
    r = r.orderBy("seq").toPandas()
    assert r.loc[0, "macd"] == 0 and pd.isna(r.loc[0, "rsi"]) and pd.isna(r.loc[0, "bb_middle"])
    assert r.loc[1, "macd"] == pytest.approx(0.079772, abs=1e-6)
    assert r.loc[1, "macd_signal"] == pytest.approx(0.015954, abs=1e-6)
    assert pd.isna(r.loc[12, "rsi"]) and r.loc[13, "rsi"] == 100.0
    assert pd.isna(r.loc[18, "bb_upper"])
    assert r.loc[19, "ma_7"] == 17.0 and r.loc[19, "ma_20"] == 10.5 and r.loc[19, "ma_50"] == 10.5
    assert r.loc[19, "bb_upper"] == pytest.approx(22.332160, abs=1e-6)
    assert r.loc[19, "bb_lower"] == pytest.approx(-1.332160, abs=1e-6)
    adj = I.macd(rising, adjust=True).orderBy("seq").toPandas()
    assert adj.loc[1, "macd"] == pytest.approx(0.022436, abs=1e-6)
    assert adj.loc[1, "macd_signal"] == pytest.approx(0.012464, abs=1e-6)

    falling = I.rsi(_series(spark, range(20, 0, -1))).orderBy("seq").toPandas()
    assert falling.loc[13, "rsi"] == 0.0 and falling.loc[13, "rsi_signal"] == "Oversold"
    alternating = I.rsi(_series(spark, [10 + (i % 2) for i in range(20)])).orderBy("seq").toPandas()
    assert alternating.loc[13, "rsi"] == pytest.approx(53.846154, abs=1e-6)
    assert alternating.loc[14, "rsi"] == pytest.approx(50.0)
    flat = _series(spark, [5] * 20)
    f = I.technical_indicators(flat.withColumns({m: flat.price * 0 for m in I.METRIC_COLUMNS}), with_metrics=True)
    f = f.orderBy("seq").toPandas()
    assert pd.isna(f.loc[19, "rsi"]) and f.loc[19, "bb_upper"] == 5 and f.loc[19, "bb_lower"] == 5 and f.loc[19, "macd"] == 0
    short = _series(spark, range(1, 20))
    s = I.technical_indicators(short.withColumns({m: short.price * 0 for m in I.METRIC_COLUMNS}), with_metrics=True).toPandas()
    assert s[list(I.INDICATOR_COLUMNS)].isna().all().all()


def test_ties_and_duplicates_follow_seq(spark):
    # Made-up ticks: two rows share a timestamp, one row repeats another's values.
    t = dt.datetime(2026, 3, 1)
    rows = [(3, "c", t, 2.0), (1, "c", t, 1.0), (2, "c", t + dt.timedelta(seconds=1), 4.0), (4, "c", t + dt.timedelta(seconds=1), 4.0)]
    df = spark.createDataFrame(rows, "seq long, coin string, timestamp timestamp, price double")
    out = I.price_changes(df).orderBy("timestamp", "seq").toPandas()
    assert out["seq"].tolist() == [1, 3, 2, 4]
    assert pd.isna(out.loc[0, "delta"]) and out.loc[1, "delta"] == 1.0 and out.loc[2, "pct_change"] == 1.0
    assert out.loc[3, "delta"] == 0.0


def test_recurrences_continue_across_arrow_batches(spark, ticks):
    expected = I.macd(ticks, adjust=True).toPandas()
    expected_rec = I.ema(ticks, adjust=False).toPandas()
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = I.macd(ticks, adjust=True).toPandas()
        got_rec = I.ema(ticks, adjust=False).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    # Carrying the state re-associates a few floating-point operations, so
    # values agree to rounding rather than bit for bit.
    for a, b in ((got, expected), (got_rec, expected_rec)):
        a = a.sort_values("seq").reset_index(drop=True)
        b = b.sort_values("seq").reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9, atol=1e-9)


def test_latest_change_and_recent_high_low(spark):
    # Made-up series: one coin with 30 ticks, one with a single tick.
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i + 1, "a", t0 + dt.timedelta(minutes=i), float(100 + i)) for i in range(30)] + [(99, "b", t0, 5.0)]
    df = spark.createDataFrame(rows, "seq long, coin string, timestamp timestamp, price double")
    change = {r.coin: r for r in I.latest_change(df).collect()}
    assert change["a"].latest_price == 129.0 and change["a"].price_change == 1.0
    assert change["a"].change_pct == pytest.approx(100.0 / 128.0)
    assert change["b"].price_change == 0.0 and change["b"].change_pct == 0.0
    hl = {r.coin: r for r in I.recent_high_low(df, n=24).collect()}
    assert (hl["a"].high_recent, hl["a"].low_recent) == (129.0, 106.0)
    assert hl["b"].high_recent is None and hl["b"].low_recent is None


def test_ticks_find_their_chunks_without_being_moved(spark):
    from ticklake.operators.series import chunked_series

    # Made-up ticks, a minute apart.
    ticks = spark.range(300).selectExpr("id seq", "concat('c', id % 2) coin", "timestamp_seconds(id * 60) timestamp", "1.0D price")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if the tables were too large to be sent around unasked
    try:
        chunks = chunked_series(ticks, halo=5, chunk_rows=40)
        assert "SortMergeJoin" not in chunks._jdf.queryExecution().executedPlan().toString()
        sizes = {(r.coin, r.chunk, r.is_halo): r["count"] for r in chunks.groupBy("coin", "chunk", "is_halo").count().collect()}
    finally:
        spark.conf.set(name, before)
    assert sizes == {(c, n, halo): 5 if halo else 40 if n < 3 else 30 for c in ("c0", "c1") for n in range(4) for halo in (False, True) if n or not halo}
