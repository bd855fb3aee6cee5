"""As-of pricing, payload parsing and display texts."""

import datetime as dt

import pandas as pd
import pytest

from ticklake.functions import labels
from ticklake.operators import quotes
from ticklake.operators.cleaning import series_ticks
from ticklake.sources import payloads


def test_market_quotes_and_consensus(spark):
    # Made-up stored payloads: good, error object, truncated, null entry, quoted number.
    t = dt.datetime(2026, 3, 1, 10, 0)
    bodies = spark.createDataFrame(
        [
            (1, t, '{"a": {"usd": 100, "usd_market_cap": 5}, "b": {}}'),
            (2, t, '{"status": {"error_code": 429}}'),
            (3, t, '{"error": "rate limited"}'),
            (4, t, '{"a": {"usd": 1'),
            (5, t, '{"a": {"usd": 1}, "b": null}'),
            (6, t, '{"c": {"usd": "7"}}'),
        ],
        "request_id long, cycle_ts timestamp, body string",
    )
    q = payloads.parse_market_quotes(bodies).toPandas().set_index(["request_id", "coin"]).sort_index()
    assert sorted(q.index) == [(1, "a"), (1, "b"), (2, "status"), (6, "c")]
    assert q.loc[(1, "a"), "usd"] == 100.0 and q.loc[(1, "a"), "usd_market_cap"] == 5.0
    assert q.loc[(1, "a"), "usd_24h_vol"] == 0.0 and pd.isna(q.loc[(1, "b"), "usd"]) and pd.isna(q.loc[(6, "c"), "usd"])

    ex = spark.createDataFrame(
        [(10, t, "A/USDT", "a", 102.0), (11, t, "A/USDT", "a", 0.0)],
        "request_id long, cycle_ts timestamp, symbol string, coin string, last double",
    )
    c = quotes.consensus_price(payloads.parse_market_quotes(bodies), ex).collect()
    assert [(r.coin, r.price, r.n_quotes) for r in c] == [("a", 101.0, 2)]


def test_display_texts(spark):
    # Made-up amounts and times, including rounding ties and fractions of a second.
    df = spark.createDataFrame(
        [(1234.5, 7.5, 0.125, dt.datetime(2026, 3, 1, 9, 5, 7)), (-1234.5, -3.2, 2.675, dt.datetime(2026, 3, 1, 23, 0, 0, 120000)), (0.0, 0.0, 0.0, dt.datetime(2026, 3, 1))],
        "v double, pct double, q double, ts timestamp",
    )
    rows = df.select(
        labels.signed_money("v").alias("m"),
        labels.signed_percent("pct").alias("p"),
        labels.profit_class("v").alias("c"),
        labels.money("q").alias("q2"),
        labels.clock_time("ts").alias("hms"),
        labels.iso_time("ts").alias("iso"),
        labels.epoch_seconds("ts").alias("e"),
    ).collect()
    assert [r.m for r in rows] == ["+$1,234.50", "$-1,234.50", "$0.00"]
    assert [r.p for r in rows] == ["+7.50%", "-3.20%", "+0.00%"]
    assert [r.c for r in rows] == ["profit", "loss", "neutral"]
    assert [r.q2 for r in rows] == ["0.12", "2.67", "0.00"]
    assert [r.hms for r in rows] == ["09:05:07", "23:00:00", "00:00:00"]
    assert [r.iso for r in rows] == ["2026-03-01T09:05:07+00:00", "2026-03-01T23:00:00.120000+00:00", "2026-03-01T00:00:00+00:00"]
    back = [dt.datetime.fromtimestamp(r.e, dt.timezone.utc).replace(tzinfo=None) for r in rows]
    assert back == [dt.datetime(2026, 3, 1, 9, 5, 7), dt.datetime(2026, 3, 1, 23, 0, 0, 120000), dt.datetime(2026, 3, 1)]


def test_excerpt_boundary(spark):
    df = spark.createDataFrame([("x" * 200,), ("é" * 201,)], "t string")
    out = [r.e for r in df.select(labels.excerpt("t").alias("e")).collect()]
    assert out == ["x" * 200, "é" * 200 + "..."]
