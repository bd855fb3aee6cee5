"""Inputs at the edge of the formats.  All values are made up for the tests."""

import datetime as dt
import math
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators.cleaning import trailing
from ticklake.operators.indicators import ema, latest_prices
from ticklake.operators.rollups import ohlc_bars
from ticklake.sources.history import read_history_csv, read_history_dir
from ticklake.sources.messages import parse_ticks
from ticklake.sources.payloads import flatten_posts, parse_market_quotes


def parsed(spark, *texts):
    rows = [(i, bytearray(t.encode())) for i, t in enumerate(texts)]
    return parse_ticks(spark.createDataFrame(rows, "msg_offset int, value binary"), ("msg_offset",)).orderBy("msg_offset").collect()


def test_wrong_json_types_are_null(spark):
    row = parsed(spark, '{"coin": 123, "price": "Infinity", "market_cap": "NaN", "vol_24h": NaN, "sentiment": 2}')[0]
    assert (row.coin, row.price, row.market_cap, row.sentiment) == (None, None, None, 2.0)
    assert math.isnan(row.vol_24h)


@pytest.mark.parametrize("text", ['{"price": 1} trailing', '{"price": 1} {"price": 2}', '{"price": 1}, {"price": 2}', "{'price': 1}", '[{"price": 1}]', '{"price": 1', ""])
def test_text_that_is_not_one_object_is_null(spark, text):
    assert parsed(spark, text)[0].price is None


def test_only_full_iso_times_are_times(spark):
    texts = ["2026-03-01T10:00:00+02:00", "12:30:00", "2026"]
    rows = parsed(spark, *[f'{{"timestamp": "{t}"}}' for t in texts], '{"timestamp": 2026}')
    assert [r.timestamp is not None for r in rows] == [True, False, False, False]


def test_market_quotes_need_numbers_in_one_object(spark):
    bodies = ['{"a": {"usd": 1}} x', '{"b": {"usd": "NaN"}}', '{"c": {"usd": 2}}', '{"error": "busy"}']
    rows = parse_market_quotes(spark.createDataFrame([(1, None, b) for b in bodies], "request_id long, cycle_ts timestamp, body string"))
    assert {r.coin: r.usd for r in rows.collect()} == {"b": None, "c": 2.0}


def test_history_reads_names_that_spark_hides_and_rejects_half_numbers(spark, tmp_path):
    (tmp_path / "_old.csv").write_text("coin,price\na,1\nb,12d\n")
    (tmp_path / ".x.json").write_text('{"coin": "c", "price": 3}\n{"coin": "j", "price": 1} junk\n')
    (tmp_path / "n.csv").write_text("coin,price\nd,4\n")
    rows = read_history_dir(spark, str(tmp_path)).collect()
    assert {(r.file_name, r.line_no): (r.coin, r.price) for r in rows} == {
        ("_old.csv", 2): ("a", 1.0),
        ("_old.csv", 3): ("b", None),
        (".x.json", 1): ("c", 3.0),
        (".x.json", 2): (None, None),
        ("n.csv", 2): ("d", 4.0),
    }


def test_files_of_one_name_keep_their_own_headers(spark, tmp_path):
    for folder, text in (("a", "coin,price\nx,1\n"), ("b", "price,coin\n2,y\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "t.csv").write_text(text)
    rows = read_history_csv(spark, [str(tmp_path / "a" / "t.csv"), str(tmp_path / "b" / "t.csv")]).collect()
    assert {(r.coin, r.price) for r in rows} == {("x", 1.0), ("y", 2.0)}


def test_trailing_ignores_the_machines_time_zone(spark):
    start = dt.datetime(2026, 3, 7, 12)
    hours = spark.range(40).select(F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("id") * 3600).alias("timestamp"))
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        found = trailing(hours, start + dt.timedelta(hours=39)).count(), trailing(hours).count()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert found == (25, 25)


@pytest.mark.parametrize("adjust", [False, True])
def test_long_averages_do_not_depend_on_chunks(spark, adjust):
    n, span = 24_000, 300
    ticks = spark.range(n).select(
        F.lit("a").alias("coin"), F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.col("id").alias("seq"), (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1.0).alias("price")
    )
    from ticklake.operators.indicators import Chunking

    split = ema(ticks, (span,), adjust, Chunking(chunk_rows=12_000)).orderBy("seq").toPandas()[f"ema_{span}"]
    prices = ticks.orderBy("seq").toPandas()["price"]
    pd.testing.assert_series_equal(split, prices.ewm(span=span, adjust=adjust).mean(), check_names=False, rtol=1e-9)


def test_bars_and_latest_price_by_hand(spark):
    rows = [("a", "2026-03-01 00:10:00", 1, 5.0), ("a", "2026-03-01 00:10:00", 2, 7.0), ("a", "2026-03-01 01:00:00", 0, 3.0)]
    ticks = spark.createDataFrame(rows, "coin string, timestamp string, seq long, price double").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    bars = {(r.timeframe, r.bar_start.hour): (r.open, r.high, r.low, r.close, r.ticks) for r in ohlc_bars(ticks).collect()}
    assert sorted(bars.values())[-1] == (5.0, 7.0, 5.0, 7.0, 2)
    assert sum(v == (5.0, 7.0, 3.0, 3.0, 3) for v in bars.values()) == 4
    assert latest_prices(ticks).first().price == 3.0


def test_listings_are_read_strictly(spark):
    # Bodies are made up for the test; only the first is one listing of well-formed posts.
    post = '{"data":{"id":"a","title":"t","permalink":"/p","created_utc":1.0}}'
    good = '{"data":{"children":[%s]}}'
    bodies = [good % post, good % post + " trailing", good % post * 2, good % '{"data":{"id":7,"title":5}}', good % '{"data":{"title":"no id"}}', "[]", "", None]
    rows = [(i, f"coin{i}", b) for i, b in enumerate(bodies)]
    listings = spark.createDataFrame(rows, "listing_id long, coin string, body string").selectExpr("*", "timestamp'2026-03-01' AS cycle_ts")
    assert [(r.coin, r.post_id, r.title, r.text) for r in flatten_posts(listings).collect()] == [("coin0", "a", "t", "")]
