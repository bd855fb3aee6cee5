"""Operators on a few rows each, with results worked out by hand.  All rows are made up."""

import datetime as dt

import pytest

from ticklake.operators import cleaning, quotes, reports, rollups, sentiment
from ticklake.sources.payloads import parse_exchange_quotes


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def naive(*args):
    return at(*args).replace(tzinfo=None)


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect() if columns else frame.collect()), key=str)


@pytest.fixture(scope="module")
def ticks(spark):
    values = [
        (1, "btc", at(9), 100.0, 1000.0),
        (2, "btc", at(10), 110.0, 3000.0),
        (3, "btc", at(10, 30), 130.0, 5000.0),
        (4, "ada", at(10), 2.0, 3000.0),
        (5, "ada", at(10, 59), 1.0, 5000.0),
        (6, "sol", at(8), 10.0, 9000.0),
        (7, "sol", at(11), 11.0, 1.0),
        (8, "BTC", at(11, 0, 2), 5.0, 0.0),
    ]
    frame = spark.createDataFrame(values, "seq long, coin string, timestamp timestamp, price double, market_cap double")
    return frame.selectExpr("*", "0D AS vol_24h", "0D AS change_24h", "price / 100 AS sentiment")


def test_selection_is_exact(ticks):
    assert rows(cleaning.select_coins(ticks, ["btc", "ada", "none"]), "seq") == [(1,), (2,), (3,), (4,), (5,)]
    assert rows(cleaning.select_coins(ticks, []), "seq") == []


def test_date_range_includes_both_ends(ticks):
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert rows(cleaning.between_dates(ticks, second, second), "seq") == [(8,)]
    assert cleaning.between_dates(ticks, first, second).count() == 8
    assert cleaning.between_dates(ticks, dt.date(2026, 3, 3), dt.date(2026, 3, 9)).count() == 0


def test_coins_are_listed_once_as_written(ticks):
    assert rows(reports.list_coins(ticks)) == [("BTC",), ("ada",), ("btc",), ("sol",)]


def test_top_coins_by_mean_market_cap(ticks):
    # Since 10:00: btc (3000 + 5000) / 2, ada the same, sol 1, BTC 0; equal means go by name.
    top = reports.top_by_market_cap(ticks, as_of=at(12), hours=2, k=3)
    assert rows(top, "rank", "coin", "avg_market_cap") == [(1, "ada", 4000.0), (2, "btc", 4000.0), (3, "sol", 1.0)]


def test_big_movers_compare_with_the_tick_before_the_period(ticks):
    # btc 110 -> 130 is 18 %, but its first tick of the period also rises, by exactly 10 % from 100; ada falls; sol 10 -> 11 is 10 %.
    assert rows(reports.big_movers(ticks, as_of=at(11), hours=1)) == [("btc", pytest.approx(20 / 110))]
    assert rows(reports.big_movers(ticks, as_of=at(11), hours=1, threshold=0.05)) == [("btc", pytest.approx(20 / 110)), ("sol", pytest.approx(0.1))]


def test_price_history_numbers_one_coin(ticks):
    assert rows(reports.price_history(ticks, "btc"), "rn", "seq", "price") == [(1, 1, 100.0), (2, 2, 110.0), (3, 3, 130.0)]


def test_market_cap_by_day(ticks):
    found = rows(rollups.market_cap_grid(ticks), "coin", "date", "avg_market_cap")
    first = dt.date(2026, 3, 1)
    assert found == [("BTC", dt.date(2026, 3, 2), 0.0), ("ada", first, 4000.0), ("btc", first, 3000.0), ("sol", first, 4500.5)]


def test_a_tick_on_the_hour_meets_two_windows(ticks):
    found = rows(rollups.ticks_with_hourly_average(ticks.where("coin = 'btc'")), "seq", "window_start_1h", "rolling_avg_1h")
    assert found == [(1, naive(9), 100.0), (2, naive(10), 120.0), (2, naive(9), 100.0), (3, naive(10), 120.0)]


def test_exchange_quotes_of_listed_markets(spark):
    symbols = spark.createDataFrame([("BTC/USDT", "btc"), ("BTC/EUR", "btc")], "symbol string, coin string")
    bodies = ['{"last": 5.5}', '{"last": null}', '{"last": "5"}', '{"error": 1}', "{", '{"last": 7}', '{"last": 8}', '{"last": 9}']
    markets = ["BTC/USDT"] * 5 + ["BTC/EUR", "btc/USDT", "XYZ/USDT"]
    payloads = spark.createDataFrame([(i, m, at(9), b) for i, (m, b) in enumerate(zip(markets, bodies))], "request_id long, symbol string, cycle_ts timestamp, body string")
    found = rows(parse_exchange_quotes(payloads, symbols), "request_id", "coin", "last")
    assert found == [(0, "btc", 5.5), (1, "btc", None), (2, "btc", None), (3, "btc", None), (4, "btc", None)]


def test_ticks_are_assembled_from_all_sources(spark):
    market = [("btc", at(9), 100.0, 7.0, 8.0, 9.0), ("ada", at(9), 0.0, 7.0, 8.0, 9.0), ("sol", at(9), None, 1.0, 2.0, 3.0)]
    exchange = [("btc", at(9), 102.0), ("btc", at(10), 103.0), ("sol", at(9), 5.0)]
    feeling = [("btc", at(9), 0.5), ("ada", at(9), 0.9)]
    found = quotes.assemble_ticks(
        spark.createDataFrame(market, "coin string, cycle_ts timestamp, usd double, usd_market_cap double, usd_24h_vol double, usd_24h_change double"),
        spark.createDataFrame(exchange, "coin string, cycle_ts timestamp, last double"),
        spark.createDataFrame(feeling, "coin string, cycle_ts timestamp, sentiment double"),
    )
    # ada has no valid quote, so no tick; btc at ten is known to the exchange alone.
    assert rows(found, "coin", "timestamp", "price", "market_cap", "vol_24h", "change_24h", "sentiment") == [
        ("btc", naive(10), 103.0, 0.0, 0.0, 0.0, 0.0),
        ("btc", naive(9), 101.0, 7.0, 8.0, 9.0, 0.5),
        ("sol", naive(9), 5.0, 1.0, 2.0, 3.0, 0.0),
    ]


def test_mean_sentiment_of_the_newest_posts(spark):
    posts = [("btc", "a", at(1), 0.9), ("btc", "b", at(2), 0.2), ("btc", "c", at(3), 0.4)]
    flat = spark.createDataFrame(posts, "coin string, post_id string, created timestamp, sentiment double")
    listed = [("btc", at(9), "a"), ("btc", at(9), "b"), ("btc", at(9), "b"), ("btc", at(9), "c"), ("btc", at(10), "a")]
    occurrences = spark.createDataFrame(listed, "coin string, cycle_ts timestamp, post_id string")
    cycles = spark.createDataFrame([("btc", at(9)), ("btc", at(10)), ("ada", at(9))], "coin string, cycle_ts timestamp")
    found = sentiment.coin_sentiment(occurrences, flat.drop("sentiment"), flat.drop("created"), cycles, n=2)
    assert rows(found) == [("ada", naive(9), 0.0, 0), ("btc", naive(10), 0.9, 1), ("btc", naive(9), pytest.approx(0.3), 2)]
