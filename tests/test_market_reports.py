import datetime as dt

import pytest

from ticklake.operators.feed_quality import feed_quality_report, rejected_messages
from ticklake.operators.market_cap import total_market_cap
from ticklake.operators.signals import signal_performance
from ticklake.plans import feeds, market

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_market_cap_carries_last_values(spark):
    rows = [
        ("btc", hours(0.5), 1, 1.0, 100.0), (" BTC ", hours(0.5), 2, 1.0, 300.0), ("ada", hours(2), 3, 1.0, 500.0), ("sol", hours(2.5), 4, 1.0, 500.0),
        ("btc", hours(5.9), 5, 1.0, 700.0), ("btc", hours(5.1), 6, 1.0, 9.0), ("ada", hours(3), 7, 1.0, 0.0), ("ada", hours(9), 8, -1.0, 1.0), (None, hours(9), 9, 1.0, 1.0),
    ]
    ticks = spark.createDataFrame(rows, "coin string, timestamp timestamp, seq long, price double, market_cap double")
    found = {r.hour_start: (r.total_market_cap, r.coins, r.top_coin, r.top_share) for r in total_market_cap(ticks).collect()}
    wanted = [(300, 1, "btc", 100)] * 2 + [(1300, 3, "ada", 500 / 13)] * 3 + [(1700, 3, "btc", 700 / 17)]
    assert found == {hours(i).replace(tzinfo=None): (w[0], w[1], w[2], pytest.approx(w[3])) for i, w in enumerate(wanted)}
    assert total_market_cap(ticks.limit(0)).count() == 0


def test_market_cap_equals_a_plain_walk(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/price_ticks.parquet").where("coin is not null and timestamp is not null and price > 0 and market_cap > 0 and not isnan(price) and not isnan(market_cap)")
    rows = rows.selectExpr("unix_seconds(timestamp) div 3600 h", "lower(trim(coin)) coin", "market_cap", "timestamp", "seq").orderBy("timestamp", "seq").collect()
    last, wanted, i = {}, {}, 0
    for h in range(rows[0].h, rows[-1].h + 1):
        while i < len(rows) and rows[i].h == h:
            last[rows[i].coin] = rows[i].market_cap
            i += 1
        wanted[h] = (sum(last.values()), len(last), min(last, key=lambda c: (-last[c], c)))
    found = {r.h: (r.total_market_cap, r.coins, r.top_coin) for r in market.total_market_cap(spark, sf001).selectExpr("unix_seconds(hour_start) div 3600 h", "*").collect()}
    assert found == {h: (pytest.approx(t), n, top) for h, (t, n, top) in wanted.items()}


def test_alerts_are_judged_by_the_first_later_tick(spark):
    alerts = [("btc", "Oversold", 100.0, hours(0)), ("btc", "Oversold", 100.0, hours(1)), ("btc", "Oversold", 100.0, hours(40)), ("btc", "Overbought", 100.0, hours(0)), ("ada", "Overbought", 1.0, hours(0))]
    ticks = [("btc", hours(23.9), 1, 1.0), ("btc", hours(24), 3, 500.0), ("btc", hours(24), 2, 110.0), ("btc", hours(30), 4, 100.0), ("ada", hours(2), 5, 9.0)]
    found = signal_performance(
        spark.createDataFrame(alerts, "coin string, rsi_signal string, price double, timestamp timestamp"),
        spark.createDataFrame(ticks, "coin string, timestamp timestamp, seq long, price double"),
    ).collect()
    assert {(r.coin, r.rsi_signal): tuple(r)[2:] for r in found} == {
        ("btc", "Oversold"): (3, 2, pytest.approx(0.05), 0.5),  # 10 % up, then unchanged
        ("btc", "Overbought"): (1, 1, pytest.approx(0.1), 0.0),
        ("ada", "Overbought"): (1, 0, None, None),
    }


def test_each_message_has_one_reason(spark):
    # The messages are made up for the test, broken ones included.
    good = b'{"coin":"btc","price":1.5}'
    values = [
        (good, 1, "accepted"), (good, 2, "accepted"), (good, 2, "accepted"), (b'{"price":1}', 3, "accepted"), (b'{"coin":"btc"}', 4, "no_price"),
        (b'{"price":"2"}', 5, "no_price"), (b'{"price":NaN}', 6, "bad_price"), (b'{"price":-1.0}', 7, "bad_price"), (b'{"price":1', 8, "unreadable"),
        (b'{"price":1} {"price":2}', 9, "unreadable"), (b"", 10, "unreadable"), (None, 11, "unreadable"),
    ]
    rows = [(v, "t", 0, i, hours(30 * (i > 1))) for v, i, _ in values]
    topic = spark.createDataFrame(rows, "value binary, topic string, topic_partition int, msg_offset long, published_at timestamp")
    found = {(r.date.day, r.status): (r.messages, r.replays) for r in feed_quality_report(topic).collect()}
    assert found == {(1, "accepted"): (1, 0), (2, "accepted"): (3, 2), (2, "no_price"): (2, 0), (2, "bad_price"): (2, 0), (2, "unreadable"): (4, 0)}
    assert {(r.msg_offset, r.status, r.value) for r in rejected_messages(topic).collect()} == {(i, s, v) for v, i, s in values if s != "accepted"}


def test_report_covers_the_topic(spark, sf001, tmp_path):
    report = feeds.feed_quality_report(spark, sf001, str(tmp_path / "quarantine")).groupBy("status").sum("messages").collect()
    counts = dict(map(tuple, report))
    topic = spark.read.parquet(f"{sf001}/tick_messages.parquet")
    assert sum(counts.values()) == topic.count()
    from ticklake.streaming.ticks import clean_message_stream

    assert counts["accepted"] == clean_message_stream(topic).count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == sum(n for s, n in counts.items() if s != "accepted")
