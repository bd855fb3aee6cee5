"""Tick message codec: parse rules on odd messages and an exact round trip."""

import datetime as dt
import json
import math

import pytest

from ticklake.schemas import TICK_FIELDS
from ticklake.sources import messages
from ticklake.sources.tables import price_ticks

# Made-up messages covering the dirt a tick topic carries.
ODD = [
    '{"coin": "a", "price": 1.5, "market_cap": 2, "vol_24h": null, "change_24h": NaN, "sentiment": 0.1, "timestamp": "2026-03-01T00:49:05Z"}',
    '{"coin": "b", "price": "12.5", "timestamp": "2026-03-01T01:00:00.123456+02:00", "extra": {"k": [1, 2, 3]}}',
    '{"coin": "c", "price": -1.0, "timestamp": "not a time"}',
    '{"coin": "d", "price": 1.0, "mark',
    "plain text",
    "[1, 2]",
    '{"COIN": "e", "price": 2.0}',
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(bytearray(m.encode()),) for m in ODD], "value binary")
    rows = messages.parse_ticks(df).collect()
    assert len(rows) == len(ODD)
    a, b, c, d, e, f, g = rows
    assert a.coin == "a" and a.price == 1.5 and a.market_cap == 2.0 and a.vol_24h is None
    assert math.isnan(a.change_24h) and a.timestamp == dt.datetime(2026, 3, 1, 0, 49, 5)
    assert b.coin == "b" and b.price is None and b.timestamp == dt.datetime(2026, 2, 28, 23, 0, 0, 123456)
    assert c.price == -1.0 and c.timestamp is None
    for r in (d, e, f):
        assert all(getattr(r, k) is None for k in TICK_FIELDS)
    assert g.coin is None and g.price == 2.0


def test_encode_then_parse_gives_the_same_values(spark, sf0001):
    ticks = price_ticks(spark, sf0001)
    back = messages.parse_ticks(messages.encode_messages(ticks, keep=("seq",)), keep=("seq",))
    original = {r.seq: r for r in ticks.collect()}
    parsed = {r.seq: r for r in back.collect()}
    assert original.keys() == parsed.keys()
    for seq, row in original.items():
        for f in TICK_FIELDS:
            x, y = row[f], parsed[seq][f]
            both_nan = isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)
            assert x == y or both_nan, (seq, f, x, y)


def test_encoded_json_has_all_keys(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan"), None, None, None, None, dt.datetime(2026, 3, 1, 0, 0, 0, 5))],
        "seq long, coin string, price double, market_cap double, vol_24h double, change_24h double, sentiment double, timestamp timestamp",
    )
    text = bytes(messages.encode_messages(df).first().value).decode()
    assert set(json.loads(text)) == set(TICK_FIELDS)
    assert '"price":NaN' in text
    assert json.loads(text)["timestamp"] == "2026-03-01T00:00:00.000005+00:00"


def test_cleaning_parses_each_text_once(spark):
    from ticklake.sources.history import parse_history_lines
    from ticklake.streaming.ticks import clean_message_stream

    def mentions(frame, function):
        return frame._jdf.queryExecution().optimizedPlan().toString().count(function)

    # Made-up lines; the filter on prices must not bring parsing of its own.
    lines = spark.range(3).selectExpr("if(id < 2, 'a.csv', 'b.json') file_name", "int(id) + 1 line_no", "string(id) line")
    assert mentions(clean_message_stream(lines.selectExpr("binary(line) value")), "from_json(") == 1
    cleaned = clean_message_stream(messages.encode_messages(parse_history_lines(lines)))
    # A CSV file's header and its lines; a JSON file's lines and the messages of all lines.
    assert mentions(cleaned, "split(") == 2 and mentions(cleaned, "from_json(") == 2
