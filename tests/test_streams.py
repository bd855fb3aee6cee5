"""Stream jobs on made-up inputs: restarts add nothing twice, folders are read by the rules."""

import datetime as dt
import json
import os
import tempfile

from ticklake.plans import ingest
from ticklake.schemas import MESSAGES
from ticklake.streaming import producer
from ticklake.streaming import ticks as stream


def _messages(spark, texts, offset0):
    t = dt.datetime(2026, 3, 1)
    rows = [(bytearray(x.encode()), "ticks", 0, offset0 + i, t) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGES)


def test_tick_stream_restart_writes_each_message_once(spark):
    # Made-up tick messages: valid, bad price, replayed value, late tick, non-JSON.
    wave1 = [
        '{"coin": "a", "price": 1.0, "timestamp": "2026-03-02T00:00:00Z"}',
        '{"coin": "a", "price": -1.0, "timestamp": "2026-03-02T00:01:00Z"}',
        "not json",
    ]
    wave2 = [
        '{"coin": "a", "price": 1.0, "timestamp": "2026-03-02T00:00:00Z"}',
        '{"coin": "b", "price": 2.0, "market_cap": NaN, "timestamp": "2026-02-20T00:00:00+02:00"}',
    ]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, lake_path, checkpoint = (os.path.join(root, d) for d in ("landing", "lake", "checkpoint"))
    _messages(spark, wave1, 0).write.mode("append").parquet(landing)
    ingest.run_tick_stream(spark, landing, lake_path, checkpoint)
    assert ingest.read_lake(spark, lake_path).count() == 1
    ingest.run_tick_stream(spark, landing, lake_path, checkpoint)
    assert ingest.read_lake(spark, lake_path).count() == 1
    _messages(spark, wave2, 3).write.mode("append").parquet(landing)
    ingest.run_tick_stream(spark, landing, lake_path, checkpoint)
    rows = sorted(ingest.read_lake(spark, lake_path).collect(), key=lambda r: (r.coin, r.timestamp))
    assert [(r.coin, r.price) for r in rows] == [("a", 1.0), ("a", 1.0), ("b", 2.0)]
    late = rows[2]
    assert late.market_cap == 0.0 and late.timestamp == dt.datetime(2026, 2, 19, 22, 0) and str(late.date) == "2026-02-19"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_history_stream_reads_each_file_once_by_the_rules(spark):
    # Made-up history files: reordered CSV header, JSON lines, and files to skip.
    root = tempfile.mkdtemp(prefix="history-test-")
    folder, lake_path, checkpoint, copies = (os.path.join(root, d) for d in ("history", "lake", "checkpoint", "copies"))
    _write(os.path.join(folder, "a.csv"), "price,coin,timestamp\n1.5,x,2026-03-01T00:00:00Z\n-1,y,2026-03-01T00:00:00Z\n")
    _write(os.path.join(folder, "notes.txt"), "price,coin\n9,z\n")
    _write(os.path.join(folder, "old", "b.csv"), "coin,price\nq,9\n")
    _write(os.path.join(folder, "c.csv.bak"), "coin,price\nw,9\n")

    def run():
        q = stream.start_history_stream(stream.history_source(spark, folder, copies), lake_path, checkpoint, {"availableNow": True})
        stream.run_until_caught_up(q)
        return sorted((r.coin, r.price) for r in stream.read_batched_lake(spark, lake_path).collect())

    assert run() == [("x", 1.5)]
    _write(os.path.join(folder, "d.json"), '{"coin": "j", "price": 3}\n\n{"coin": "k", "price": null}\n')
    assert run() == [("j", 3.0), ("x", 1.5)]
    _write(os.path.join(folder, "_old.csv"), "coin,price\nh,7\n")
    assert run() == [("h", 7.0), ("j", 3.0), ("x", 1.5)]
    assert run() == [("h", 7.0), ("j", 3.0), ("x", 1.5)]


def test_settled_ticks_are_published_once_in_their_last_version(spark):
    # Made-up tick log: the first tick was revised by a late payload in the second batch.
    root = tempfile.mkdtemp(prefix="topic-test-")
    log, topic = os.path.join(root, "log"), os.path.join(root, "topic")
    noon, one = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, 13, tzinfo=dt.timezone.utc)
    for batch, rows in enumerate([[("a", 1.0, noon), ("a", 2.0, one)], [("a", 1.5, noon)]]):
        ticks = [(coin, price, 0.0, 0.0, 0.0, 0.0, time) for coin, price, time in rows]
        spark.createDataFrame(ticks, producer.TICKS).write.parquet(os.path.join(log, f"batch={batch}"))
    producer.publish_ticks(spark, log, topic, until=one)
    assert [json.loads(r.value)["price"] for r in spark.read.text(topic).collect()] == [1.5]
    producer.publish_ticks(spark, log, topic, since=one)
    assert sorted(json.loads(r.value)["price"] for r in spark.read.text(topic).collect()) == [1.5, 2.0]
