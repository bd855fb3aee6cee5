"""Tables of a stream: retried batches, merged folders, and indicators continued from a coin's state."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.operators import indicators as I
from ticklake.streaming import indicators as S
from ticklake.streaming.batch_store import BatchStore, newest
from ticklake.streaming.ticks import run_until_caught_up

VALUES = "key long, value long"


def _folders(root):
    return sum(d.startswith("batch=") for _, folders, _ in os.walk(root) for d in folders)


def test_folders_stay_few_and_retries_replace(spark, tmp_path):
    root = str(tmp_path / "store")
    store = BatchStore(spark, root, VALUES, newest("key"), merge_after=4)
    most = 0
    for i in range(50):
        if i % 8 == 0:  # an attempt that is then repeated
            store.write(spark.createDataFrame([(i % 7, -1)], VALUES).coalesce(1), i)
        store.write(spark.createDataFrame([(i % 7, i), (100 + i, i)], VALUES).coalesce(1), i)
        most = max(most, _folders(root))
    assert most <= 2 * 4 + 3
    expected = {**{i % 7: i for i in range(50)}, **{100 + i: i for i in range(50)}}
    for reader in (store, BatchStore(spark, root, VALUES, newest("key"))):
        rows = reader.read().collect()
        assert len(rows) == len(expected) and {r.key: r.value for r in rows} == expected


def test_nothing_written_yet_and_unfinished_folders(spark, tmp_path):
    root = str(tmp_path / "store")
    store = BatchStore(spark, root, VALUES)
    assert store.read().count() == 0
    store.write(spark.createDataFrame([(1, 1)], VALUES), 0)
    store.write(spark.createDataFrame([(2, 2)], VALUES), 1)
    os.remove(f"{root}/batch=1/_SUCCESS")
    assert [r.key for r in store.read().collect()] == [1]


@pytest.mark.parametrize("adjust", [False, True])
def test_stream_continues_from_state_and_recomputes_late_coins(spark, tmp_path, monkeypatch, adjust):
    # Made-up series: coin a in order, coin b with one late tick in the fifth batch, coin c only from the third batch on.
    t0 = dt.datetime(2026, 3, 1)
    ticks = [(i * 3 + k, coin, t0 + dt.timedelta(hours=i), float(100 + 9 * np.sin(i / 5 + k) + i % 4)) for i in range(120) for k, coin in enumerate("abc")]
    batches = [[r for r in ticks if r[0] // 60 == b and not (r[1] == "c" and b < 2) and r[0] != 31] for b in range(6)]
    batches[4].append(ticks[31])
    schema = "seq long, coin string, timestamp timestamp, price double"
    landing, paths = str(tmp_path / "landing"), [str(tmp_path / name) for name in ("store", "log", "checkpoint")]
    recomputed = []
    original = S.recompute_from_first_new

    def recompute(store, new, *rest):
        recomputed.append(sorted(r.coin for r in new.select("coin").distinct().collect()))
        return original(store, new, *rest)

    monkeypatch.setattr(S, "recompute_from_first_new", recompute)
    for batch in batches:
        spark.createDataFrame(batch, schema).withColumns({m: F.lit(0.0) for m in I.METRIC_COLUMNS}).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(schema + "".join(f", {m} double" for m in I.METRIC_COLUMNS)).parquet(landing)
        run_until_caught_up(S.start_indicator_stream(source, *paths, adjust=adjust, trigger={"availableNow": True}, merge_after=2))
    assert recomputed == [["b"]]
    got = S.read_indicator_log(spark, paths[1]).toPandas().set_index("seq").sort_index()
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    expected = I.technical_indicators(everything, adjust=adjust, min_rows=0).toPandas().set_index("seq").sort_index()
    assert list(got.index) == list(expected.index)
    for c in I.INDICATOR_COLUMNS:
        assert np.allclose(got[c].to_numpy(float), expected[c].to_numpy(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
