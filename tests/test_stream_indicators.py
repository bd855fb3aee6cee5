"""Incremental indicator recomputation reads only the days it needs and numbers rows right."""

import datetime as dt

import numpy as np

from ticklake.operators import indicators as I
from ticklake.streaming.indicators import recompute_from_first_new


def test_recompute_from_first_new_matches_full_series(spark):
    # Made-up series: two coins, 30 ticks a day for ten days, prices on a wave.
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    seq = 0
    for coin in ("a", "b"):
        for i in range(300):
            seq += 1
            rows.append((seq, coin, t0 + dt.timedelta(minutes=48 * i), float(100.0 + 10 * np.sin(i / 7.0) + (i % 5))))
    ticks = spark.createDataFrame(rows, "seq long, coin string, timestamp timestamp, price double")
    store = ticks.withColumn("date", ticks.timestamp.cast("date"))
    days = store.groupBy("coin", "date").count().withColumnRenamed("count", "cnt")
    # Coin a receives a late tick on day 6; coin b only new ticks at its end.
    new = store.filter(((store.coin == "a") & (store.seq == 160)) | ((store.coin == "b") & (store.seq > 590)))

    got = recompute_from_first_new(store, new, days, warm_rows=60).toPandas().set_index("seq").sort_index()
    full = I.technical_indicators(ticks, min_rows=0).toPandas().set_index("seq").sort_index()

    expected_seqs = [s for s in range(160, 301)] + [s for s in range(591, 601)]
    assert list(got.index) == expected_seqs
    for c in ("ma_7", "ma_20", "ma_50", "rsi", "bb_middle", "bb_upper", "bb_lower"):
        a = got[c].to_numpy(float)
        b = full.loc[got.index, c].to_numpy(float)
        assert np.allclose(a, b, rtol=1e-12, atol=1e-12, equal_nan=True), c


def test_later_batches_replace_a_coin_from_their_first_tick_on(spark):
    from ticklake.streaming.indicators import current_results

    # Made-up results: batch 1 begins again at coin a's second tick, batch 2 adds to b only.
    rows = [(0, "a", 1), (0, "a", 2), (0, "a", 3), (0, "b", 1), (1, "a", 2), (1, "a", 3), (1, "a", 4), (2, "b", 2)]
    results = spark.createDataFrame(rows, "batch long, coin string, seq long").selectExpr("*", "timestamp_seconds(seq) timestamp", "repeat('x', 9) value")
    current = current_results(results)
    assert sorted((r.coin, r.seq, r.batch) for r in current.collect()) == [("a", 1, 0), ("a", 2, 1), ("a", 3, 1), ("a", 4, 1), ("b", 1, 0), ("b", 2, 2)]
