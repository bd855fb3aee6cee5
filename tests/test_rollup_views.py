"""Sliding windows and rollup views against the tumbling rollups."""

import pytest
from pyspark.sql import functions as F

from ticklake.plans import market


def test_sliding_windows(spark, sf0001):
    sliding = market.sliding_hourly_rollup(spark, sf0001)
    hourly = {(r.coin, r.window_start_1h): r for r in market.hourly_rollup(spark, sf0001).collect()}
    rows = sliding.collect()
    assert sum(r.tick_count for r in rows) == 12 * sum(r.tick_count for r in hourly.values())
    full = {(r.coin, r.window_start_1h): r for r in rows if r.window_start_1h.minute == 0}
    assert full.keys() >= hourly.keys()
    for key, row in hourly.items():
        assert full[key].tick_count == row.tick_count
        assert full[key].rolling_avg_1h == pytest.approx(row.rolling_avg_1h)
    assert sum(r.tick_count for r in full.values()) == sum(r.tick_count for r in hourly.values())


def test_views_hold_the_same_ticks(spark, sf0001):
    counts = market.rollup_views(spark, sf0001).groupBy("coin").pivot("view", ["agg_1h", "agg_24h"]).agg(F.sum("tick_count"))
    assert counts.count() > 0
    assert counts.where("agg_1h is distinct from agg_24h").count() == 0
    assert spark.table("raw_crypto").columns
