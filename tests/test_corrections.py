import datetime as dt
from collections import Counter
from pathlib import Path

from ticklake.schemas import LAKE
from ticklake.sources.corrections import corrected, read_corrections, upsert_ticks


def ticks(spark, *rows):
    """Rows of coin, day, hour and price."""
    out = []
    for coin, day, hour, price in rows:
        at = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc) if day else None
        own = {"coin": coin, "price": float(price), "market_cap": 0.0, "vol_24h": 0.0, "change_24h": 0.0, "sentiment": 0.0, "timestamp": at, "date": at and at.date()}
        out.append(tuple(own[name] for name in LAKE.fieldNames()))
    return spark.createDataFrame(out, LAKE)


def rows(frame):
    return Counter((r.coin, r.timestamp and (r.timestamp.day, r.timestamp.hour), r.price) for r in frame.collect())


def test_history_takes_the_place_of_live_ticks(spark, tmp_path):
    path = str(tmp_path / "corrections")
    live = ticks(spark, ("sol", 1, 1, 10), ("sol", 1, 1, 11), ("sol", 1, 2, 12), ("ada", 1, 1, 1), ("ada", 1, 1, 1), (None, 1, 1, 5), ("sol", None, 0, 6))
    assert rows(corrected(live, read_corrections(spark, path))) == rows(live)

    history = ticks(spark, ("sol", 1, 1, 20), ("sol", 1, 1, 20), ("sol", 2, 3, 21), (None, 1, 1, 7), ("sol", None, 0, 8))
    assert upsert_ticks(spark, history, path)
    wanted = Counter({
        ("sol", (1, 1), 20): 2, ("sol", (2, 3), 21): 1, ("sol", (1, 2), 12): 1, ("ada", (1, 1), 1): 2, (None, (1, 1), 5): 1, ("sol", None, 6): 1,
    })
    assert rows(corrected(live, read_corrections(spark, path))) == wanted
    assert not upsert_ticks(spark, history, path), "a second run has nothing to add"
    assert not upsert_ticks(spark, history.limit(0), path)

    # One copy fewer is a change too; other corrections stay.
    assert upsert_ticks(spark, ticks(spark, ("sol", 1, 1, 20)), path)
    wanted["sol", (1, 1), 20] = 1
    assert rows(corrected(live, read_corrections(spark, path))) == wanted

    Path(path, "generation=9").mkdir()  # left by a run that failed
    assert rows(corrected(live, read_corrections(spark, path))) == wanted
