"""Correcting the tick lake from history without touching its files.

The lake may belong to a running stream, so corrections are kept beside it, laid
out by date and coin in one ``generation=<n>`` folder per run.  Readers put them
in place of the lake's ticks of the same coin and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.schemas import LAKE
from ticklake.session import kept
from ticklake.sources import lake
from ticklake.sources.compaction import GENERATION, generations

KEY = ["coin", "timestamp"]


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """All corrections: the ticks of each coin and time from the newest complete run that brought any."""
    done = [n for n, complete in generations(spark, path).items() if complete]
    if not done:
        return lake.empty_lake(spark)
    rows = lake.read_tick_lake(spark, path, GENERATION).where(F.col("generation").isin(done))
    if len(done) > 1:
        rows = rows.withColumn("newest", F.max("generation").over(Window.partitionBy(*KEY))).where("generation = newest")
    return rows.select(*LAKE.fieldNames())


def upsert_ticks(spark: SparkSession, history: DataFrame, path: str) -> bool:
    """Add cleaned ``history`` ticks to the corrections in ``path``; false if they are all there already.

    Ticks without a coin or a time match nothing and are left out; repeated
    ones stay.  Only coins and times whose ticks differ from the stored ones
    are written, so a repeated run adds nothing.
    """
    # An empty name cannot be told from a missing one in a folder's name.
    columns = LAKE.fieldNames()
    rows = history.where("coin != '' and timestamp is not null").select(*columns)
    with kept(rows):
        known = read_corrections(spark, path).join(rows.select(*KEY), KEY, "left_semi")
        copies = rows.withColumn("copies", F.lit(1)).unionByName(known.withColumn("copies", F.lit(-1)))
        changed = copies.groupBy(*columns).agg(F.sum("copies").alias("more")).where("more != 0")
        new = rows.join(changed.select(*KEY), KEY, "left_semi").select(*columns)
        with kept(new):
            if new.isEmpty():
                return False
            number = max(generations(spark, path), default=-1) + 1
            lake.write_tick_lake(new, f"{path.rstrip('/')}/generation={number}", mode="errorifexists")
    return True


def corrected(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    """``ticks`` of the lake with the corrections in place of all ticks of the same coin and time."""
    live = ticks.join(corrections.select(*KEY), KEY, "left_anti")
    return live.select(*LAKE.fieldNames()).unionByName(corrections)
