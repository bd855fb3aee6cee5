"""Merging the small files that a stream leaves in the tick lake.

A stream's folder belongs to its commit log: files taken away there would
break the log, and files added would not be read.  So merged files go to a
folder of their own, and the stream goes on undisturbed.  Every run writes one
``generation=<n>`` folder, laid out by date and coin like the lake, with the
days that have changed since the run before; readers take each day from the
newest generation that has it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.sources import lake

TARGET_BYTES = 128 * 1024 * 1024
#: Bytes of one tick in a file: five numbers and a time, which hardly compress.
TICK_BYTES = 48
GENERATION = T.StructType([T.StructField("generation", T.IntegerType())])


def generations(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of every generation, and whether it was written completely."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(root) if files.exists(root) else []
    return {int(s.getPath().getName().removeprefix("generation=")): files.exists(hadoop.Path(s.getPath(), "_SUCCESS")) for s in found}


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The merged lake: every day from the newest generation that has it."""
    done = [n for n, complete in generations(spark, path).items() if complete]
    if not done:
        return lake.empty_lake(spark)
    rows = lake.read_tick_lake(spark, path, GENERATION).where(F.col("generation").isin(done))
    # One row per calendar day, so that the choice prunes folders.
    newest: dict[int, list] = {}
    for day, generation in rows.groupBy("date").agg(F.max("generation")).collect():
        newest.setdefault(generation, []).append(day)

    def holds(generation: int, days: list):
        known = F.col("date").isin([d for d in days if d is not None])
        return (F.col("generation") == generation) & (known | F.col("date").isNull() if None in days else known)

    chosen = [holds(*item) for item in newest.items()] or [F.lit(False)]
    return rows.where(reduce(lambda a, b: a | b, chosen)).drop("generation")


def compact_tick_lake(spark: SparkSession, lake_path: str, compact_path: str, target_bytes: int = TARGET_BYTES) -> bool:
    """Bring the merged lake in ``compact_path`` up to date with the stream's lake; false if it already was.

    Each folder of a date and coin gets one file, or several of about
    ``target_bytes``.  The stream only adds rows, so a day has changed if its
    number of rows has.  A run that fails leaves a folder that readers ignore.
    """
    if not lake.has_files(spark, lake_path):
        return False
    ticks = lake.read_tick_lake(spark, lake_path)
    now, then = (rows.groupBy("date").agg(F.count("*").alias(n)) for rows, n in ((ticks, "n"), (read_compacted(spark, compact_path), "m")))
    same_day = now["date"].eqNullSafe(then["date"])
    changed = [r.date for r in now.join(then, same_day, "left").where(~F.col("n").eqNullSafe(F.col("m"))).select(now["date"]).collect()]
    if not changed:
        return False
    days = F.col("date").isin([d for d in changed if d is not None])
    days = days | F.col("date").isNull() if None in changed else days
    generation = max(generations(spark, compact_path), default=-1) + 1
    target = f"{compact_path.rstrip('/')}/generation={generation}"
    lake.write_tick_lake(ticks.where(days), target, mode="errorifexists", rows_per_file=max(1, target_bytes // TICK_BYTES))
    return True
