"""The tick of a coin that held at a given time, or the first one from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.indicators import order_key

#: Ticks and times of one coin meet within buckets of this width.
BUCKET_SECONDS = 60


def nearest_ticks(times: DataFrame, ticks: DataFrame, forward: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``times`` with ``tick_price`` and ``tick_seq`` of its coin's latest tick at or before ``ts``; null if there is none.

    With ``forward`` it is the first tick at or after ``ts``.  ``times`` needs
    the columns coin and ts, and keeps all it has; ticks of one time are
    ordered by ``seq``.

    Inside a bucket, times and ticks are put in order together and the last
    tick so far is carried on.  Of all other buckets only the outermost tick
    counts, which comes from a small summary carried on from bucket to bucket.
    So only ticks of buckets that hold times are shuffled with them.
    """
    way = -1 if forward else 1

    def bucket(at):
        return F.floor(at / F.lit(float(bucket_seconds) * 1_000_000)).cast("long")

    at = F.unix_micros("timestamp") * way
    t = ticks.select("coin", "timestamp", "seq", "price", at.alias("_at"), bucket(at).alias("_b"))
    probes = times.withColumn("_at", F.unix_micros("ts") * way).withColumn("_b", bucket(F.col("_at")))
    asked = probes.select("coin", "_b").distinct()

    key = order_key() * F.lit(way)
    last = t.groupBy("coin", "_b").agg(F.max_by("price", key).alias("p"), F.max_by("seq", key).alias("s"))
    carry = Window.partitionBy("coin").orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        last.select("coin", "_b", F.struct("p", "s").alias("_last"), F.lit(1).alias("_k"))
        .unionByName(asked.withColumn("_k", F.lit(0)), allowMissingColumns=True)
        .withColumn("_before", F.last("_last", ignorenulls=True).over(carry))
        .where("_k = 0")
        .select("coin", "_b", "_before")
    )

    near = t.join(asked, ["coin", "_b"], "left_semi").select(
        "coin", "_b", "_at", F.lit(0).alias("_k"), (F.col("seq") * way).alias("_s"), F.struct(F.col("price").alias("p"), F.col("seq").alias("s")).alias("_tick")
    )
    so_far = Window.partitionBy("coin", "_b").orderBy("_at", "_k", "_s").rowsBetween(Window.unboundedPreceding, 0)
    inside = (
        probes.withColumn("_k", F.lit(1))
        .unionByName(near, allowMissingColumns=True)
        .withColumn("_in", F.last("_tick", ignorenulls=True).over(so_far))
        .where("_k = 1")
    )
    found = inside.join(before, ["coin", "_b"], "left").withColumn("_hit", F.coalesce("_in", "_before"))
    return found.select(*times.columns, F.col("_hit.p").alias("tick_price"), F.col("_hit.s").alias("tick_seq"))
