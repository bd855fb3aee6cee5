"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of the links ``a``, ``b``.

    Every pass gives each node the smallest root among its neighbours and
    then follows that root's own root, so paths shorten quickly.  Each pass
    is written out, which keeps its lineage short and lets it survive lost
    executors.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = 1
    while moved:
        before = _stored(labels)
        near = both.join(before, both["b"] == before["node"]).groupBy("a").agg(F.min("root").alias("near"))
        closer = before.join(near, before["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        up = before.select(F.col("node").alias("next"), F.col("root").alias("up"))
        after = _stored(closer.join(up, "next", "left").select("node", "old", F.least("next", F.coalesce("up", "next")).alias("root")))
        moved = after.where("old != root").limit(1).count()
        labels = after.select("node", "root")
    return labels


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
