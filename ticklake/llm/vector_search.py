"""Exact top-k inner-product search over norm buckets.

Vectors are grouped by length.  The bucket of the longest ones is searched
first and gives every query a score to beat.  In any other bucket that score,
divided by the query's and the bucket's lengths, is a cosine that a useful
vector must reach: above 1 the bucket is skipped; a high one prunes by single
coordinates, a low one by length.  What is left is verified by its product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.sources.tables import read_table

BUCKETS = 16
BLOCK_ROWS = 8192
COORDINATE_COSINE = 0.8


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: each component as floor(scale * x).  Rows that are null or hold null, NaN or infinite components go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where("vec_id is not null and embedding is not null").where(usable).select("vec_id", v.alias("v"))


def _matrix(lists: pa.Array) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Best ``k`` vectors of one block for each query, none below the score the query has to beat."""
    q, v = _matrix(queries["q"]), _matrix(block["v"])
    ids, own = block["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    beat = queries["beat"].to_numpy()
    order = np.lexsort((ids, -np.linalg.norm(v, axis=1)))
    v, ids = v[order], ids[order]
    length = np.linalg.norm(v, axis=1)
    unit = v / np.maximum(length, 1e-12)[:, None]
    out = {"query_id": [], "vec_id": [], "score": []}
    for i in range(len(q)):
        norm = np.linalg.norm(q[i])
        cosine = beat[i] / max(norm * length[0], 1e-12)
        if cosine > 1 + 1e-9:
            continue
        # Vectors are in order of length, so the ones long enough come first.
        near = slice(0, int(np.searchsorted(-length, -beat[i] / max(norm, 1e-12) * (1 - 1e-9), "right")) if beat[i] > 0 else len(v))
        if cosine > COORDINATE_COSINE:
            # Along the query's largest coordinate f, a cosine c needs u to satisfy
            # |u - c f| <= sqrt((1 - c^2)(1 - f^2)) or to lie closer to the query still.
            top = int(np.abs(q[i]).argmax())
            f = q[i, top] / norm
            spread = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - f**2))
            low = cosine * f - spread if f > -cosine else -1.0
            high = cosine * f + spread if f < cosine else 1.0
            u = unit[near, top]
            near = np.flatnonzero((u >= low - 1e-9) & (u <= high + 1e-9))
        score, found = v[near] @ q[i], ids[near]
        kept = (score >= beat[i]) & (found != own[i])
        score, found = score[kept], found[kept]
        if len(score) > 4 * k:
            least = np.partition(score, len(score) - k)[len(score) - k]
            score, found = score[score >= least], found[score >= least]
        best = np.lexsort((found, -score))[:k]
        out["query_id"].append(np.full(len(best), own[i]))
        out["vec_id"].append(found[best])
        out["score"].append(score[best].astype(np.int64))
    return pa.table({name: np.concatenate([np.empty(0, np.int64), *x]) for name, x in out.items()})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both tables have ``vec_id`` and ``v`` (whole numbers as doubles, all of one
    size); repeated rows count once.  Ties go to the smaller vec_id.  Queries
    are dealt to blocks of at most about BLOCK_ROWS vectors in groups of the
    same size, so a task holds one group and one block.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    vectors = vectors.distinct().withColumn("norm", norm)
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), norm.alias("q_norm")).distinct()
    bounds = vectors.approxQuantile("norm", [i / BUCKETS for i in range(1, BUCKETS)], 0.01)
    bucket = sum((F.col("norm") < b).cast("int") for b in sorted(set(bounds))) if bounds else F.lit(0)
    sized = vectors.withColumn("bucket", F.lit(0) + bucket)
    sizes = sized.groupBy("bucket").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()
    blocks = {r["bucket"]: -(-r["n"] // BLOCK_ROWS) for r in sizes}
    longest_of = {r["bucket"]: r["longest"] for r in sizes}
    groups = max(1, -(-queries.count() // BLOCK_ROWS))
    n_blocks = F.create_map(*(F.lit(x) for pair in (blocks or {0: 1}).items() for x in pair))[F.col("bucket")]
    dealt = sized.select(
        "vec_id", "v", "bucket", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    )
    asked = queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))

    def search(queries: DataFrame, some: dict[int, int]) -> DataFrame:
        cells = [(b, i) for b, n in some.items() for i in range(n)]
        if not cells:
            return spark.createDataFrame([], "query_id long, vec_id long, score long")
        cell = F.explode(F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(i).alias("block"), F.lit(longest_of[b]).alias("longest")) for b, i in cells)))
        # A query skips the buckets whose longest vector cannot reach its score to beat.
        hopeful = F.col("beat") <= F.col("q_norm") * F.col("cell.longest") * (1 + 1e-9)
        sent = queries.withColumn("cell", cell).where(hopeful)
        left = sent.select("query_id", "q", "beat", "group", "cell.bucket", "cell.block").groupBy("group", "bucket", "block")
        right = dealt.where(F.col("bucket").isin(list(some))).groupBy("group", "bucket", "block")
        empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
        return left.cogroup(right).applyInArrow(
            lambda q, v: _search_block(q, v, k) if len(q) and len(v) else empty, "query_id long, vec_id long, score long"
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    longest = {b: n for b, n in blocks.items() if b == 0}
    rest = {b: n for b, n in blocks.items() if b != 0}
    first = search(asked.withColumn("beat", F.lit(float("-inf"))), longest)
    first = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    beat = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("beat"))
    informed = asked.join(beat, "query_id", "left").withColumn("beat", F.coalesce("beat", F.lit(float("-inf"))))
    found = first.drop("rank").unionByName(search(informed, rest))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = integer_vectors(read_table(spark, sf_dir, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
