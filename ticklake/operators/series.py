"""Per-coin ordered series split into chunks that evaluate in parallel.

A coin's ticks ordered by ``(timestamp, seq)`` form its series.  Windows over
``partitionBy("coin")`` would put a whole coin into one task, and one coin may
carry a large share of all ticks.  Instead each series is cut into contiguous
chunks of about ``chunk_rows`` ticks:

1. Ticks are counted per coin and time bucket (a partial aggregate, small).
2. One ordered pass over each coin's bucket counts (``mapInPandas`` over
   partitions sorted by coin and bucket) cuts them into chunks: a chunk closes
   once it holds ``chunk_rows`` ticks, so chunk borders are bucket borders.
3. Every chunk also receives the buckets that end within ``halo`` ticks
   before its start ("halo" rows), so a trailing window of up to ``halo``
   preceding rows, or a recurrence whose memory fades within ``halo`` rows,
   evaluates inside the chunk exactly as over the whole series.
4. The table of chunks, a few rows per coin, is sent to the ticks, which are
   shuffled once by ``(coin, chunk)``.  ``n``, the 1-based
   position in the whole series, follows from the chunk's start and a row
   number inside the chunk.

Callers compute their window columns over :func:`chunk_window`, then drop the
halo rows with :func:`finish`.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Default series order: event time, then the source's row id.
SERIES_ORDER: tuple[str, ...] = ("timestamp", "seq")

#: Target ticks per chunk; a chunk is one task's share of one coin.
DEFAULT_CHUNK_ROWS = 1_000_000

#: Width of the counting buckets; a chunk holds whole buckets.
DEFAULT_BUCKET_SECONDS = 60

#: Preceding rows that the fixed-size windows need (50-tick mean, lag).
WINDOW_HALO = 50


def ema_halo(*spans: int) -> int:
    """Preceding rows after which an exponential average equals its full-history value.

    The weight of a row, ((span - 1) / (span + 1)) ** n, falls below the
    smallest positive double after about 745 * (span + 1) / 2 rows.  Averages
    of averages need the rows of both.
    """
    return sum(math.ceil(745 * (span + 1) / 2) for span in spans)


#: Enough for the spans 12, 26 and the signal's 9.
EMA_HALO = ema_halo(26, 9)

INTERNAL = ("_bucket", "chunk", "coin_rows", "is_halo", "_start", "_halo_rows")


#: One row per chunk: its buckets are ``_from`` to ``_to``, those of its halo begin at ``_halo_from``.
CHUNKS = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("coin_rows", T.LongType()),
        T.StructField("_start", T.LongType()),
        T.StructField("_halo_rows", T.LongType()),
        T.StructField("_halo_from", T.LongType()),
        T.StructField("_from", T.LongType()),
        T.StructField("_to", T.LongType()),
    ]
)


def _chunker(halo: int, chunk_rows: int):
    """Walk each coin's buckets in time order and cut them into chunks.

    A chunk closes once it holds ``chunk_rows`` ticks (so chunk borders are
    bucket borders).  A buffer keeps the latest buckets that end within
    ``halo`` ticks of the current position; when a chunk opens, they become
    its halo.  State carries across Arrow batches of the same coin.
    """

    def cut(batches):
        coin, chunk = None, None
        for pdf in batches:
            closed = []
            for c, b, cnt, offset, total in zip(
                pdf["coin"].tolist(), pdf["_bucket"].tolist(), pdf["_cnt"].tolist(), pdf["_offset"].tolist(), pdf["coin_rows"].tolist()
            ):
                if c != coin:
                    closed.append(chunk)
                    coin, pos, in_chunk, recent = c, offset, 0, deque()
                    chunk = [c, 0, total, offset, 0, b, b, b]
                elif in_chunk >= chunk_rows:
                    closed.append(chunk)
                    chunk = [c, chunk[1] + 1, total, pos, sum(r[2] for r in recent), recent[0][0] if recent else b, b, b]
                    in_chunk = 0
                chunk[-1] = b
                pos += cnt
                in_chunk += cnt
                if halo > 0:
                    recent.append((b, pos, cnt))
                    while recent[0][1] <= pos - halo:
                        recent.popleft()
            yield pd.DataFrame([c for c in closed if c], columns=CHUNKS.fieldNames())
        if chunk:
            yield pd.DataFrame([chunk], columns=CHUNKS.fieldNames())

    return cut


def chunked_series(
    ticks: DataFrame,
    halo: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Assign every tick to its chunk and copy halo rows into the next chunks.

    ``ticks`` needs non-null ``coin`` and ``timestamp``.  The result has the
    input columns plus ``chunk``, ``coin_rows`` (ticks of the coin in total),
    ``is_halo`` and bookkeeping columns removed by :func:`finish`.

    ``offsets`` (columns ``coin``, ``offset``) says how many ticks of a coin
    come before the given rows, for a series that continues earlier data;
    positions then start at ``offset + 1``.
    """
    if chunk_rows < 1 or halo < 0:
        raise ValueError("chunk_rows must be positive and halo non-negative")
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(float(bucket_seconds) * 1_000_000)).cast("long")
    rows = ticks.withColumn("_bucket", bucket)

    counts = rows.groupBy("coin", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    if offsets is not None:
        counts = counts.join(offsets.select("coin", F.col("offset").alias("_offset")), "coin", "left")
    else:
        counts = counts.withColumn("_offset", F.lit(0).cast("long"))
    counts = counts.withColumn("_offset", F.coalesce(F.col("_offset"), F.lit(0)).cast("long"))
    counts = counts.withColumn("coin_rows", F.col("_offset") + F.sum("_cnt").over(Window.partitionBy("coin")))
    chunks = counts.sortWithinPartitions("coin", "_bucket").mapInPandas(_chunker(halo, chunk_rows), CHUNKS)
    chunks = F.broadcast(chunks.withColumnRenamed("coin", "_coin"))
    inside = (F.col("coin") == F.col("_coin")) & F.col("_bucket").between(F.col("_halo_from"), F.col("_to"))
    columns = ["chunk", "coin_rows", (F.col("_bucket") < F.col("_from")).alias("is_halo"), "_start", "_halo_rows"]
    return rows.join(chunks, inside).select(*rows.columns, *columns)


def chunk_window(order: Sequence[str] = SERIES_ORDER) -> WindowSpec:
    """The window of one chunk in series order (halo rows come first)."""
    return Window.partitionBy("coin", "chunk").orderBy(*order)


def position(order: Sequence[str] = SERIES_ORDER) -> Column:
    """``n``: 1-based position of the row in its coin's whole series."""
    return F.col("_start") - F.col("_halo_rows") + F.row_number().over(chunk_window(order))


def finish(df: DataFrame) -> DataFrame:
    """Drop halo copies and bookkeeping columns."""
    return df.filter(~F.col("is_halo")).drop(*[c for c in INTERNAL if c in df.columns])


def numbered_series(
    ticks: DataFrame,
    halo: int = 0,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    order: Sequence[str] = SERIES_ORDER,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Chunked series with ``n`` added; halo rows still present."""
    return chunked_series(ticks, halo, chunk_rows, bucket_seconds, offsets).withColumn("n", position(order))
