"""Hourly and daily rollups kept current while ticks stream in.

A streaming aggregation per (coin, window start) runs in update mode, so
every micro-batch emits the current mean and count of each window it touched.
Late ticks, however late, still update their own window: by default there is
no watermark and the window state is kept (use the RocksDB state store for
large state).  Passing ``watermark`` bounds the state instead, at the price
of dropping ticks later than that delay.

Updates go to an upsert log: each micro-batch writes its rows into its own
folder named by batch id (replaced when the batch is retried), and
:func:`read_rollup_log` keeps the newest version of every window, so no
window appears twice in the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.cleaning import series_ticks
from ticklake.session import ensure_utc

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

_SPECS = {
    "1h": ("hour", "window_start_1h", "window_end_1h", "rolling_avg_1h", 1),
    "24h": ("day", "window_start_24h", "window_end_24h", "rolling_avg_24h", 24),
}


def rollup_updates(ticks: DataFrame, size: str = "1h", watermark: str | None = None) -> DataFrame:
    """Streaming per-coin window aggregate of cleaned ticks (update mode)."""
    unit, start, end, avg, hours = _SPECS[size]
    clean = series_ticks(ticks)
    if watermark:
        clean = clean.withWatermark("timestamp", watermark)
    return (
        clean.groupBy("coin", F.date_trunc(unit, "timestamp").alias(start))
        .agg(F.avg("price").alias(avg), F.count(F.lit(1)).alias("tick_count"))
        .select("coin", start, (F.col(start) + F.make_dt_interval(hours=F.lit(hours))).alias(end), avg, "tick_count")
    )


def start_rollup_stream(
    ticks: DataFrame,
    log_path: str,
    checkpoint: str,
    size: str = "1h",
    watermark: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the rollup and append each batch's updated windows to the log."""
    ensure_utc(ticks.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{log_path.rstrip('/')}/batch={batch_id}"
        )

    return (
        rollup_updates(ticks, size, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_rollup_log(spark: SparkSession, log_path: str, size: str = "1h") -> DataFrame:
    """The current rollup: the newest logged version of every window."""
    _, start, end, avg, _ = _SPECS[size]
    schema = T.StructType(
        [
            T.StructField("coin", T.StringType()),
            T.StructField(start, T.TimestampType()),
            T.StructField(end, T.TimestampType()),
            T.StructField(avg, T.DoubleType()),
            T.StructField("tick_count", T.LongType()),
            T.StructField("batch", T.LongType()),
        ]
    )
    try:
        log = spark.read.schema(schema).parquet(log_path)
    except AnalysisException:
        log = spark.createDataFrame([], schema)
    newest = F.max_by(F.struct(end, avg, "tick_count"), "batch")
    return log.groupBy("coin", start).agg(newest.alias("_v")).select("coin", start, f"_v.{end}", f"_v.{avg}", "_v.tick_count")
