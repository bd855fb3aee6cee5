"""Streaming ingest of ticks: the message stream and the history folder.

The tick stream reads the topic from its earliest offset, parses each JSON
message with the fixed tick schema, shows parsed rows on a debug sink,
cleans them and appends Parquet partitioned by date then coin.  There is no
watermark and no deduplication: late rows land in their own date partition
and replayed messages each give a row.  Progress lives in the checkpoint, so
a restarted query takes only input it has not committed, and the file sink's
commit log keeps failed attempts' files out of the lake.

The history stream watches a folder and cleans each new CSV or JSON-lines
file once.  Numbering lines and matching CSV headers needs the whole
micro-batch, so it runs in ``foreachBatch``; each batch writes into its own
folder ``batch=<id>`` (replaced if the batch is retried), which makes the
output exactly-once together with the checkpointed file log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.cleaning import clean_ticks
from ticklake.schemas import MESSAGES
from ticklake.sources import history, lake, messages
from ticklake.session import ensure_utc

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


# ----------------------------------------------------------------- sources


def message_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tick messages arriving as Parquet files in a landing folder, oldest first."""
    reader = spark.readStream.schema(MESSAGES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_source(spark: SparkSession, servers: str, topic: str = messages.TICK_TOPIC) -> DataFrame:
    """Tick messages from a Kafka topic, from the earliest offset."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


# ----------------------------------------------------------------- tick stream


def clean_message_stream(stream: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed and cleaned ticks of a message stream (lake columns).

    ``keep`` carries message columns (such as ``published_at``,
    ``topic_partition`` and ``msg_offset``) into each cleaned row.
    """
    return clean_ticks(messages.parse_ticks(stream, keep=keep)).select(*keep, *lake.lake_schema().fieldNames())


def start_debug_tap(stream: DataFrame, path: str | None = None, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write parsed rows before cleaning to a Parquet folder; without one, show them untruncated on the console."""
    writer = messages.parse_ticks(stream).writeStream.outputMode("append")
    if path is None:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_tick_stream(
    stream: DataFrame,
    lake_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append cleaned ticks to the lake, partitioned by date then coin.

    Each micro-batch adds one file to a folder, however many tasks read its ticks.
    Making the files takes longest, so the folders are dealt out to as many tasks as
    a shuffle has; without a number, Spark would leave a small batch to a single task.
    """
    ensure_utc(stream.sparkSession)
    parts = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        clean_message_stream(stream, keep)
        .repartition(parts, *lake.LAKE_PARTITIONS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*lake.LAKE_PARTITIONS)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query, or drain a continuous one, then stop it."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


# ----------------------------------------------------------------- history folder


def history_source(spark: SparkSession, folder: str, copies: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New history files in ``folder`` as text lines; ``copies`` is a folder kept beside the checkpoint for those with hidden names."""
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    return history.history_stream(spark, folder, copies, limit)


def backfill_lines(lines: DataFrame) -> DataFrame:
    """History lines through the tick topic's codec and cleaning, as the live ticks go.

    Each typed row is encoded as one tick message and parsed back; the codec
    is lossless, so this equals cleaning the typed rows directly.
    """
    typed = history.parse_history_lines(lines)
    return clean_message_stream(messages.encode_messages(typed))


def start_history_stream(
    source: DataFrame,
    lake_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean each new history file once into ``lake_path/batch=<id>`` folders."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = backfill_lines(history.file_lines(batch))
        lake.write_tick_lake(cleaned, f"{lake_path.rstrip('/')}/batch={batch_id}", mode="overwrite")

    return (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_batched_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake written by batch folders (empty when nothing has arrived).

    ``batch`` is the leading partition level; it is dropped from the result.
    """
    if not lake.has_files(spark, lake_path):
        return lake.empty_lake(spark)
    batch = T.StructType([T.StructField("batch", T.LongType())])
    return lake.read_tick_lake(spark, lake_path, batch).drop("batch")
