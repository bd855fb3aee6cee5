"""Ingest jobs over folders: the tick stream, history backfill, the scheduled run.

These take the folders they read and write as arguments: a landing folder of
tick message files (or a Kafka topic upstream of it), a history folder, and
lake and checkpoint folders under the shared root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake.operators import cleaning, reports
from ticklake.operators.rollups import daily_rollup, hourly_rollup
from ticklake.session import ensure_utc
from ticklake.sources import history, lake, messages
from ticklake.streaming import ticks as stream

MESSAGE_KEYS = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
    ]
)
#: Series order of ticks that remember their message.
MESSAGE_ORDER = ("timestamp", "published_at", "topic_partition", "msg_offset")


def run_tick_stream(
    spark: SparkSession,
    landing: str,
    lake_path: str,
    checkpoint: str,
    debug_path: str | None = None,
    keep: tuple[str, ...] = (),
) -> None:
    """Clean every message now in ``landing`` into the lake, then stop.

    Runs with an available-now trigger; calling it again on the same
    checkpoint resumes with the messages that arrived since.  ``debug_path``
    names a folder for the parsed rows before cleaning.
    """
    ensure_utc(spark)
    source = stream.message_source(spark, landing)
    debug = None
    if debug_path:
        debug = stream.start_debug_tap(source, debug_path, f"{checkpoint.rstrip('/')}-debug", {"availableNow": True})
    query = stream.start_tick_stream(source, lake_path, checkpoint, {"availableNow": True}, keep)
    stream.run_until_caught_up(query)
    if debug is not None:
        stream.run_until_caught_up(debug)


def read_lake(spark: SparkSession, lake_path: str, keep: T.StructType | None = None) -> DataFrame:
    if not lake.has_files(spark, lake_path):
        return spark.createDataFrame([], lake.lake_schema(keep))
    return lake.read_tick_lake(spark, lake_path, keep)


def backfill_history(spark: SparkSession, folder: str, lake_path: str) -> DataFrame:
    """Send every history file through the tick codec and cleaning into a lake folder."""
    ensure_utc(spark)
    text = history.read_history_dir(spark, folder)
    cleaned = stream.clean_message_stream(messages.encode_messages(text))
    lake.write_tick_lake(cleaned, lake_path, mode="append")
    return read_lake(spark, lake_path)


def wait_for_files(spark: SparkSession, lake_path: str, timeout_s: float = 300.0, poll_s: float = 1.0) -> bool:
    """Wait until the lake holds a data file, up to ``timeout_s`` seconds."""
    deadline = time.monotonic() + timeout_s
    while True:
        if lake.has_files(spark, lake_path):
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_s)


def report_on_lake(spark: SparkSession, lake_path: str, as_of=None, timeout_s: float = 0.0) -> DataFrame:
    """The three market reports over the lake, after the first file appears.

    The lake and both rollups are exposed to SQL as views; an empty lake is no
    data, which leaves only the correlation row (null).
    """
    ensure_utc(spark)
    wait_for_files(spark, lake_path, timeout_s)
    ticks = read_lake(spark, lake_path, MESSAGE_KEYS)
    series = cleaning.series_ticks(ticks)
    lake.register_views(spark, ticks, hourly_rollup(series), daily_rollup(series))
    return reports.market_reports(spark.table("raw_crypto").transform(cleaning.series_ticks), as_of, order=MESSAGE_ORDER)


def ingest_and_report(spark: SparkSession, landing: str, lake_path: str, checkpoint: str, as_of=None) -> DataFrame:
    """Clean the tick messages into the lake, then report on the lake."""
    run_tick_stream(spark, landing, lake_path, checkpoint, keep=tuple(MESSAGE_KEYS.fieldNames()))
    return report_on_lake(spark, lake_path, as_of)


