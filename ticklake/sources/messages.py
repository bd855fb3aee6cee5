"""The tick topic: JSON messages in, typed ticks out, and back.

A message value is UTF-8 JSON of one tick.  Parsing uses the fixed
seven-field schema: unknown fields are ignored, an absent, null or wrongly
typed field is null (a quoted number, say), and text that is not one JSON
object gives nulls in every field.  Timestamps are ISO-8601 strings; an
offset is converted to UTC and anything unparseable reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.schemas import TICK_FIELDS
from ticklake.sources.strict_json import iso_timestamp, number, string, with_json_object

NUMERIC_FIELDS = ("price", "market_cap", "vol_24h", "change_24h", "sentiment")

_TICK = f"struct<{', '.join(f'{f}: variant' for f in TICK_FIELDS)}>"

#: Topic the ticks travel on.
TICK_TOPIC = "crypto_prices"


def tick_fields(tick: Column) -> Column:
    """Typed tick fields of a struct of variants."""
    read = {"coin": string(tick["coin"]), "timestamp": iso_timestamp(string(tick["timestamp"]))}
    return F.struct(*[(read[f] if f in read else number(tick[f])).alias(f) for f in TICK_FIELDS])


def parse_ticks(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed tick rows of a message DataFrame; nothing is dropped or filled.

    ``keep`` names message columns (such as ``topic_partition`` and
    ``msg_offset``) carried along in front of the tick fields.
    """
    tick = with_json_object(messages.select(*keep, "value"), "_v", F.col("value").cast("string"), _TICK)
    return tick.select(*keep, tick_fields(F.col("_v")).alias("_t")).select(*keep, "_t.*")


def encode_messages(ticks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON message per tick row, as ``value`` bytes.

    All seven keys are always present (nulls written as ``null``); the
    timestamp keeps its microseconds; NaN and infinities are written as the
    bare tokens ``NaN``/``Infinity`` so they parse back as numbers.
    """
    iso = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    payload = F.struct(*[F.col(f) for f in TICK_FIELDS if f != "timestamp"], iso.alias("timestamp"))
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    pattern = r'"(' + "|".join(NUMERIC_FIELDS) + r')":"(NaN|Infinity|-Infinity)"'
    text = F.regexp_replace(text, pattern, r'"$1":$2')
    return ticks.select(*keep, text.cast("binary").alias("value"))


def publish_messages(messages: DataFrame, path_or_servers: str, topic: str = TICK_TOPIC, key: str | None = None) -> None:
    """Write messages to the topic of a Kafka cluster, or as text lines into a folder.

    ``path_or_servers`` starting with ``kafka://`` names bootstrap servers;
    anything else is a folder to which one JSON message per line is added.
    """
    if path_or_servers.startswith("kafka://"):
        cols = [F.col("value")] + ([F.col(key).cast("string").alias("key")] if key else [])
        (
            messages.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", path_or_servers[len("kafka://"):])
            .option("topic", topic)
            .save()
        )
    else:
        messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(path_or_servers)
