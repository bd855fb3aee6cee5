"""Auditing the tick topic: what cleaning takes, what it refuses and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.cleaning import valid_price
from ticklake.sources.strict_json import json_object, number

ACCEPTED = "accepted"
#: Order of messages in the topic.
POSITION = ("published_at", "topic", "topic_partition", "msg_offset")


def message_status(value: Column | str = "value") -> Column:
    """'unreadable', 'no_price', 'bad_price' or 'accepted', as parsing and cleaning treat the message."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    tick = json_object(text, "struct<price: variant>")
    price = number(tick["price"])
    return (
        F.when(tick.isNull(), "unreadable").when(price.isNull(), "no_price").when(~valid_price(price), "bad_price").otherwise(ACCEPTED)
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cleaning does not accept, unchanged, with the reason as ``status``."""
    return messages.withColumn("status", message_status()).where(F.col("status") != ACCEPTED).select("status", *POSITION, "value")


def feed_quality_report(messages: DataFrame) -> DataFrame:
    """Messages and replays per UTC date of publication and status.

    A replay repeats the bytes of an earlier message of any date.  Messages
    are first counted by content and position, so that many copies of one
    value do not meet in one task; then per value and day.
    """
    content = [F.sha2("value", 256).alias("digest"), F.to_date("published_at").alias("date"), message_status().alias("status")]
    placed = messages.select(*content, F.struct(*POSITION).alias("at")).groupBy("digest", "date", "status", "at").agg(F.count("*").alias("n"))
    first = F.min(F.struct("at", "n")).alias("first")
    daily = placed.groupBy("digest", "date", "status").agg(F.sum("n").alias("n"), first)
    earliest = F.min("first.at").over(Window.partitionBy("digest"))
    # Messages at the very first position of a value repeat nothing.
    fresh = F.when(F.col("first.at") == F.col("earliest"), F.col("first.n")).otherwise(0)
    return daily.withColumn("earliest", earliest).groupBy("date", "status").agg(F.sum("n").alias("messages"), F.sum(F.col("n") - fresh).alias("replays"))
