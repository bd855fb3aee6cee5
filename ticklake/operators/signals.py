"""How prices moved after trade alerts and after the words of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.labels import post_text
from ticklake.operators.asof import nearest_ticks
from ticklake.operators.sentiment import tokens


def _later(time: str, hours: float):
    return F.timestamp_micros(F.unix_micros(time) + F.lit(round(hours * 3_600_000_000)))


def signal_performance(alerts: DataFrame, ticks: DataFrame, horizon_hours: float = 24.0) -> DataFrame:
    """Per coin and signal: alerts, those resolved, their mean return, and the share that moved as the signal says.

    An alert is compared with its coin's first tick ``horizon_hours`` after it
    or later, and resolved if there is one.  Prices should rise after
    'Oversold' and fall after 'Overbought'; an unchanged price is no hit.
    """
    later = _later("timestamp", horizon_hours).alias("ts")
    judged = nearest_ticks(alerts.select("coin", "rsi_signal", "price", later), ticks, forward=True)
    change = (F.col("tick_price") - F.col("price")) / F.col("price")
    hit = F.when(F.col("rsi_signal") == "Oversold", change > 0).otherwise(change < 0)
    return judged.groupBy("coin", "rsi_signal").agg(
        F.count("*").alias("alerts"),
        F.count("tick_price").alias("resolved"),
        F.avg(change).alias("mean_return"),
        F.avg(hit.cast("double")).alias("hit_rate"),
    )


def word_returns(posts: DataFrame, lexicon: DataFrame, ticks: DataFrame, horizon_hours: float = 24.0) -> DataFrame:
    """Per word: the posts that use it and the mean return of their coins in the ``horizon_hours`` after them.

    A post's return runs from its coin's last tick at or before it to the first
    one ``horizon_hours`` after it or later; posts without a time or without
    both ticks are left out.  A word counts once per post, whatever its case.
    ``valence`` is the lexicon's, null for words that it does not hold.
    """
    words = F.array_distinct(tokens(post_text("title", "text")))
    said = posts.where("created is not null").select("coin", words.alias("words"), F.col("created").alias("ts"))
    base = nearest_ticks(said, ticks).where("tick_price is not null")
    base = base.select("coin", "words", F.col("tick_price").alias("base"), _later("ts", horizon_hours).alias("ts"))
    moved = nearest_ticks(base, ticks, forward=True).where("tick_price is not null")
    change = (F.col("tick_price") - F.col("base")) / F.col("base")
    found = moved.select(F.explode("words").alias("word"), change.alias("change")).groupBy("word").agg(
        F.count("*").alias("posts"), F.avg("change").alias("mean_return")
    )
    return found.join(lexicon.select(F.col("token").alias("word"), "valence"), "word", "left")
