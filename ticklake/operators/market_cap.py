"""Market capitalisation of the whole market, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.cleaning import valid_price
from ticklake.operators.indicators import order_key


def total_market_cap(ticks: DataFrame) -> DataFrame:
    """Total, number of coins, leading coin and its share (percent) of every clock hour from the first tick to the last.

    A coin counts with its last known value, however old.  Names that differ
    only in case or outer spaces are one coin.  Ticks need a coin, a time, and
    a price and market cap above zero.

    A value holds from its hour to the coin's next one.  This span is cut into
    blocks of 1, 2, 4, ... hours, at most two of each size, which are summed
    over all coins; an hour then adds up the one block of each size around it.
    So quiet hours and coins cost nothing, and no task needs all coins.
    """
    known = ticks.where(valid_price() & valid_price("market_cap") & F.col("coin").isNotNull() & F.col("timestamp").isNotNull())
    hour = F.floor(F.unix_seconds("timestamp") / F.lit(3600)).cast("long")
    hourly = known.groupBy(F.lower(F.trim("coin")).alias("coin"), hour.alias("hour")).agg(F.max_by("market_cap", order_key()).alias("cap"))
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    until = F.lead("hour").over(Window.partitionBy("coin").orderBy("hour"))
    # One row of two numbers goes to all tasks.
    held = hourly.withColumn("until", until).crossJoin(F.broadcast(span)).select(
        "coin", "cap", (F.col("hour") - F.col("first")).alias("a"), (F.coalesce("until", F.col("last") + 1) - F.col("first")).alias("b"), "first", "last"
    )

    def sizes(hours):
        return F.sequence(F.lit(0), F.ceil(F.log2(hours + 1)).cast("int"))

    # At each size a span begins at block ``lo`` and ends before ``hi``; what the next size cannot cover is taken here.
    level = held.select("coin", "cap", "a", "b", F.explode(sizes(F.col("b") - F.col("a"))).alias("size"))
    level = level.withColumns({"lo": F.expr("(a + shiftleft(1L, size) - 1) div shiftleft(1L, size)"), "hi": F.expr("b div shiftleft(1L, size)")})
    edges = F.array(F.when(F.col("lo") % 2 == 1, F.col("lo")), F.when(F.col("hi") % 2 == 1, F.col("hi") - 1))
    blocks = level.where("lo < hi").select("coin", "cap", "size", F.explode(edges).alias("block")).where("block is not null")
    summed = blocks.groupBy("size", "block").agg(
        F.sum("cap").alias("cap"), F.count("*").alias("coins"), F.min(F.struct((-F.col("cap")).alias("less"), "coin")).alias("top")
    )
    hours = span.where("first is not null").select("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("first"))).alias("h"), "last")
    around = hours.select("first", "h", F.explode(sizes(F.col("last") - F.col("first") + 1)).alias("size"))
    around = around.withColumn("block", F.expr("h div shiftleft(1L, size)"))
    total = around.join(summed, ["size", "block"]).groupBy("first", "h").agg(
        F.sum("cap").alias("total_market_cap"), F.sum("coins").alias("coins"), F.min("top").alias("top")
    )
    return total.select(
        F.timestamp_seconds((F.col("first") + F.col("h")) * 3600).alias("hour_start"),
        "total_market_cap",
        "coins",
        F.col("top.coin").alias("top_coin"),
        (-F.col("top.less") / F.col("total_market_cap") * 100).alias("top_share"),
    )
