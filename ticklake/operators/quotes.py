"""Tick assembly from stored quotes: consensus price, market stats, sentiment.

One tick per coin and polling cycle: the plain mean of all valid quotes
(aggregator ``usd`` and exchange ``last``), the aggregator's market
statistics averaged over the cycle's entries, and the coin's post sentiment
for that cycle.  Everything is an aggregate or equi-join on (coin, cycle_ts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.cleaning import valid_price


def valid_quotes(market_quotes: DataFrame, exchange_quotes: DataFrame) -> DataFrame:
    """All positive, non-NaN quotes as (coin, cycle_ts, price); repeats kept."""
    a = market_quotes.select("coin", "cycle_ts", F.col("usd").alias("price"))
    b = exchange_quotes.select("coin", "cycle_ts", F.col("last").alias("price"))
    return a.unionByName(b).filter(valid_price("price"))


def consensus_price(market_quotes: DataFrame, exchange_quotes: DataFrame) -> DataFrame:
    """Mean of the valid quotes per (coin, cycle_ts) and how many there were."""
    return (
        valid_quotes(market_quotes, exchange_quotes)
        .groupBy("coin", "cycle_ts")
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("n_quotes"))
    )


def assemble_ticks(market_quotes: DataFrame, exchange_quotes: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One tick per (coin, cycle_ts) with at least one valid quote; none otherwise."""
    prices = consensus_price(market_quotes, exchange_quotes).drop("n_quotes")
    stats = market_quotes.groupBy("coin", "cycle_ts").agg(
        F.avg("usd_market_cap").alias("market_cap"),
        F.avg("usd_24h_vol").alias("vol_24h"),
        F.avg("usd_24h_change").alias("change_24h"),
    )
    feel = sentiment.select("coin", "cycle_ts", F.col("sentiment").alias("_s"))
    return (
        prices.join(stats, ["coin", "cycle_ts"], "left")
        .join(feel, ["coin", "cycle_ts"], "left")
        .select(
            "coin",
            "price",
            F.coalesce("market_cap", F.lit(0.0)).alias("market_cap"),
            F.coalesce("vol_24h", F.lit(0.0)).alias("vol_24h"),
            F.coalesce("change_24h", F.lit(0.0)).alias("change_24h"),
            F.coalesce("_s", F.lit(0.0)).alias("sentiment"),
            F.col("cycle_ts").alias("timestamp"),
        )
    )
