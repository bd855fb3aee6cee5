"""The tick producer as a stream over stored payload arrivals.

Aggregator quotes, exchange tickers and forum listings arrive as three
streams, roughly in polling-cycle order and some late.  They are tagged and
unioned into one stream of payloads; each micro-batch

1. appends its payloads to a payload store, whose old folders are merged from
   time to time (see :mod:`ticklake.streaming.batch_store`);
2. finds the ticks it can change: (coin, cycle) pairs of new quotes, and
   every cycle of a coin with new listings (a newer copy of a post can
   change the sentiment of earlier cycles that listed it);
3. assembles those ticks with the batch operators from the quote payloads
   of the affected cycles and the listings of the affected coins only, and
   appends them to an upsert log keyed by (coin, timestamp).

:func:`read_tick_log` keeps the newest version of every tick, so a late
payload revises its cycle's tick and no tick appears twice.  Consumers of the
topic cannot take a message back, so :func:`publish_ticks` sends ticks there
only once their cycles are settled, one message each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators import quotes, sentiment
from ticklake.operators.cleaning import epoch_micros
from ticklake.sources import messages, payloads
from ticklake.session import ensure_utc
from ticklake.streaming.batch_store import MERGE_AFTER, BatchStore, newest

DEFAULT_TRIGGER = {"processingTime": "60 seconds"}

PAYLOADS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("cycle_ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
TICKS = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("vol_24h", T.DoubleType()),
        T.StructField("change_24h", T.DoubleType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def tag_payloads(market: DataFrame, exchange: DataFrame, listings: DataFrame) -> DataFrame:
    """One stream (or table) of payloads of all three kinds."""
    m = market.select(F.lit("market").alias("kind"), F.col("request_id").alias("payload_id"), "cycle_ts", F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("coin"), "body")
    e = exchange.select(F.lit("exchange").alias("kind"), F.col("request_id").alias("payload_id"), "cycle_ts", "symbol", F.lit(None).cast("string").alias("coin"), "body")
    li = listings.select(F.lit("listing").alias("kind"), F.col("listing_id").alias("payload_id"), "cycle_ts", F.lit(None).cast("string").alias("symbol"), "coin", "body")
    return m.unionByName(e).unionByName(li)


def _split(store: DataFrame):
    market = store.filter(F.col("kind") == "market").select(F.col("payload_id").alias("request_id"), "cycle_ts", "body")
    exchange = store.filter(F.col("kind") == "exchange").select(F.col("payload_id").alias("request_id"), "symbol", "cycle_ts", "body")
    listings = store.filter(F.col("kind") == "listing").select(F.col("payload_id").alias("listing_id"), "coin", "cycle_ts", "body")
    return market, exchange, listings


def assemble(store: DataFrame, symbols: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Ticks of every (coin, cycle) from a payload store, as the batch producer makes them."""
    market, exchange, listings = _split(store)
    occurrences = payloads.listed_posts(listings)
    flat = payloads.latest_copies(occurrences)
    scores = sentiment.score_posts(flat, lexicon)
    feel = sentiment.coin_sentiment(occurrences, flat, scores, listings)
    return quotes.assemble_ticks(payloads.parse_market_quotes(market), payloads.parse_exchange_quotes(exchange, symbols), feel)


def touched_keys(new: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(coin, cycle_ts) pairs of new quotes, and coins with new listings."""
    market, exchange, listings = _split(new)
    pairs = (
        payloads.parse_market_quotes(market)
        .select("coin", "cycle_ts")
        .unionByName(payloads.parse_exchange_quotes(exchange, symbols).select("coin", "cycle_ts"))
        .distinct()
    )
    return pairs, listings.select("coin").distinct()


def start_assembly_stream(
    tagged: DataFrame,
    symbols: DataFrame,
    lexicon: DataFrame,
    store_path: str,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    spark = tagged.sparkSession
    ensure_utc(spark)
    arrived = BatchStore(spark, store_path, PAYLOADS, merge_after=merge_after)
    log = BatchStore(spark, log_path, TICKS, newest("coin", "timestamp"), merge_after=merge_after)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.write(batch, batch_id)
        store = arrived.read(batch_id + 1).drop("batch")
        new = arrived.read_batch(batch_id)
        pairs, coins = touched_keys(new, symbols)
        # Only cycles with new quotes, or already-assembled cycles of coins
        # with new listings, can change; quote payloads of other cycles and
        # listings of other coins are not read.
        logged = log.read(batch_id).join(coins, "coin", "left_semi")
        cycles = pairs.select("cycle_ts").unionByName(logged.select(F.col("timestamp").alias("cycle_ts"))).distinct()
        wanted = pairs.select("coin").unionByName(coins).distinct()
        quotes_part = store.filter(F.col("kind") != "listing").join(cycles, "cycle_ts", "left_semi")
        listing_part = store.filter(F.col("kind") == "listing").join(wanted, "coin", "left_semi")
        ticks = assemble(quotes_part.unionByName(listing_part), symbols, lexicon)
        by_pair = ticks.join(pairs.withColumnRenamed("cycle_ts", "timestamp"), ["coin", "timestamp"], "left_semi")
        by_coin = ticks.join(coins, "coin", "left_semi")
        changed = by_pair.unionByName(by_coin).dropDuplicates(["coin", "timestamp"])
        log.write(changed, batch_id)

    return (
        tagged.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_tick_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest assembled version of every (coin, timestamp) tick."""
    return BatchStore(spark, log_path, TICKS, newest("coin", "timestamp")).read().drop("batch")


def publish_ticks(
    spark: SparkSession, log_path: str, topic_path: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> None:
    """Send the ticks of ``since`` <= time < ``until`` to the topic as they stand, one message each.

    Call it once for each stretch of time that no late payload can change any
    more, starting where the last call ended; without limits it sends all.
    """
    ticks = read_tick_log(spark, log_path)
    if since is not None:
        ticks = ticks.filter(F.col("timestamp") >= F.timestamp_micros(F.lit(epoch_micros(since))))
    if until is not None:
        ticks = ticks.filter(F.col("timestamp") < F.timestamp_micros(F.lit(epoch_micros(until))))
    messages.publish_messages(messages.encode_messages(ticks), topic_path)
