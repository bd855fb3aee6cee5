"""Jobs over the tick topic and the stored API payloads.

Parsing and encoding of tick messages, the quote and listing parsers, post
sentiment and the tick producer's assembly step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import cleaning, feed_quality, quotes, sentiment, signals
from ticklake.session import new_work_dir
from ticklake.sources import messages, payloads
from ticklake.sources.tables import price_ticks, read_table


def parse_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks of every message, before cleaning (the debug view)."""
    return messages.parse_ticks(read_table(spark, base_dir, "tick_messages"), keep=("topic_partition", "msg_offset"))


def feed_quality_report(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Accepted and rejected messages per day; rejected ones are kept, with the reason, in the folder ``quarantine``."""
    topic = read_table(spark, base_dir, "tick_messages")
    feed_quality.rejected_messages(topic).write.parquet(quarantine or new_work_dir(spark, "quarantine"))
    return feed_quality.feed_quality_report(topic)


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick row as one JSON message, also published as text lines."""
    ticks = price_ticks(spark, base_dir)
    encoded = messages.encode_messages(ticks, keep=("seq",))
    messages.publish_messages(encoded, new_work_dir(spark, "tick-topic"), key="seq")
    return encoded


def parse_market_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.parse_market_quotes(read_table(spark, base_dir, "market_payloads"))


def parse_exchange_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.parse_exchange_quotes(
        read_table(spark, base_dir, "exchange_payloads"), read_table(spark, base_dir, "market_symbols")
    )


def consensus_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return quotes.consensus_price(parse_market_quotes(spark, base_dir), parse_exchange_quotes(spark, base_dir))


def flatten_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.flatten_posts(read_table(spark, base_dir, "post_listings"))


def _scored(spark: SparkSession, base_dir: str):
    """Listings, the posts they hold, the latest copy of each post, and its score.

    The listings are parsed once, into a table that all later steps read.
    """
    listings = read_table(spark, base_dir, "post_listings")
    parsed = new_work_dir(spark, "listed-posts")
    payloads.listed_posts(listings).write.mode("errorifexists").parquet(parsed)
    occurrences = spark.read.parquet(parsed)
    flat = payloads.latest_copies(occurrences)
    scores = sentiment.score_posts(flat, read_table(spark, base_dir, "sentiment_lexicon"))
    return listings, occurrences, flat, scores


def score_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment.score_posts(flatten_posts(spark, base_dir), read_table(spark, base_dir, "sentiment_lexicon"))


def published_valence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post sentiment with the full rule set (caps, boosters, negation, contrast, punctuation)."""
    listings = read_table(spark, base_dir, "post_listings")
    flat = payloads.flatten_posts(listings)
    return sentiment.score_posts_full(flat, read_table(spark, base_dir, "sentiment_lexicon"))


def coin_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, occurrences, flat, scores = _scored(spark, base_dir)
    return sentiment.coin_sentiment(occurrences, flat, scores, listings)


def sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, flat, scores = _scored(spark, base_dir)
    return sentiment.sentiment_trend(flat, scores)


def post_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, flat, scores = _scored(spark, base_dir)
    return sentiment.post_feed(flat, scores)


def word_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words in posts come before rises or falls of their coin in the day after."""
    ticks = cleaning.series_ticks(price_ticks(spark, base_dir)).select("coin", "timestamp", "seq", "price")
    return signals.word_returns(flatten_posts(spark, base_dir), read_table(spark, base_dir, "sentiment_lexicon"), ticks)


def assembled_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, occurrences, flat, scores = _scored(spark, base_dir)
    feel = sentiment.coin_sentiment(occurrences, flat, scores, listings)
    return quotes.assemble_ticks(parse_market_quotes(spark, base_dir), parse_exchange_quotes(spark, base_dir), feel)


def produce_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble one tick per coin and cycle and publish each as a tick message.

    The assembled ticks are written once as Parquet (cutting the lineage of
    the parsing and scoring steps), published from that table, and returned.
    """
    staged = new_work_dir(spark, "produced-ticks")
    assembled_ticks(spark, base_dir).write.mode("errorifexists").parquet(staged)
    ticks = spark.read.parquet(staged)
    messages.publish_messages(messages.encode_messages(ticks), new_work_dir(spark, "tick-topic"))
    return ticks
