"""Stored API payloads: aggregator quotes, exchange tickers, forum listings.

The producer stores each response body as JSON text; these parsers turn the
bodies into tables with JSON functions and fixed schemas, entirely JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.labels import FORUM_BASE_URL
from ticklake.sources.strict_json import json_object, number, string

_QUOTES = "map<string, struct<usd: variant, usd_market_cap: variant, usd_24h_vol: variant, usd_24h_change: variant>>"

_LISTING = (
    "struct<data: struct<children: array<struct<data: struct<"
    "id: variant, title: variant, selftext: variant, permalink: variant, created_utc: variant>>>>>"
)

#: Quote currency of the exchange markets that are used.
QUOTE_SUFFIX = "/USDT"


def parse_market_quotes(payloads: DataFrame) -> DataFrame:
    """One row per coin entry of each aggregator body.

    A body counts only when it is one JSON object whose every value is an
    object; error objects, truncated or empty text give no rows.  ``usd`` is
    kept as given (null unless a JSON number); the three statistics read
    0.0 when absent or null.
    """
    entries = json_object(F.col("body"), _QUOTES)
    valid = payloads.select("request_id", "cycle_ts", entries.alias("_m")).filter(
        F.forall(F.map_values("_m"), lambda v: v.isNotNull())
    )
    e = valid.select("request_id", "cycle_ts", F.explode("_m").alias("coin", "_e"))
    return e.select(
        "request_id",
        "cycle_ts",
        "coin",
        number(F.col("_e.usd")).alias("usd"),
        F.coalesce(number(F.col("_e.usd_market_cap")), F.lit(0.0)).alias("usd_market_cap"),
        F.coalesce(number(F.col("_e.usd_24h_vol")), F.lit(0.0)).alias("usd_24h_vol"),
        F.coalesce(number(F.col("_e.usd_24h_change")), F.lit(0.0)).alias("usd_24h_change"),
    )


def parse_exchange_quotes(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Last prices of listed USDT markets, mapped to coin ids (exact symbol match).

    ``symbols`` is the fixed market table; the join against it is broadcast
    by AQE once its runtime size is known to be small.
    """
    listed = symbols.filter(F.endswith("symbol", F.lit(QUOTE_SUFFIX))).select("symbol", "coin")
    last = number(json_object(F.col("body"), "struct<last: variant>")["last"])
    return payloads.join(listed, "symbol").select("request_id", "cycle_ts", "symbol", "coin", last.alias("last"))


def flatten_posts(listings: DataFrame, base_url: str = FORUM_BASE_URL) -> DataFrame:
    """One row per distinct post of a coin over all its stored listings.

    When copies of a post differ, the one from the listing with the latest
    ``cycle_ts`` (then the greatest ``listing_id``) wins.
    """
    return latest_copies(listed_posts(listings, base_url))


def listed_posts(listings: DataFrame, base_url: str = FORUM_BASE_URL) -> DataFrame:
    """Every post occurrence of every listing, with the listing's coin and cycle.

    A body counts only when it is one JSON object; fields of another type than
    a post's are null, and posts whose id is not a string are left out.
    """
    children = json_object(F.col("body"), _LISTING)["data"]["children"]
    posts = listings.select("listing_id", "coin", "cycle_ts", F.explode(children).alias("_c")).select("listing_id", "coin", "cycle_ts", "_c.data.*")
    return posts.select(
        "listing_id",
        "coin",
        "cycle_ts",
        string(F.col("id")).alias("post_id"),
        string(F.col("title")).alias("title"),
        F.coalesce(string(F.col("selftext")), F.lit("")).alias("text"),
        F.concat(F.lit(base_url), string(F.col("permalink"))).alias("link"),
        F.timestamp_seconds(number(F.col("created_utc"))).alias("created"),
    ).where("post_id is not null")


def latest_copies(occurrences: DataFrame) -> DataFrame:
    pick = F.max_by(F.struct("title", "text", "link", "created"), F.struct("cycle_ts", "listing_id"))
    return occurrences.groupBy("coin", "post_id").agg(pick.alias("_p")).select(
        "coin", "post_id", "_p.title", "_p.text", "_p.link", "_p.created"
    )
