"""Tick cleaning and the tick filters.

Cleaning keeps ticks whose price is a positive number, zero-fills the four
market metrics and adds the UTC calendar date used as the lake's first
partition level.  The same column expressions serve batch and stream inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.schemas import METRICS


def valid_price(price: Column | str = "price") -> Column:
    """Non-null, not NaN and above zero (Spark orders NaN above every number)."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p > F.lit(0.0))


def zero_filled(name: str) -> Column:
    """A metric with null and NaN read as 0.0."""
    c = F.col(name)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def drop_invalid_prices(ticks: DataFrame) -> DataFrame:
    return ticks.filter(valid_price())


def fill_missing_metrics(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns({m: zero_filled(m) for m in METRICS})


def with_partition_date(ticks: DataFrame) -> DataFrame:
    """Add ``date``, the UTC calendar day of ``timestamp`` (null stays null)."""
    return ticks.withColumn("date", F.to_date("timestamp"))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop bad prices, zero-fill the metrics, add the UTC date.

    Idempotent: cleaning a cleaned table changes nothing.  Coin and timestamp
    are kept as given, nulls included; repeated rows all stay.
    """
    return with_partition_date(fill_missing_metrics(drop_invalid_prices(ticks)))


def series_ticks(ticks: DataFrame) -> DataFrame:
    """Cleaned ticks that can take part in a per-coin time series.

    Those need a coin and a timestamp; metrics read as 0.0 when missing.
    """
    return fill_missing_metrics(
        ticks.filter(valid_price() & F.col("coin").isNotNull() & F.col("timestamp").isNotNull())
    )


def select_coins(ticks: DataFrame, coins: Iterable[str]) -> DataFrame:
    """Rows whose coin equals one of ``coins`` exactly; an empty list gives none."""
    wanted = sorted(set(coins))
    if not wanted:
        return ticks.limit(0)
    return ticks.filter(F.col("coin").isin(wanted))


def epoch_micros(moment: dt.datetime) -> int:
    """Microseconds since 1970 of a moment; one without a zone is in UTC, whatever the machine's own zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def latest_micros(ticks: DataFrame) -> int | None:
    """The greatest non-null timestamp of ``ticks`` in microseconds since 1970 (one small aggregate job).

    Reports filter on ``as_of`` minus a period; as a literal the cutoff is
    pushed into the Parquet scan (row-group skipping, date-partition pruning
    on a lake), which a scalar subquery would not be.
    """
    return ticks.agg(F.max(F.unix_micros("timestamp"))).first()[0]


def trailing(ticks: DataFrame, as_of: Column | dt.datetime | None = None, hours: float = 24.0) -> DataFrame:
    """Ticks with ``timestamp >= as_of - hours``: inclusive start, no upper bound.

    ``as_of`` defaults to the latest timestamp of ``ticks``.  When ``as_of`` is
    a literal the matching ``date`` predicate is added too, so a lake scan
    prunes the date partitions before the cutoff.
    """
    if as_of is None:
        as_of = latest_micros(ticks)
        if as_of is None:
            return ticks.limit(0)
    micros = int(round(hours * 3600 * 1_000_000))
    if isinstance(as_of, dt.datetime):
        as_of = epoch_micros(as_of)
    if isinstance(as_of, int):
        out = ticks.filter(F.col("timestamp") >= F.timestamp_micros(F.lit(as_of - micros)))
        if "date" in ticks.columns:
            first_day = dt.date(1970, 1, 1) + dt.timedelta(days=(as_of - micros) // 86_400_000_000)
            out = out.filter(F.col("date") >= F.lit(first_day))
        return out
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(micros))
    return ticks.filter(F.col("timestamp") >= cutoff)


def between_dates(ticks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Ticks whose UTC date lies in ``[start, end]``; a null date never does."""
    date = F.col("date") if "date" in ticks.columns else F.to_date("timestamp")
    return ticks.filter((date >= F.lit(start)) & (date <= F.lit(end)))


def merge_live_and_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """UNION ALL of live and backfilled ticks by column name, duplicates kept."""
    return live.withColumn("source", F.lit("live")).unionByName(
        history.withColumn("source", F.lit("history")), allowMissingColumns=True
    )


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """At most one row per (coin, timestamp); nulls form a key of their own."""
    return ticks.dropDuplicates(["coin", "timestamp"])
