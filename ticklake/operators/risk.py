"""Daily returns of all coins taken together: which coins move alike, and what holdings could lose in a day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.indicators import order_key

#: Coins are dealt to this many blocks; every two blocks meet in one task.
BLOCKS = 16
#: One scenario in this many is worse than the value at risk.
TAIL = 20


def day_returns(ticks: DataFrame) -> DataFrame:
    """``day_return`` of each coin and UTC day: its last price against that of the day before.

    Days whose day before has no tick are left out.  Ticks need a coin, a time and a price above zero.
    """
    closes = ticks.groupBy("coin", F.to_date("timestamp").alias("date")).agg(F.max_by("price", order_key()).alias("close"))
    before = F.lag(F.struct("date", "close")).over(Window.partitionBy("coin").orderBy("date"))
    return (
        closes.withColumn("before", before)
        .where(F.col("date") == F.date_add("before.date", 1))
        .select("coin", "date", ((F.col("close") - F.col("before.close")) / F.col("before.close")).alias("day_return"))
    )


def _correlate(table: pa.Table) -> pa.Table:
    """Correlation of every pair of coins of two blocks over the days that both have."""
    coins, block = table["coin"].to_pylist(), table["block"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    dates = table["dates"].combine_chunks()
    owner = np.repeat(np.arange(len(coins)), dates.value_lengths().to_numpy())
    days, day = np.unique(dates.flatten().to_numpy(), return_inverse=True)
    has, value = np.zeros((len(coins), len(days)), bool), np.zeros((len(coins), len(days)))
    has[owner, day] = True
    value[owner, day] = table["returns"].combine_chunks().flatten().to_numpy()
    out = [[], [], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, bool)]]
    others = np.flatnonzero(block == high)
    for i in np.flatnonzero(block == low):
        them = others[others > i] if low == high else others
        them = them[(has[i] & has[them]).sum(axis=1) >= 2]
        both = has[i] & has[them]
        n = both.sum(axis=1)
        spread, fixed = [], np.zeros(len(them), bool)
        for x in (np.broadcast_to(value[i], both.shape), value[them]):
            fixed |= np.where(both, x, np.inf).min(axis=1) == np.where(both, x, -np.inf).max(axis=1)
            spread.append(np.where(both, x - (np.where(both, x, 0).sum(axis=1) / n)[:, None], 0))
        a, b = spread
        with np.errstate(invalid="ignore", divide="ignore"):
            r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        out[0] += [min(coins[i], coins[j]) for j in them]
        out[1] += [max(coins[i], coins[j]) for j in them]
        for column, found in zip(out[2:], (n, r, fixed)):
            column.append(found)
    n, r, fixed = map(np.concatenate, out[2:])
    columns = [pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(n, pa.int64()), pa.array(r, mask=fixed)]
    return pa.table(columns, ["coin_a", "coin_b", "days", "correlation"])


def coin_correlations(ticks: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Pearson correlation of the daily returns of every two coins with two common days or more.

    It is null where a coin's return is the same on all common days.  Each coin
    travels as one row of its daily returns to the tasks where its block meets
    the others, so pairs are never shuffled day by day.
    """
    series = day_returns(ticks).groupBy("coin").agg(F.collect_list(F.struct(F.unix_date("date").alias("d"), F.col("day_return").alias("r"))).alias("s"))
    dealt = series.select(
        "coin", F.col("s.d").alias("dates"), F.col("s.r").alias("returns"), F.pmod(F.xxhash64("coin"), F.lit(blocks)).cast("int").alias("block")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return dealt.groupBy("low", "high").applyInArrow(_correlate, "coin_a string, coin_b string, days long, correlation double")


def portfolio_risk(accounts: DataFrame, valuation: DataFrame, returns: DataFrame) -> DataFrame:
    """What each account's present holdings would have gained or lost on every past day: the worst and the 5 % worst result.

    ``accounts`` lists account_id, repeated or not; ``valuation`` holds the
    value of each holding, ``returns`` the ``day_returns`` of all coins.  All
    days with any return are scenarios; a coin without one on a day adds
    nothing.  Only days that move an account are computed: its other days
    are zeros, which are counted instead of stored.
    """
    results = (
        valuation.where("value != 0")
        .select("account_id", "coin", "value")
        .join(returns, "coin")
        .groupBy("account_id", "date")
        .agg(F.sum(F.col("value") * F.col("day_return")).alias("result"))
    )
    moved = results.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("result", "date"))).alias("own"))
    worth = valuation.groupBy("account_id").agg(F.sum("value").alias("value"))
    # One row with one date per calendar day goes to all tasks.
    days = returns.agg(F.collect_set("date").alias("days"))
    nothing = F.array().cast("array<struct<result:double,date:date>>")
    table = (
        accounts.select("account_id").distinct().join(worth, "account_id", "left").join(moved, "account_id", "left").crossJoin(F.broadcast(days))
        .withColumns({"own": F.coalesce("own", nothing), "n": F.size("days")})
        .withColumns({
            "still": F.array_min(F.array_except("days", F.col("own.date"))),
            "zeros": F.col("n") - F.size("own"),
            "losses": F.size(F.filter("own", lambda x: x["result"] < 0)),
            "k": F.ceil(F.col("n") / TAIL).cast("int"),
        })
    )
    unmoved = F.when(F.col("still").isNotNull(), F.struct(F.lit(0.0).alias("result"), F.col("still").alias("date")))
    worst = F.array_min(F.array(F.get("own", F.lit(0)), unmoved))
    ranked = (
        F.when(F.col("k") <= F.col("losses"), F.get("own", F.col("k") - 1)["result"])
        .when(F.col("k") <= F.col("losses") + F.col("zeros"), F.lit(0.0))
        .otherwise(F.get("own", F.col("k") - F.col("zeros") - 1)["result"])
    )
    return table.select(
        "account_id",
        F.coalesce("value", F.lit(0.0)).alias("holdings_value"),
        F.col("n").cast("long").alias("scenarios"),
        worst["date"].alias("worst_day"),
        worst["result"].alias("worst_result"),
        F.when(F.col("n") > 0, ranked).alias("var_95"),
    )
