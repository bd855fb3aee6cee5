"""What trading brought: realised gains of sells, and each account's value over time."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.asof import nearest_ticks


def realized_gains(ledger: DataFrame) -> DataFrame:
    """Proceeds, cost and gain of every executed sell; units are sold in the order in which they were bought.

    Units of an account's coin are numbered in the order of buying.  A sell
    takes the next numbers, so its cost is what all units up to its last one
    cost, less the same for the sell before it.  The lot that holds a unit is
    the last one that begins before it, which one ordered pass over lots and
    sells together finds, without pairing them.
    """
    place = Window.partitionBy("account_id", "coin")
    so_far = place.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    bought, sold = F.col("trade_type") == "BUY", F.col("trade_type") == "SELL"

    def running(which, column):
        return F.sum(F.when(which, F.col(column)).otherwise(0.0)).over(so_far)

    fills = ledger.where((F.col("status") == "FILLED") & (bought | sold)).select(
        "account_id", "coin", "seq", "ts", "trade_type", "price", "quantity", "total_usd",
        running(bought, "quantity").alias("_bought"), running(bought, "total_usd").alias("_paid"), running(sold, "quantity").alias("_sold"),
    )
    lot = F.struct(
        (F.col("_bought") - F.col("quantity")).alias("start"), (F.col("_paid") - F.col("total_usd")).alias("paid"), F.col("price").alias("price")
    )
    units = fills.withColumn("_lot", F.when(bought, lot)).withColumn("_at", F.when(bought, F.col("_lot.start")).otherwise(F.col("_sold")))
    # A lot that begins where a sell ends comes after it.
    by_unit = place.orderBy("_at", bought, "seq").rowsBetween(Window.unboundedPreceding, 0)
    reached = units.withColumn("_from", F.last("_lot", ignorenulls=True).over(by_unit)).where(sold)
    cost = F.col("_from.paid") + (F.col("_at") - F.col("_from.start")) * F.col("_from.price")
    reached = reached.withColumn("_cost", cost)
    basis = F.col("_cost") - F.coalesce(F.lag("_cost").over(place.orderBy("_at", "seq")), F.lit(0.0))
    return reached.select(
        "account_id", "seq", "ts", "coin", "quantity", F.col("total_usd").alias("proceeds"), basis.alias("cost_basis")
    ).withColumn("gain", F.col("proceeds") - F.col("cost_basis"))


_HELD = "account_id long, row long, seq long, ts timestamp, cash double, coins array<string>, quantities array<double>"


def _holdings(batches):
    """All holdings after every ledger row, from rows that arrive account by account in order of ``seq``.

    Each list begins with an empty entry, so that rows without holdings stay.
    """
    account, row, held = None, 0, {}
    for batch in batches:
        accounts, coins, statuses, after = (batch.column(c).to_pylist() for c in ("account_id", "coin", "status", "position_after"))
        rows, names, amounts, ends = [], [], [], [0]
        for own, coin, status, position in zip(accounts, coins, statuses, after):
            if own != account:
                account, row, held = own, 0, {}
            if status == "FILLED":
                held[coin] = position
                if not position:
                    del held[coin]
            row += 1
            rows.append(row)
            names += [None, *held]
            amounts += [0.0, *held.values()]
            ends.append(len(names))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x) for x in (pa.array(names, pa.string()), pa.array(amounts))]
        columns = [batch.column("account_id"), pa.array(rows), *(batch.column(c) for c in ("seq", "ts", "cash_after")), *lists]
        yield pa.RecordBatch.from_arrays(columns, ["account_id", "row", "seq", "ts", "cash", "coins", "quantities"])


def portfolio_history(ledger: DataFrame, ticks: DataFrame) -> DataFrame:
    """Cash, value of all holdings and their total after every ledger row, at the tick prices of that moment.

    A holding is worth its coin's latest tick at or before the row's time, and
    nothing before the coin's first tick.
    """
    rows = ledger.select("account_id", "seq", "ts", "coin", "status", "cash_after", "position_after")
    held = rows.repartition("account_id").sortWithinPartitions("account_id", "seq").mapInArrow(_holdings, _HELD)
    each = held.select("account_id", "row", "seq", "ts", "cash", F.explode(F.arrays_zip("coins", "quantities")).alias("_h"))
    priced = nearest_ticks(each.select("account_id", "row", "seq", "ts", "cash", F.col("_h.coins").alias("coin"), F.col("_h.quantities").alias("quantity")), ticks)
    value = F.coalesce(F.col("quantity") * F.col("tick_price"), F.lit(0.0))
    totals = priced.groupBy("account_id", "row", "seq").agg(F.first("ts").alias("ts"), F.first("cash").alias("cash"), F.sum(value).alias("holdings_value"))
    return totals.drop("row").withColumn("total_value", F.col("cash") + F.col("holdings_value")).select(
        "account_id", "seq", "ts", "cash", "holdings_value", "total_value"
    )
