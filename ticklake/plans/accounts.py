"""Account jobs: settle order logs, value holdings, list orders and trades.

The ledger is settled once per job and written as Parquet under the shared
folder, one account after another; the views read that table,
which also cuts the lineage back to the settlement step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import cleaning, gains, indicators, ledger as L, risk
from ticklake.operators.settlement import settle_orders as settle
from ticklake.schemas import LEDGER, LEDGER_COLUMNS
from ticklake.session import new_work_dir
from ticklake.sources.tables import price_ticks, trade_orders


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Store the ledger as settlement leaves it: each account in one file, in order of ``seq``."""
    ledger.write.mode("errorifexists").parquet(path)


def settled_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_work_dir(spark, "ledger")
    write_ledger(settle(trade_orders(spark, base_dir)), path)
    return spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)


def _prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.series_ticks(price_ticks(spark, base_dir)).select("coin", "timestamp", "seq", "price")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.latest_prices(_prices(spark, base_dir))


def settle_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full ledger: one row per order with status, quantity, cash and holding after it."""
    return settled_ledger(spark, base_dir)


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.positions(settled_ledger(spark, base_dir))


def trade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.trade_counts(settled_ledger(spark, base_dir))


def recent_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.recent_trades(settled_ledger(spark, base_dir))


def market_buys(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.market_buys(settled_ledger(spark, base_dir))


def market_sells(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.market_sells(settled_ledger(spark, base_dir))


def limit_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.limit_orders(settled_ledger(spark, base_dir))


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.open_orders(settled_ledger(spark, base_dir))


def portfolio_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.portfolio_valuation(settled_ledger(spark, base_dir), _latest(spark, base_dir))


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = settled_ledger(spark, base_dir)
    return L.portfolio_summary(ledger, L.portfolio_valuation(ledger, _latest(spark, base_dir)))


def account_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.account_report_text(portfolio_summary(spark, base_dir))


def holdings_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.holdings_report_text(portfolio_valuation(spark, base_dir))


def format_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.format_time_columns(trade_orders(spark, base_dir))


def price_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the latest cleaned tick price of its coin at or before its time."""
    return L.price_orders(trade_orders(spark, base_dir), _prices(spark, base_dir))


def realized_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain or loss of every executed sell, units sold in the order in which they were bought."""
    return gains.realized_gains(settled_ledger(spark, base_dir))


def portfolio_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's equity curve: its total value after every row of its ledger."""
    return gains.portfolio_history(settled_ledger(spark, base_dir), _prices(spark, base_dir))


def portfolio_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each account's present holdings could lose in a day, by the returns of all past days.

    Daily returns are written once, as three steps read them.
    """
    path = new_work_dir(spark, "day-returns")
    risk.day_returns(_prices(spark, base_dir)).write.parquet(path)
    ledger = settled_ledger(spark, base_dir)
    return risk.portfolio_risk(ledger, L.portfolio_valuation(ledger, _latest(spark, base_dir)), spark.read.parquet(path))
