"""Reading the stored tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base
folder.  Reads are plain ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def price_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_ticks")


def trade_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_orders")
