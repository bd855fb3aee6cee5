"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written out and read back: computed once, with short lineage, safe from lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
