"""The tick lake and rollup tables on Parquet.

The lake is Parquet partitioned by ``date`` then ``coin``.  Batch writes
go to their own folder: a streaming sink's folder is read through its commit
log, which would not see files a batch job added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.schemas import LAKE, TICK
from ticklake.session import kept

LAKE_PARTITIONS = ("date", "coin")

HOURLY = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("window_start_1h", T.TimestampType()),
        T.StructField("window_end_1h", T.TimestampType()),
        T.StructField("rolling_avg_1h", T.DoubleType()),
        T.StructField("tick_count", T.LongType()),
    ]
)
DAILY = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("window_start_24h", T.TimestampType()),
        T.StructField("window_end_24h", T.TimestampType()),
        T.StructField("rolling_avg_24h", T.DoubleType()),
        T.StructField("tick_count", T.LongType()),
    ]
)


#: Target rows per lake file; a (date, coin) pair with more is split.
ROWS_PER_FILE = 1_000_000


def write_tick_lake(ticks: DataFrame, path: str, mode: str = "append", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write cleaned ticks partitioned by date, then coin.

    Rows are counted per (date, coin) first.  Each pair then goes to one write
    task, except that a pair with more than ``rows_per_file`` rows is salted
    over ``ceil(rows / rows_per_file)`` tasks, so a hot coin-day is written in
    parallel and every file stays near the target size.  The ticks are kept
    between count and write, so that parsing or reading them happens once.  The
    shuffle uses the session's shuffle partition count, which AQE does not
    coalesce for an explicit count.
    """
    keys = list(LAKE_PARTITIONS)
    with kept(ticks):
        counts = ticks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        busy = F.broadcast(counts.where(F.col("_rows") > rows_per_file)).alias("c")
        joined = ticks.alias("t").join(busy, [F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys], "left")
        cols = [F.col(f"t.{c}") for c in ticks.columns]
        spread = F.coalesce(F.ceil(F.col("c._rows") / F.lit(rows_per_file)), F.lit(1))
        salted = joined.select(*cols, F.pmod(F.xxhash64(*cols), spread).alias("_salt"))
        parts = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = salted.repartition(parts, *keys, "_salt").drop("_salt")
        out.write.mode(mode).partitionBy(*keys).parquet(path)


def lake_schema(extra: T.StructType | None = None) -> T.StructType:
    fields = list(LAKE.fields)
    if extra is not None:
        fields = list(extra.fields) + fields
    return T.StructType(fields)


_LIST_HERE = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def read_tick_lake(spark: SparkSession, path: str, extra: T.StructType | None = None) -> DataFrame:
    """Scan the lake; ``date`` and ``coin`` come back from the folder names.

    The schema is given explicitly, so partition values are not type-inferred
    (a coin such as '1inch' stays a string) and a missing value reads as null.
    Its many folders are listed in one job; by default Spark runs one for every day.
    """
    before = spark.conf.get(_LIST_HERE)
    spark.conf.set(_LIST_HERE, "0")
    try:
        return spark.read.schema(lake_schema(extra)).parquet(path)
    finally:
        spark.conf.set(_LIST_HERE, before)


def empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE)


def write_rollup(rollup: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a rollup table (small: one row per coin and window)."""
    rollup.write.mode(mode).parquet(path)


def read_rollup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def register_views(spark: SparkSession, lake: DataFrame, hourly: DataFrame, daily: DataFrame) -> None:
    """Expose the lake and both rollups to SQL as ``raw_crypto``, ``agg_1h`` and ``agg_24h``."""
    lake.createOrReplaceTempView("raw_crypto")
    hourly.createOrReplaceTempView("agg_1h")
    daily.createOrReplaceTempView("agg_24h")


def tick_columns() -> list[str]:
    return [f.name for f in TICK.fields]


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds any data file yet (an empty lake is not an error)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


__all__ = [
    "write_tick_lake",
    "read_tick_lake",
    "write_rollup",
    "read_rollup",
    "register_views",
    "has_files",
    "empty_lake",
    "F",
]
