"""Technical indicators kept current while ticks stream in, late ticks included.

Per coin, a small state goes from one micro-batch to the next: its last 50
prices, its number of ticks and its exponential averages.  Each micro-batch

1. appends its cleaned ticks to a tick store partitioned by UTC day, and
   their counts per coin and day to a count log;
2. goes on from the state for every coin whose new ticks all follow the ones
   before; nothing stored is read for that;
3. recomputes the other coins, where a tick came late, from their first new
   tick on.  The 10,000 ticks before it serve as warm-up rows, so values equal
   a full recomputation (see :data:`ticklake.operators.series.EMA_HALO`), and
   the day counts say which days of the store hold them;
4. appends the results to a log keyed by ``seq``, and the new state of the
   touched coins to the state log.

:func:`read_indicator_log` returns the newest version of every tick.  All of
these tables are a :class:`ticklake.streaming.batch_store.BatchStore`: a
retried batch replaces what it wrote, and old folders are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators import indicators as I
from ticklake.operators.cleaning import series_ticks
from ticklake.operators.series import EMA_HALO, WINDOW_HALO
from ticklake.session import ensure_utc
from ticklake.streaming.batch_store import MERGE_AFTER, BatchStore, newest

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

STORE = "seq long, coin string, timestamp timestamp, price double, date date"
DAY_COUNTS = "coin string, date date, cnt long"
STATE = (
    "coin string, last struct<timestamp: timestamp, seq: long>, known_n double, known_fast double, known_slow double, "
    "known_signal double, tail array<struct<timestamp: timestamp, seq: long, price: double>>"
)
OUTPUT_COLUMNS = ("seq", "coin", "timestamp", "price") + I.INDICATOR_COLUMNS
RESULTS = (
    "seq long, coin string, timestamp timestamp, price double, "
    + ", ".join(f"{c} double" for c in I.INDICATOR_COLUMNS)
    + ", n long, ema_12 double, ema_26 double"
)


def recompute_from_first_new(
    store: DataFrame, new: DataFrame, day_counts: DataFrame, adjust: bool = False, warm_rows: int = EMA_HALO
) -> DataFrame:
    """Indicators of every stored tick at or after each touched coin's first new tick.

    ``day_counts`` (coin, date, cnt) counts the stored ticks per coin and UTC
    day.  Walking a coin's days back from the day of its first new tick gives
    the earliest day still needed for ``warm_rows`` warm-up ticks and the
    number of ticks on earlier days; the store is then read only for those
    (coin, day) pairs, which a semi-join on the partition columns prunes.
    """
    key = F.struct("timestamp", "seq")
    first = new.groupBy("coin").agg(F.min(key).alias("_first")).withColumn("_first_date", F.to_date("_first.timestamp"))
    days = day_counts.join(first.select("coin", "_first_date"), "coin")
    back = Window.partitionBy("coin").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = days.filter(F.col("date") < F.col("_first_date")).withColumn("_cum", F.sum("cnt").over(back))
    enough = earlier.filter(F.col("_cum") >= F.lit(warm_rows)).groupBy("coin").agg(F.max("date").alias("_from"))
    bounds = (
        first.select("coin", "_first_date")
        .join(enough, "coin", "left")
        .join(days.groupBy("coin").agg(F.min("date").alias("_oldest")), "coin", "left")
        .select("coin", F.coalesce("_from", "_oldest", "_first_date").alias("_from"))
    )
    skipped = (
        days.join(bounds, "coin")
        .filter(F.col("date") < F.col("_from"))
        .groupBy("coin")
        .agg(F.sum("cnt").alias("_skipped"))
    )
    needed = days.join(bounds, "coin").filter(F.col("date") >= F.col("_from")).select("coin", "date")

    touched = store.join(needed, ["coin", "date"], "left_semi").join(first.select("coin", "_first"), "coin")
    later = touched.filter(key >= F.col("_first")).withColumn("_warm", F.lit(False))
    before = touched.filter(key < F.col("_first"))
    newest_first = Window.partitionBy("coin").orderBy(F.desc("timestamp"), F.desc("seq"))
    warm = (
        before.withColumn("_r", F.row_number().over(newest_first))
        .filter(F.col("_r") <= warm_rows)
        .drop("_r")
        .withColumn("_warm", F.lit(True))
    )
    offsets = (
        first.select("coin")
        .join(before.groupBy("coin").agg(F.count(F.lit(1)).alias("_before")), "coin", "left")
        .join(skipped, "coin", "left")
        .select(
            "coin",
            (
                F.coalesce("_skipped", F.lit(0))
                + F.coalesce("_before", F.lit(0))
                - F.least(F.coalesce("_before", F.lit(0)), F.lit(warm_rows))
            ).alias("offset"),
        )
    )
    rows = later.unionByName(warm).select("seq", "coin", "timestamp", "price", "_warm")
    return I.technical_indicators(rows, adjust=adjust, min_rows=0, offsets=offsets, warm="_warm", with_state=True)


def continue_series(states: DataFrame, new: DataFrame, adjust: bool = False) -> DataFrame:
    """Indicators of ticks that all follow the ones their coin's state has seen, from that state alone."""
    touched = states.join(new.select("coin").distinct(), "coin", "left_semi")
    known = [F.when(F.col("_i") == F.size("tail") - 1, F.col(c)).alias(c) for c in I.KNOWN_COLUMNS]
    tails = touched.select("*", F.posexplode("tail").alias("_i", "_t")).select("coin", "_t.*", *known, F.lit(True).alias("_warm"))
    rows = new.select("coin", "timestamp", "seq", "price", F.lit(False).alias("_warm")).unionByName(tails, allowMissingColumns=True)
    offsets = touched.select("coin", (F.col("known_n") - F.size("tail")).cast("long").alias("offset"))
    return I.technical_indicators(rows, adjust=adjust, min_rows=0, offsets=offsets, warm="_warm", known=True, with_state=True)


def next_states(states: DataFrame, results: DataFrame) -> DataFrame:
    """State of every coin in ``results``, the indicators from its first new tick on."""
    key = F.struct("timestamp", "seq")
    values = F.struct(F.col("n").cast("double").alias("known_n"), F.col("ema_12").alias("known_fast"), F.col("ema_26").alias("known_slow"), F.col("macd_signal").alias("known_signal"))
    ends = results.groupBy("coin").agg(F.min(key).alias("_first"), F.max(key).alias("last"), F.max_by(values, key).alias("_v"))
    before = states.select("coin", F.explode("tail").alias("_t")).join(ends.select("coin", "_first"), "coin")
    before = before.where(F.struct("_t.timestamp", "_t.seq") < F.col("_first")).select("coin", "_t.*")
    newest_first = Window.partitionBy("coin").orderBy(F.desc("timestamp"), F.desc("seq"))
    rows = before.unionByName(results.select("coin", "timestamp", "seq", "price")).withColumn("_r", F.row_number().over(newest_first))
    tails = rows.where(F.col("_r") <= WINDOW_HALO).groupBy("coin").agg(F.array_sort(F.collect_list(F.struct("timestamp", "seq", "price"))).alias("tail"))
    return ends.join(tails, "coin").select("coin", "last", "_v.*", "tail")


def start_indicator_stream(
    ticks: DataFrame,
    store_path: str,
    log_path: str,
    checkpoint: str,
    adjust: bool = False,
    trigger: dict | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Keep the indicators of ``ticks`` current.

    ``store_path`` receives the ticks (by day, sorted by coin so that row-group
    statistics narrow a read to the touched coins), their counts per day and
    the coins' states; ``log_path`` the results.  After ``merge_after`` batches their
    folders are merged.
    """
    spark = ticks.sparkSession
    ensure_utc(spark)
    root = store_path.rstrip("/")
    stored_ticks = BatchStore(spark, f"{root}/ticks", STORE, partition_by=["date"], order=["date", "coin", "timestamp", "seq"], merge_after=merge_after)
    day_counts = BatchStore(spark, f"{root}/days", DAY_COUNTS, _total, merge_after=merge_after)
    state_log = BatchStore(spark, f"{root}/states", STATE, newest("coin"), merge_after=merge_after)
    results = BatchStore(spark, log_path, RESULTS, current_results, merge_after=merge_after)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = series_ticks(batch).select("seq", "coin", "timestamp", "price", F.to_date("timestamp").alias("date"))
        stored_ticks.write(new, batch_id)
        new = stored_ticks.read_batch(batch_id)
        day_counts.write(new.groupBy("coin", "date").agg(F.count("*").alias("cnt")), batch_id)
        states = state_log.read(batch_id)
        first = new.groupBy("coin").agg(F.min(F.struct("timestamp", "seq")).alias("_first"))
        late = first.join(states, "coin").where(F.col("_first") <= F.col("last")).select("coin")
        out = continue_series(states.join(late, "coin", "left_anti"), new.join(late, "coin", "left_anti"), adjust)
        if not late.isEmpty():
            late_ticks = new.join(late, "coin", "left_semi")
            out = out.unionByName(recompute_from_first_new(stored_ticks.read(batch_id + 1), late_ticks, day_counts.read(batch_id + 1), adjust))
        results.write(out, batch_id)
        state_log.write(next_states(states, results.read_batch(batch_id)), batch_id)

    return (
        ticks.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def current_results(rows: DataFrame) -> DataFrame:
    """The newest version of every tick among the results of several batches.

    A batch holds all ticks of its coins from their first new one on, so it
    replaces what earlier batches hold from there on.  One row per coin and
    batch says where that is; the results themselves stay where they are.
    """
    firsts = rows.groupBy("coin", "batch").agg(F.min(I.order_key()).alias("_first"))
    later = firsts.select("coin", F.col("batch").alias("_later"), "_first")
    replaced = firsts.select("coin", "batch").join(later, "coin").where("_later > batch")
    replaced = replaced.groupBy("coin", "batch").agg(F.min("_first").alias("_until"))
    current = F.col("_until").isNull() | (I.order_key() < F.col("_until"))
    return rows.join(F.broadcast(replaced), ["coin", "batch"], "left").where(current).select(*rows.columns)


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("coin", "date").agg(F.sum("cnt").alias("cnt"))


def read_indicator_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest computed version of every tick's indicators."""
    return BatchStore(spark, log_path, RESULTS, current_results).read().select(*OUTPUT_COLUMNS)
