"""The lake's many folders are listed, and its ticks computed, no more than once."""

from pyspark.sql import functions as F

from ticklake.schemas import LAKE
from ticklake.sources.lake import read_tick_lake, write_tick_lake


def ticks(spark, coins, days=2):
    """Made-up ticks, one for each coin and day."""
    rows = spark.range(0, coins * days, 1, 2).selectExpr(f"concat('c', id % {coins}) coin", f"timestamp_seconds(86400 * (id div {coins})) timestamp", "1.0D price")
    rows = rows.withColumn("date", F.to_date("timestamp"))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(0.0).alias(f.name) for f in LAKE])


def test_folders_of_all_days_are_listed_in_one_job(spark, tmp_path):
    path = str(tmp_path / "lake")
    write_tick_lake(ticks(spark, coins=40), path)
    spark.sparkContext.setJobGroup("listing", "reading a lake")
    try:
        lake = read_tick_lake(spark, path)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert lake.count() == 80


def test_ticks_are_computed_once_for_a_write(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def price(value):
        calls.add(1)
        return value

    path = str(tmp_path / "lake")
    rows = ticks(spark, coins=5).withColumn("price", price("price"))
    write_tick_lake(rows, path, rows_per_file=1)
    assert calls.value == 10 == read_tick_lake(spark, path).count()
    assert not rows.storageLevel.useMemory, "nothing stays behind"
