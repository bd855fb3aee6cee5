import datetime as dt
from collections import Counter
from pathlib import Path

from ticklake.plans.ingest import read_lake, run_tick_stream
from ticklake.sources.compaction import compact_tick_lake, read_compacted


def test_compaction_keeps_every_row_while_the_stream_goes_on(spark, tmp_path):
    landing, lake, merged, checkpoint = (str(tmp_path / n) for n in ("landing", "lake", "merged", "checkpoint"))

    def arrive(offset, *values):
        # Made-up messages; each call is one micro-batch.
        now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
        rows = [(v.encode(), "t", 0, offset + i, now) for i, v in enumerate(values)]
        schema = "value binary, topic string, topic_partition int, msg_offset long, published_at timestamp"
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        run_tick_stream(spark, landing, lake, checkpoint)

    def rows(frame):
        return Counter(map(tuple, frame.select("coin", "price", "timestamp", "date").collect()))

    def files(generation):
        return Counter(str(p.parent) for p in Path(merged, f"generation={generation}").rglob("*.parquet"))

    tick = '{"coin":"btc","price":%s,"timestamp":"2026-03-0%sT00:00:00Z"}'
    assert not compact_tick_lake(spark, lake, merged) and read_compacted(spark, merged).count() == 0
    arrive(0, tick % (1, 1), tick % (1, 1), '{"price":5}')
    arrive(10, tick % (2, 1), tick % (3, 2))
    assert compact_tick_lake(spark, lake, merged)
    assert rows(read_compacted(spark, merged)) == rows(read_lake(spark, lake)) and set(files(0).values()) == {1} and len(files(0)) == 3
    assert not compact_tick_lake(spark, lake, merged)

    arrive(20, tick % (4, 2), '{"coin":null,"price":6}')
    assert compact_tick_lake(spark, lake, merged)
    assert rows(read_compacted(spark, merged)) == rows(read_lake(spark, lake))
    assert sum(rows(read_lake(spark, lake)).values()) == 7
    assert set(files(1).values()) == {1} and len(files(1)) == 2, "only the days with new ticks are written again"

    Path(merged, "generation=2").mkdir()  # left by a run that failed
    assert rows(read_compacted(spark, merged)) == rows(read_lake(spark, lake))


def test_stream_adds_one_file_to_a_folder_per_batch(spark, tmp_path):
    landing, lake, checkpoint = (str(tmp_path / n) for n in ("landing", "lake", "checkpoint"))
    # Made-up messages in eight files, which several tasks read.
    value = """binary(concat('{"coin":"btc","price":', id + 1, ',"timestamp":"2026-03-01T00:00:00Z"}')) value"""
    messages = spark.range(0, 80, 1, 8).selectExpr(value, "'t' topic", "0 topic_partition", "id msg_offset", "timestamp '2026-03-01' published_at")
    messages.write.parquet(landing)
    run_tick_stream(spark, landing, lake, checkpoint)
    assert read_lake(spark, lake).count() == 80 and len(list(Path(lake).rglob("*.parquet"))) == 1


def test_stream_makes_the_files_of_a_batch_in_several_tasks(spark, tmp_path):
    landing, lake, checkpoint = (str(tmp_path / n) for n in ("landing", "lake", "checkpoint"))
    # Made-up messages of 40 coins.
    value = """binary(concat('{"coin":"c', id, '","price":1,"timestamp":"2026-03-01T00:00:00Z"}')) value"""
    messages = spark.range(0, 40, 1, 2).selectExpr(value, "'t' topic", "0 topic_partition", "id msg_offset", "timestamp '2026-03-01' published_at")
    messages.write.parquet(landing)
    run_tick_stream(spark, landing, lake, checkpoint)
    files = [p.name for p in Path(lake).rglob("*.parquet")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
