"""Packing tokenized documents into training sequences of a fixed length.

Documents end with a marker token; only those longer than a sequence are cut.
The lengths of all pieces are counted, a plan made from these counts
(:mod:`ticklake.llm.packing_plan`) says where the pieces of each length go,
and every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.packing_plan import locate, plan_packing
from ticklake.llm.tokenization import share_definition, shared_coder, tokenizer_path
from ticklake.session import new_work_dir
from ticklake.sources.tables import read_table

CAPACITY = 4096
END_TOKEN = 1
#: Pieces ranked by one task, on average.
RANKED_TOGETHER = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Tokens of every text and ``end_token``, cut into pieces of at most ``capacity`` tokens.

    ``piece`` counts from 0, ``start`` says how many tokens of the text come
    before the piece, and ``ids`` holds little-endian unsigned 32-bit
    integers.  A null text is an empty one, whose only token is ``end_token``.
    Rows with equal or null ids stay separate texts.
    """
    shared = share_definition(docs.sparkSession, tokenizer_file)
    end, step = np.uint32(end_token).tobytes(), 4 * capacity
    names = [field.split()[0] for field in PIECES.split(", ")]

    def cut(batches):
        coder = shared_coder(shared)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.slice(lo, 500)
                ids = [own + end for own in coder.encode_ids(some.column(1))]
                row = [i for i, own in enumerate(ids) for _ in range(0, len(own), step)]
                at = [a for own in ids for a in range(0, len(own), step)]
                parts = [ids[i][a : a + step] for i, a in zip(row, at)]
                start = np.array(at, np.int64) // 4
                columns = [
                    some.column(0).take(pa.array(row, pa.int64())),
                    pa.array(start // capacity, pa.int32()),
                    pa.array(start),
                    pa.array([len(part) // 4 for part in parts], pa.int64()),
                    pa.array(parts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences, filled from 0 on without gaps.

    ``pieces`` needs the columns doc_id, piece and length (1 to ``capacity``);
    others are carried along.  It is read three times, so store it first.
    Which of two equally long pieces goes where depends on their ids alone.
    """
    shards = max(1, pieces.count() // RANKED_TOGETHER) * 8
    keyed = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    counts = keyed.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    # At most ``capacity`` rows reach the driver, and the plan's size depends on the capacity alone.
    lengths = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        lengths[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(lengths, capacity).arrays())

    place = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_rank", F.row_number().over(place) - 1).join(before, ["length", "_shard"])
    rows = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))
    names = pieces.columns
    at, last = names.index("length"), len(names)

    def assign(batches):
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, last))
            found = locate(plan.value, length, rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:last], *map(pa.array, found)], [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset"))])
    return rows.mapInArrow(assign, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, with the document, offset and length of each piece in it, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    joined = F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id",
        joined.alias("ids"),
        F.transform("_parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["offset"].alias("offset"), p["length"].alias("length"))).alias("pieces"),
    )


def document_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_path())
    path = new_work_dir(spark, "pieces")
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack_pieces(spark.read.parquet(path))
