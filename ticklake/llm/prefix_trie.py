"""The trie of turns that conversations begin with, for sharing work on common prefixes.

Every conversation is a path from the root.  Most paths soon leave all others,
so a count-min sketch of prefix digests is made first: it never counts too
few, and a prefix that it counts once belongs to one conversation alone, as
does everything after it.  Such tails are written out where they are; only
prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.stored import stored

#: Counters in each of the sketch's two lines: eight a prefix, within these bounds.
LEAST_WIDTH = 1 << 16
GREATEST_WIDTH = 1 << 26
#: Prefixes of more conversations than this share of all rows are sent to all tasks; there are at most this many.
BROADCAST_NODES = 100_000
#: Conversation ids joined into one text before they are hashed in order.
IDS_TOGETHER = 100_000

_BLOCK = 1 << 16
_FLUSH_ROWS = 1 << 20
_PREFIX = ["k1", "k2"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix, the empty one included, with a 128-bit digest of its turns.

    ``p1`` and ``p2`` are the digest of the prefix without its last turn.
    """
    text = F.coalesce("text", F.lit(""))
    content = [F.coalesce("role", F.lit("")), text]
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("kind"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = turns if conversations is None else conversations
    starts = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    blank = starts.select("conv_id", *[F.lit(0).cast(known.schema[c].dataType).alias(c) for c in known.columns[1:]])
    path = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "a", "b")
    so_far = path.rowsBetween(Window.unboundedPreceding, 0)
    rows = known.unionByName(blank).withColumn("depth", F.row_number().over(path).cast("long") - 1)
    rows = rows.withColumns({k: F.bit_xor(F.xxhash64(F.lit(i), "depth", "a", "b")).over(so_far) for i, k in enumerate(_PREFIX)})
    return rows.select(
        "conv_id",
        "depth",
        *_PREFIX,
        F.lag("k1").over(path).alias("p1"),
        F.lag("k2").over(path).alias("p2"),
        "bytes",
        F.lead("depth").over(path).isNull().alias("ends"),
    )


def seen_twice(digests: DataFrame, width: int) -> np.ndarray:
    """Which counters of a count-min sketch of the digests exceed one: a bitmap for each of its two lines.

    Tasks count cells of their own rows; counts of a block of cells are
    added up in one task, which returns one bit per cell.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def flush():
            for line in range(2):
                cells, n = np.unique(np.concatenate([b[line] for b in held]), return_counts=True)
                block, first = np.unique(cells >> 16, return_index=True)
                for own, lo, hi in zip(block.tolist(), first, [*first[1:], len(cells)]):
                    yield line, own, (cells[lo:hi] & 0xFFFF).astype(np.uint16).tobytes(), np.minimum(n[lo:hi], 2).astype(np.uint8).tobytes()

        for batch in batches:
            held.append([batch.column(i).to_numpy() & (width - 1) for i in range(2)])
            rows += len(batch)
            if rows >= _FLUSH_ROWS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*flush()))), ["line", "block", "cells", "n"])
                held, rows = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*flush()))), ["line", "block", "cells", "n"])

    def add(batches) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = sums.setdefault((row["line"], row["block"]), np.zeros(_BLOCK, np.uint8))
                cells = np.frombuffer(row["cells"], np.uint16)
                own[cells] = np.minimum(own[cells] + np.frombuffer(row["n"], np.uint8), 2)
        for (line, block), own in sums.items():
            columns = [pa.array([line]), pa.array([block]), pa.array([np.packbits(own > 1, bitorder="little").tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["line", "block", "bits"])

    counted = digests.select(*_PREFIX).mapInArrow(count, "line long, block long, cells binary, n binary")
    blocks = counted.repartition("line", "block").mapInArrow(add, "line long, block long, bits binary")
    bitmap = np.zeros((2, width // 8), np.uint8)
    for row in blocks.toLocalIterator():
        at = row.block * (_BLOCK // 8)
        bitmap[row.line, at : at + _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _marked(rows: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``rows`` with ``tail``: the prefix without its last turn is proven to belong to one conversation."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)
    names = rows.columns
    at = [names.index("p1"), names.index("p2")]

    def mark(batches):
        lines = shared.value
        for batch in batches:
            tail = np.zeros(len(batch), bool)
            for line, i in enumerate(at):
                cell = batch.column(i).fill_null(0).to_numpy(zero_copy_only=False) & (lines.shape[1] * 8 - 1)
                tail |= (lines[line, cell >> 3] >> (cell & 7) & 1) == 0
            tail &= ~batch.column(at[0]).is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail)], [*names, "tail"])

    return rows.mapInArrow(mark, T.StructType([*rows.schema, T.StructField("tail", T.BooleanType())]))


def _with_nodes(rows: DataFrame, nodes: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with the exact figures of their prefix.  Those of common prefixes go to all tasks, so no task meets all their rows."""
    many = max(64, n_rows // BROADCAST_NODES)
    common = rows.join(F.broadcast(nodes.where(F.col("n_convs") > many)), _PREFIX, "left")
    rest = common.where("n_convs is null").select(*rows.columns)
    return common.where("n_convs is not null").unionByName(rest.join(nodes.where(F.col("n_convs") <= many), _PREFIX))


def _id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in order, of the conversations that end at each node."""
    node = ["first", "depth"]
    part = F.floor(F.col("conv_id") / F.lit(IDS_TOGETHER)).alias("part")
    joined = members.groupBy(*node, part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        key, sha = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                own = (row["first"], row["depth"])
                if own != key:
                    if key is not None:
                        done.append((*key, sha.hexdigest()))
                    key, sha = own, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(row["ids"].encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*node, "sha"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, sha.hexdigest())], [*node, "sha"])

    ordered = joined.repartition(*node).sortWithinPartitions(*node, "part").select(*node, "ids")
    return ordered.mapInArrow(digest, "first long, depth long, sha string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations in ``turns``.

    A node is known by ``conv_id``, the smallest conversation that begins with
    it, and ``depth``, its number of turns; the root has no turns.  It comes
    with its parent's conv_id, its numbers of conversations, of children and of
    leaves at or below it, ``saved_tokens`` (bytes of text at or below it that
    need not be processed again when each node is processed once) and a digest
    of the conversations that end there.

    Turns are taken in order of ``turn``, null first; turns with equal numbers
    in an order fixed by their content.  Null roles and texts are empty,
    rows without a conv_id are left out, repeated rows are turns of their
    own.  Where some conversations have no turns, ``conversations`` lists the ids
    of all.
    """
    rows = stored(prefixes(turns, conversations), "prefixes")
    n_rows = rows.count()
    width = min(max(LEAST_WIDTH, 1 << (8 * n_rows).bit_length()), GREATEST_WIDTH)
    marked = _marked(rows, seen_twice(rows, width))

    shared = marked.where("not tail").select("conv_id", "depth", *_PREFIX, "bytes", "ends")
    nodes = shared.groupBy(*_PREFIX).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.count_if("ends").alias("n_ends")
    )
    path = Window.partitionBy("conv_id").orderBy("depth")
    onward = path.rowsBetween(0, Window.unboundedFollowing)
    own, last = F.col("first") == F.col("conv_id"), F.lead("depth").over(path).isNull()
    leaf = F.when(F.col("ends"), own & (F.col("n_ends") == F.col("n_convs"))).otherwise(last)
    steps = _with_nodes(shared, nodes, n_rows).select(
        "conv_id",
        "depth",
        "first",
        "n_convs",
        "n_ends",
        "ends",
        F.lag("first").over(path).alias("parent"),
        F.coalesce(F.lead("first").over(path) == F.col("conv_id"), ~F.col("ends")).cast("long").alias("child"),
        leaf.cast("long").alias("leaf"),
        F.when(own, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0).alias("saved"),
    )
    steps = stored(steps.withColumns({c: F.sum(c).over(onward) for c in ("leaf", "saved")}), "steps")

    grouped = steps.groupBy("first", "depth").agg(
        F.min("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.max("n_ends").alias("n_ends"),
        F.max(F.when(F.col("ends"), F.col("conv_id"))).alias("end"),
    )
    several = grouped.where("n_ends > 1").join(_id_digests(steps.where("ends and n_ends > 1")), ["first", "depth"])
    figures = [F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    sha = F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256).alias("ends_sha256")
    tails = marked.where("tail").select(
        F.col("conv_id").alias("first"),
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ends"), F.col("conv_id")).alias("end"),
    )
    return (
        grouped.where("n_ends <= 1")
        .select(*figures, sha)
        .unionByName(several.select(*figures, F.col("sha").alias("ends_sha256")))
        .unionByName(tails.select(*figures, sha))
    )
