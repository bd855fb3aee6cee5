"""Near-duplicate documents by consistent weighted sampling.

Texts are weighted sets of five-word shingles, each weighing its count in the
text times an inverse document frequency.  Improved consistent weighted
sampling draws shingles so that two texts draw the same one with a chance
equal to their weighted Jaccard similarity.  Draws are banded; texts that share
a band are compared exactly, and linked texts form classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.words import ALNUM, Slice, mix, text_slices
from ticklake.session import new_work_dir
from ticklake.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 10, 3
SIMILARITY = 0.8
FREQUENCY_BITS = 20
#: Weight of a shingle found in one document, relative to one found in all.
RARE_WEIGHT = 1.25
CELL = 400
#: Shingles laid side by side when sets are compared.
FEATURES = 1 << 12
_POOL = 1 << 13


def _shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """64-bit shingle hashes and the text each belongs to; a text of fewer than five words is one shingle."""
    words, n = part.word_hash(), part.n_words
    full = sum(words[k : len(words) - SHINGLE + 1 + k] * np.uint64(2 * k + 3) for k in range(SHINGLE)) if len(words) >= SHINGLE else words[:0]
    doc = part.doc
    inside = doc[: len(full)] == doc[SHINGLE - 1 :] if len(full) else np.empty(0, bool)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    rest = [np.sum(words[part.first[i] : part.first[i + 1]] * np.arange(3, 2 * n[i] + 3, 2).astype(np.uint64)) for i in short]
    hashes = np.concatenate([mix(full[inside]), mix(np.array(rest, np.uint64))])
    return hashes, np.concatenate([doc[: len(full)][inside], short])


def _counted(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, upper 32 hash bits and count, in this order."""
    keys, count = np.unique((doc.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), count


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency weights by hash bucket, from all documents.

    Frequencies are kept in a table of fixed size, so a rare shingle's count
    includes that of others in its bucket: about the same share of the corpus
    whatever its size.  Weights fall with the logarithm of that share, from
    RARE_WEIGHT to 1, so common passages count less while even a text with
    thousands of copies keeps its similarity to them.
    """
    size, width = 1 << FREQUENCY_BITS, 1 << 10

    def count(batches):
        total, n = np.zeros(size, np.int64), 0
        for batch in batches:
            n += len(batch)
            for part in text_slices(batch.column(0), ALNUM):
                total += np.bincount(_counted(*_shingles(part))[1] >> (32 - FREQUENCY_BITS), minlength=size)
        if n:
            counts = pa.ListArray.from_arrays(pa.array(np.arange(0, size + 1, width), pa.int32()), pa.array(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size // width), pa.int32()), counts, pa.array(np.full(size // width, n))], ["part", "counts", "n_docs"]
            )

    def add(table: pa.Table) -> pa.Table:
        rows = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"part": table["part"][:1], "counts": [rows], "n_docs": [int(np.sum(table["n_docs"].to_numpy()))]})

    schema = "part int, counts array<long>, n_docs long"
    found = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").toArrow()
    if not len(found):
        return np.ones(size, np.float32)
    share = np.log1p(found["counts"].combine_chunks().flatten().to_numpy()) / np.log1p(found["n_docs"][0].as_py())
    return (1 + (RARE_WEIGHT - 1) * np.clip(1 - share, 0, 1)).astype(np.float32)


def _draws(seed: int = 11) -> list[tuple[np.ndarray, ...]]:
    """For every draw: r, 1 / r, log c and beta of the sampling scheme for each pool entry."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(BANDS * ROWS):
        r, c = rng.gamma(2, 1, _POOL), rng.gamma(2, 1, _POOL)
        out.append(tuple(x.astype(np.float32) for x in (r, 1 / r, np.log(c), rng.random(_POOL))))
    return out


def _bands(first: np.ndarray, shingle: np.ndarray, weight: np.ndarray, draws) -> np.ndarray:
    """Band keys of each text, whose shingles start at ``first``."""
    pool, log_weight = shingle & np.uint32(_POOL - 1), np.log(weight).astype(np.float32)
    keys = np.empty((len(first), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(first), band + 1, np.uint64)
        for r, inverse, log_c, beta in draws[band * ROWS : (band + 1) * ROWS]:
            r, beta = r[pool], beta[pool]
            steps = np.floor(log_weight * inverse[pool] + beta)
            cost = log_c[pool] - r * (steps - beta + 1)
            order = (np.maximum(cost + 256, 0).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | shingle
            key = mix(key * np.uint64(31) + (np.minimum.reduceat(order, first) & np.uint64(0xFFFFFFFF)))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, weights) -> DataFrame:
    """``content`` (a hash of the text's shingles, null without words), size class and band keys of every text.

    Texts similar enough to be linked are in the same size class or in neighbouring ones.
    """

    def sign(batches):
        draws, table = _draws(), weights.value
        for batch in batches:
            for part in text_slices(batch.column(1), ALNUM):
                hashes, doc = _shingles(part)
                content = np.zeros(part.n_docs, np.uint64)
                np.add.at(content, doc, mix(hashes))
                own, shingle, count = _counted(hashes, doc)
                first = np.flatnonzero(np.diff(own, prepend=-1))
                keys, total = np.zeros((part.n_docs, BANDS), np.uint64), np.ones(part.n_docs)
                if len(first):
                    weight = count * table[shingle >> np.uint32(32 - FREQUENCY_BITS)]
                    keys[own[first]] = _bands(first, shingle, weight, draws)
                    total[own[first]] = np.add.reduceat(weight, first)
                size = np.floor(np.log(total) / -np.log(SIMILARITY - 0.01)).astype(np.int32)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                columns = [batch.column(0).slice(part.lo, part.n_docs), pa.array(content.view(np.int64), mask=part.n_words == 0), pa.array(size), bands]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, content long, size int, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``content`` and the text's shingles (unsigned 32-bit, ascending, repeated as often as they occur)."""

    def collect(batches):
        for batch in batches:
            for part in text_slices(batch.column(0), ALNUM):
                hashes, doc = _shingles(part)
                content = np.zeros(part.n_docs, np.uint64)
                np.add.at(content, doc, mix(hashes))
                order = np.argsort((doc.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
                data = (hashes[order] >> np.uint64(32)).astype("<u4")
                ends = np.searchsorted(doc[order], np.arange(part.n_docs + 1))
                sets = [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), pa.array(sets, pa.binary())], ["content", "shingles"])

    return docs.select("text").mapInArrow(collect, "content long, shingles binary")


def _shared_weight(owner: np.ndarray, feature: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Weight of the features that each pair of ``n`` sets has in common."""
    _, code, held_by = np.unique(feature, return_inverse=True, return_counts=True)
    common = np.flatnonzero(held_by[code] > 1)
    common = common[np.argsort(code[common], kind="stable")]
    owner, weight, code = owner[common], weight[common], code[common]
    code = np.cumsum(np.diff(code, prepend=code[:1]) > 0)
    shared = np.zeros((n, n))
    for lo in range(0, int(code[-1]) + 1 if len(code) else 0, FEATURES):
        part = slice(*np.searchsorted(code, [lo, lo + FEATURES]))
        width = int(code[part.stop - 1]) - lo + 1
        holds, weighs = np.zeros((2, n, width), np.float32)
        holds[owner[part], code[part] - lo] = 1
        weighs[owner[part], code[part] - lo] = weight[part]
        shared += weighs @ holds.T
    return shared


def similar_groups(sets: list[np.ndarray], table: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Group number of each weighted set: groups are joined by every pair of at least ``similarity``.

    Sets are ascending and repeat a shingle as often as it occurs.  Its first,
    second and further occurrences are features of their own, so two sets
    share as many as the one with fewer has.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate([np.empty(0, np.uint32), *sets])
    place = np.arange(len(values))
    new = (np.diff(values, prepend=values[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    weight = table[values >> np.uint32(32 - FREQUENCY_BITS)]
    total = np.bincount(owner, weight, n)
    shared = _shared_weight(owner, (values.astype(np.uint64) << np.uint64(32)) | occurrence.astype(np.uint64), weight, n)
    linked = (shared > 0) & (shared >= (similarity - 1e-6) * (total[:, None] + total - shared))
    group = np.full(n, -1)
    for start in range(n):
        queue = [start] if group[start] < 0 else []
        group[queue] = start
        while queue:
            joined = np.flatnonzero(linked[queue.pop()] & (group < 0))
            group[joined] = start
            queue.extend(joined.tolist())
    return group


def _deal(members: DataFrame, shared: DataFrame) -> DataFrame:
    """Blocks ``cell`` of about CELL texts for every shared band; a random core of large bands is in all their blocks."""
    cells = F.ceil(F.col("n") / CELL)
    core = F.pmod(F.xxhash64("band", "content"), F.col("n")) < CELL
    everywhere = F.sequence(F.lit(0), (cells - 1).cast("int"))
    one = F.array(F.pmod(F.xxhash64("content", "band"), cells).cast("int"))
    return members.join(shared, "band").select("content", "doc_id", "band", F.explode(F.when(core, everywhere).otherwise(one)).alias("cell"))


def _deal_rest(members: DataFrame, crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks in which all pairs of large bands meet that could still join two classes.

    Within a band and size class, texts outside the largest class found so
    far are laid against all texts.  Where one class holds everything, no
    pair is left and nothing is dealt.
    """
    rooted = members.join(crowded.select("band"), "band").join(roots.withColumnRenamed("node", "content"), "content", "left")
    rooted = rooted.select("content", "doc_id", "band", F.coalesce("root", "content").alias("root"), F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    classes = rooted.groupBy("band", "size", "root").agg(F.count("*").alias("n"))
    mixed = classes.groupBy("band", "size").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("top")).where("n > top")
    rows, columns = (F.ceil(F.col(n) / CELL).cast("int") for n in ("rest", "n"))
    place = F.xxhash64("content", "band")
    laid = rooted.join(mixed.withColumn("rest", F.col("n") - F.col("top")), ["band", "size"]).withColumns({"row": F.pmod(place, rows), "column": F.pmod(place, columns)})
    every_row = laid.withColumn("row", F.explode(F.sequence(F.lit(0), rows - 1)))
    every_column = laid.where("root != main").withColumn("column", F.explode(F.sequence(F.lit(0), columns - 1)))
    blocks = every_row.unionByName(every_column)
    return blocks.select("content", "doc_id", "band", F.xxhash64("size", "row", "column").alias("cell")).distinct()


def _links(docs: DataFrame, blocks: DataFrame, weights) -> DataFrame:
    """Links ``a``, ``b`` that join the similar texts of each block."""

    def link(table: pa.Table) -> pa.Table:
        content = table["content"].to_numpy()
        order = np.argsort(content)
        found = table["shingles"].to_pylist()
        group = similar_groups([np.frombuffer(found[i], "<u4") for i in order], weights.value)
        content = content[order]
        some = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": content[some], "b": content[group[some]]})

    wanted = blocks.select("doc_id").distinct()
    sets = _shingle_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["content"])
    return blocks.select("content", "band", "cell").join(sets, "content").groupBy("band", "cell").applyInArrow(link, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest doc_id of its class) and ``class_size`` for every row of ``docs``.

    Texts with equal shingles are one text from the start, however many
    copies there are.  Bands shared by up to CELL texts are compared in full.
    In larger ones a random core of about CELL texts is compared with all
    others first, which joins most of them; then every pair that could still
    join two classes is compared, so no link between texts that share a band
    is lost.  Null texts and texts without words are classes of their own.
    Repeated rows are copies; columns besides doc_id and text are not used.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    weights = spark.sparkContext.broadcast(shingle_weights(docs))

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    signed = stored(signatures(docs, weights), "signatures")
    texts = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    members = texts.select("content", "doc_id", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("who")).where("n > 1")
    once = stored(shared.groupBy("n", "who").agg(F.min("band").alias("band")), "bands")

    links = stored(_links(docs, _deal(members, once), weights), "links")
    roots = connected_components(links)
    rest = stored(_deal_rest(members, once.where(F.col("n") > CELL), roots), "blocks")
    if not rest.isEmpty():
        roots = connected_components(links.union(stored(_links(docs, rest, weights), "links")))

    rooted = signed.select("doc_id", "content").join(roots.withColumnRenamed("node", "content"), "content", "left")
    rooted = rooted.select("doc_id", F.coalesce("root", "content").alias("root"))
    classes = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rooted.join(classes, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
