"""Phrases whose words come together more often than chance would have it.

Phrases are first screened by length (see :mod:`ticklake.llm.frequent_hashes`):
a phrase can only be frequent if its words and shorter parts are, so each
length is looked for among what the one before left.  A last pass over the
texts counts the survivors exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.frequent_hashes import HashFilter, frequent_hashes
from ticklake.llm.stored import stored
from ticklake.llm.words import PHRASE_ENDS, PHRASED, Slice, mix, text_slices
from ticklake.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
UNKNOWN = "und"
#: Lengths that are screened together.
ROUNDS = ((1,), (2,), (3, 4, 5))

_SLICE_BYTES = 1 << 20
_COUNTED_TOGETHER = 400_000
_COUNTED = ["lang", "phrase", "f"]


class _Phrases:
    """Hashes of the phrases that begin at each word of a slice; equal phrases of other languages differ."""

    def __init__(self, part: Slice, seeds: np.ndarray):
        self.part = part
        self.word = part.word_hash()
        ends = np.cumsum(PHRASE_ENDS[part.raw])
        self.joined = np.zeros(len(self.word), bool)
        self.joined[:-1] = ends[part.start[1:]] == ends[part.end[:-1] - 1]
        last = part.first[1:] - 1
        self.joined[last[last >= 0]] = False
        self.hashes = {1: mix(self.word ^ seeds[part.doc])}
        self.whole = {1: np.ones(len(self.word), bool)}

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether one piece of text holds them all."""
        if n not in self.hashes:
            shorter, whole = self.of_length(n - 1)
            hashes, fits = np.zeros_like(shorter), np.zeros_like(whole)
            if len(shorter) >= n:
                hashes[: 1 - n] = mix(shorter[: 1 - n] * np.uint64(0x9E3779B97F4A7C15) + self.word[n - 1 :])
                fits[: 1 - n] = whole[: 1 - n] & self.joined[n - 2 : -1]
            self.hashes[n], self.whole[n] = hashes, fits
        return self.hashes[n], self.whole[n]

    def likely(self, filters: dict[int, HashFilter], longest: int) -> dict[int, np.ndarray]:
        """Per length, where phrases begin that may be frequent, judged by the lengths with a filter."""
        found: dict[int, np.ndarray] = {}
        for n in range(1, longest + 1):
            hashes, fits = self.of_length(n)
            fits = fits.copy()
            if n > 1:
                fits[:-1] &= found[n - 1][:-1] & found[n - 1][1:]
            if n in filters:
                at = np.flatnonzero(fits)
                fits[at] = filters[n].may_hold(hashes[at])
            found[n] = fits
        return found


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[_Phrases, list[str]]]:
    """Phrases of a batch of (lang, text), slice by slice, with the language of each text."""
    langs = pc.fill_null(batch.column(0), UNKNOWN).to_pylist()
    seed = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    seeds = np.array([seed[lang] for lang in langs], np.uint64)
    for part in text_slices(batch.column(1), PHRASED, _SLICE_BYTES):
        if len(part.start):
            yield _Phrases(part, seeds[part.lo : part.hi]), langs[part.lo : part.hi]


def _sent(rows: DataFrame, filters: dict[int, HashFilter]):
    return rows.sparkSession.sparkContext.broadcast({n: own.state() for n, own in filters.items()})


def _received(filters) -> dict[int, HashFilter]:
    return {n: HashFilter(*state) for n, state in filters.value.items()}


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of every phrase of one to five words that occurs ``least`` times or more.

    Rows with the phrase null hold the number of all words of a language.
    """
    texts = docs.select(F.col("lang").cast("string"), "text")
    # A word and the blank after it take two bytes or more.
    n_words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2 + texts.count()
    filters: dict[int, HashFilter] = {}
    for lengths in ROUNDS:
        known = _sent(texts, filters)

        def hashes(batch, lengths=lengths, known=known):
            screen = _received(known)
            for phrases, _ in _phrases(batch):
                likely = phrases.likely(screen, lengths[-1])
                for n in lengths:
                    yield phrases.hashes[n][likely[n]]

        found, total = frequent_hashes(texts, hashes, least, len(lengths) * n_words)
        if lengths == (1,):
            n_words = total
        filters |= dict.fromkeys(lengths, found)

    final = _sent(texts, filters)

    def count(batches) -> Iterator[pa.RecordBatch]:
        place: dict[int, int] = {}
        names: list[tuple[str, str | None]] = []
        counts = np.zeros(1 << 16, np.int64)
        words: dict[str, int] = {}
        screen = _received(final)

        def flush() -> pa.RecordBatch:
            """Counts so far, one row per part."""
            part = screen[1].part(np.fromiter(place, np.uint64, len(place)))
            order = np.argsort(part, kind="stable")
            own, first = np.unique(part[order], return_index=True)
            # The numbers of all words go to part 0, in a row of their own.
            edges = pa.array([0, *first.tolist()[1:], len(order), len(order) + len(words)] if len(order) else [0, len(words)], pa.int32())
            rows = [*(names[i] for i in order.tolist()), *((lang, None) for lang in words)]
            n = np.concatenate([counts[order], np.array(list(words.values()), np.int64)])
            values = [*(pa.array([r[i] for r in rows], pa.string()) for i in range(2)), pa.array(n)]
            lists = [pa.ListArray.from_arrays(edges, column) for column in values]
            return pa.RecordBatch.from_arrays([pa.array([*own.tolist(), 0], pa.int64()), *lists], ["part", *_COUNTED])

        for batch in batches:
            for phrases, langs in _phrases(batch):
                part = phrases.part
                for lang, n in zip(langs, part.n_words.tolist()):
                    words[lang] = words.get(lang, 0) + n
                doc = part.doc
                lower = np.where((part.raw > 64) & (part.raw < 91), part.raw + 32, part.raw).astype(np.uint8).tobytes()
                for n, fits in phrases.likely(screen, LONGEST).items():
                    at = np.flatnonzero(fits)
                    found, example, times = np.unique(phrases.hashes[n][at], return_index=True, return_counts=True)
                    rows = list(map(place.get, found.tolist()))
                    for i, row in enumerate(rows):
                        if row is None:
                            w = at[example[i]]
                            phrase = b" ".join(lower[part.start[j] : part.end[j]] for j in range(w, w + n)).decode()
                            rows[i] = place[int(found[i])] = len(names)
                            names.append((langs[doc[w]], phrase))
                    if len(names) > len(counts):
                        counts = np.concatenate([counts, np.zeros(len(names), np.int64)])
                    counts[rows] += times
            if len(names) > _COUNTED_TOGETHER:
                yield flush()
                place, names, words = {}, [], {}
                counts[:] = 0
        if names or words:
            yield flush()

    def add(batches) -> Iterator[pa.RecordBatch]:
        def merged(tables: list[pa.Table]) -> pa.Table:
            total = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("f", "sum")])
            return total.select(["lang", "phrase", "f_sum"]).rename_columns(_COUNTED)

        def finish(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            total = merged(tables)
            return total.filter(pc.or_(pc.is_null(total["phrase"]), pc.greater_equal(total["f"], least))).to_batches()

        part, held, n_held = None, [], 0
        for batch in batches:
            for i, own in enumerate(batch.column(0).to_pylist()):
                if own != part and held:
                    yield from finish(held)
                    held, n_held = [], 0
                part = own
                held.append(pa.table([column.slice(i, 1).flatten() for column in batch.columns[1:]], _COUNTED))
                n_held += len(held[-1])
                if n_held > 2 * len(held[0]) + _COUNTED_TOGETHER:
                    held = [merged(held)]
                    n_held = len(held[0])
        if held:
            yield from finish(held)

    counted = texts.mapInArrow(count, "part long, lang array<string>, phrase array<string>, f array<long>")
    return counted.repartition("part").sortWithinPartitions("part").mapInArrow(add, "lang string, phrase string, f long")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words of each language, by how much their parts attract each other.

    A-Z are lower-cased.  Words lie between blanks, tabs, line ends and the
    punctuation ``.,;:!?``; phrases do not cross the last two.  A phrase that
    occurs ``a`` times, cut into parts occurring ``l`` and ``r`` times among
    the ``n`` words of its language, scores 1000 * a * n / (l * r), rounded
    down; its lowest-scoring cut counts.  Phrases that only occur inside one
    longer phrase are left out.  Null texts are empty, a null language is
    ``und``, and repeated documents count as often as they are given.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = known.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first, n):
        return F.array_join(F.slice("words", first, n), " ")

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: part(i, n))))
    longer = phrases.where(size > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("within is null or within < a")

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(n)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
