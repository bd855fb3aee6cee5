"""Language-model scores from a hierarchical Pitman-Yor process.

Every context (the word before, or more words) is a Chinese restaurant whose
customers are the words that follow it.  Opening a table there sends a
customer to the restaurant of the context without its first word; the last one
is shared by all words, and its own base is uniform over the vocabulary.
Seatings are sampled by Gibbs sweeps, and a word's probability is the mean of
its predictive probabilities over several seatings.

All a word needs besides its own customers is how full each restaurant is.  So
words are dealt to parts by their hash, a part seats its words on its own, and
only the restaurants' sums are exchanged between sweeps.  There is a fixed
number of restaurants for each length of context: contexts are assigned by
hash, and may share one.  With contexts of two words or more, sharing takes a
little probability away from all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import hashed_part
from ticklake.llm.stored import stored
from ticklake.llm.words import SPACED, mix, text_slices
from ticklake.sources.tables import read_table

#: Words of context.  Disk and time grow by about as much again with each.
WORDS_BEFORE = 1
RESTAURANT_BITS = 20
START, END = np.uint64(0), np.uint64(0x5851F42D4C957F2D)
DISCOUNT, STRENGTH = 0.75, 5.0
SAMPLES, SWEEPS = 2, 3
#: Tokens that a task holds at once, and bytes of text whose tokens one part holds.
SHARD_TOKENS = 2_000_000
PART_BYTES = 16_000_000

_BLOCK = 1 << 16


def _pack(values: np.ndarray) -> bytes:
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(blob: bytes, dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), codec="zstd", asbytes=True), dtype)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


@dataclass
class Tokens:
    """Words (hashes), the restaurants of their contexts (shortest first) and their texts, in any order."""

    word: np.ndarray
    context: list[np.ndarray]
    text: np.ndarray


def _tokens(part, words_before: int) -> Tokens:
    """Tokens of a slice; each text closes with an end token."""
    n = part.n_words + 1
    text = np.repeat(np.arange(part.n_docs), n)
    first = np.cumsum(n) - n
    word = np.full(len(text), END)
    word[np.arange(len(part.start)) + part.doc] = part.word_hash()
    place = np.arange(len(text)) - first[text]
    context, before = [], np.zeros(len(text), np.uint64)
    for back in range(1, words_before + 1):
        earlier = np.full(len(text), START)
        inside = np.flatnonzero(place >= back)
        earlier[inside] = word[inside - back]
        before = mix(before * np.uint64(0x9E3779B97F4A7C15) + earlier + np.uint64(back))
        context.append((before >> np.uint64(64 - RESTAURANT_BITS)).astype(np.uint32))
    return Tokens(word, context, text)


def _shards(texts: pa.Array, words_before: int) -> Iterator[tuple[int, int, Tokens]]:
    """Tokens of runs of texts, with the first text and the one after the last."""
    pieces, size, lo = [], 0, 0
    for part in text_slices(texts, SPACED):
        own = _tokens(part, words_before)
        own.text += part.lo - lo
        pieces.append(own)
        size += len(own.word)
        if size >= SHARD_TOKENS or part.hi == len(texts):
            context = [np.concatenate(c) for c in zip(*(p.context for p in pieces))]
            yield lo, part.hi, Tokens(np.concatenate([p.word for p in pieces]), context, np.concatenate([p.text for p in pieces]))
            pieces, size, lo = [], 0, part.hi


def _by_part(word: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The stretch of each part in sorted words."""
    part = ((word >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    first = _starts(part)
    for own, lo, hi in zip(part[first].tolist(), first.tolist(), [*first[1:].tolist(), len(word)]):
        yield own, slice(lo, hi)


class Uses:
    """How often each word of a part follows each context: rows sorted by word, then contexts from the shortest on."""

    def __init__(self, word: np.ndarray, context: list[np.ndarray], n: np.ndarray):
        order = np.lexsort((*context[::-1], word))
        word, context = word[order], [c[order] for c in context]
        first = _starts(word, *context)
        self.n = np.add.reduceat(n[order], first) if len(first) else n
        self.word, self.context = word[first], [c[first] for c in context]

    @classmethod
    def unpacked(cls, rows: list[dict], words_before: int) -> Uses:
        words = [np.repeat(_unpack(r["words"], np.uint64), _unpack(r["sizes"], np.uint32)) for r in rows]
        context = [np.concatenate(c) for c in zip(*(_unpack(r["context"], np.uint32).reshape(words_before, -1) for r in rows))]
        return cls(np.concatenate(words), context, np.concatenate([_unpack(r["n"], np.uint32) for r in rows]).astype(np.int64))

    def packed(self, part: int, at: slice = slice(None)) -> tuple:
        word = self.word[at]
        first = _starts(word)
        sizes = np.diff(first, append=len(word)).astype(np.uint32)
        return part, _pack(word[first]), _pack(sizes), _pack(np.stack([c[at] for c in self.context])), _pack(self.n[at].astype(np.uint32))

    def index(self) -> None:
        """Number the dishes of every level: words, then words with one context word, and so on."""
        first = _starts(self.word)
        self.words, self.keys = self.word[first], []
        self.group = [np.repeat(np.arange(len(first)), np.diff(first, append=len(self.word)))]
        self.restaurant: list[np.ndarray] = []
        self.parent: list[np.ndarray] = []
        for context in self.context:
            key = self.group[-1] << RESTAURANT_BITS | context.astype(np.int64)
            first = _starts(key)
            self.keys.append(key[first])
            self.restaurant.append(context[first])
            self.parent.append(self.group[-1][first])
            self.group.append(np.repeat(np.arange(len(first)), np.diff(first, append=len(key))))
        self.uses = np.bincount(self.group[0], self.n, len(self.words))


def _seat(rng, customers: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Tables taken by groups that eat one dish, seated one after another.

    ``new`` is the weight of opening a table.  Large groups are seated in
    blocks within which the chance of a new table is held.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, step = 1, 1
    live = np.flatnonzero(customers > 1)
    while len(live):
        block = np.minimum(step, customers[live] - seated).astype(np.int64)
        chance = new[live] / (new[live] + np.maximum(seated - DISCOUNT * tables[live], 1e-9))
        tables[live] += rng.binomial(block, chance)
        seated += step
        step = max(1, seated // 8)
        live = live[customers[live] > seated]
    return tables


#: Customers and tables of all restaurants of each level; the shared one comes first.
Sums = list[tuple[np.ndarray, np.ndarray]]


def _chance(own, tables, sums: tuple, at, shorter):
    """Predictive probability of dishes with ``own`` customers, and the weight of a new table for them."""
    customers, all_tables = (s[at].astype(np.float64) for s in sums)
    new = (STRENGTH + DISCOUNT * all_tables) * shorter
    return (own - DISCOUNT * tables + new) / (STRENGTH + customers), new


def seat_words(uses: Uses, sums: Sums | None, base: float, seed: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Customers and tables of every dish and level under the restaurants' sums; without sums, one table a dish."""
    depth, rng = len(uses.context), np.random.default_rng(seed)
    seating, new = None, None
    for _ in range(1 if sums is None else 3):
        customers, levels = uses.n.astype(np.float64), []
        for level in range(depth, -1, -1):
            tables = np.minimum(customers, 1.0) if new is None else _seat(rng, customers, new[level])
            levels.insert(0, (customers, tables))
            if level:
                customers = np.bincount(uses.parent[level - 1], tables, len(uses.words) if level == 1 else len(uses.keys[level - 2]))
        seating = levels
        if sums is not None:
            chance, weight = _chance(*seating[0], sums[0], 0, np.full(len(uses.words), base))
            new = [weight]
            for level in range(depth):
                chance, weight = _chance(*seating[level + 1], sums[level + 1], uses.restaurant[level], chance[uses.parent[level]])
                new.append(weight)
    return seating


def word_chances(uses: Uses, seating, sums: Sums, base: float, word: np.ndarray, context: list[np.ndarray]) -> np.ndarray:
    """Predictive probability of each word after its context, whether or not it was learnt."""

    def dishes(known: np.ndarray, wanted: np.ndarray, live, level: int):
        at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
        hit = live & (known[at] == wanted) if len(known) else np.zeros(len(wanted), bool)
        own = [np.where(hit, x[at] if len(x) else 0.0, 0.0) for x in seating[level]]
        return at, hit, own

    at, hit, own = dishes(uses.words, word, True, 0)
    chance, _ = _chance(*own, sums[0], 0, base)
    for level, restaurant in enumerate(context):
        at, hit, own = dishes(uses.keys[level], at << RESTAURANT_BITS | restaurant.astype(np.int64), hit, level + 1)
        chance, _ = _chance(*own, sums[level + 1], restaurant, chance)
    return chance


class Restaurants:
    """A fitted model: learnt uses by part, and the restaurants' sums of each sample after every sweep."""

    def __init__(self, training: DataFrame, words_before: int = WORDS_BEFORE):
        self.words_before = words_before
        texts = training.select("text")
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.parts = parts = max(1, size // PART_BYTES)
        blobs = ["part", "words", "sizes", "context", "n"]
        schema = "part long, words binary, sizes binary, context binary, n binary"

        def count(batches):
            for batch in batches:
                for _, _, tokens in _shards(batch.column(0), words_before):
                    own = Uses(tokens.word, tokens.context, np.ones(len(tokens.word), np.int64))
                    rows = [own.packed(part, at) for part, at in _by_part(own.word, parts)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), blobs)

        def merge(batches):
            for part, rows in _grouped(batches, "part"):
                held: list[Uses] = []
                for row in rows:
                    held.append(Uses.unpacked([row], words_before))
                    if sum(len(some.n) for some in held[1:]) > len(held[0].n):
                        held = [_joined(held)]
                own = _joined(held)
                columns = [[x] for x in (*own.packed(part), int(own.n.sum()), len(_starts(own.word)))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [*blobs, "tokens", "types"])

        counted = texts.mapInArrow(count, schema).repartition("part").sortWithinPartitions("part")
        self.uses = stored(counted.mapInArrow(merge, schema + ", tokens long, types long"), "word-uses")
        # One row per part: 16 MB of text.
        self.n_tokens, self.n_types = self.uses.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
        self.base = 1.0 / (self.n_types + 1)
        self.sums: list[list[Sums] | None] = [None]
        for _ in range(SWEEPS):
            self.sums = [self.sums[-1], self._sweep()]

    def _sweep(self) -> list[Sums]:
        """Seat all words under the last sums, and add up the restaurants."""
        shared = self.uses.sparkSession.sparkContext.broadcast(self.sums[-1])
        words_before, base = self.words_before, self.base

        def seat(batches):
            total: dict[tuple, np.ndarray] = {}
            for part, rows in _grouped(batches, "part"):
                uses = Uses.unpacked(list(rows), words_before)
                uses.index()
                for k in range(SAMPLES):
                    seating = seat_words(uses, shared.value and shared.value[k], base, [k, part])
                    for level, figures in enumerate(seating):
                        for i, x in enumerate(figures):
                            at = uses.restaurant[level - 1] if level else np.zeros(len(x), np.int64)
                            own = np.bincount(at, x, 1 << RESTAURANT_BITS if level else 1)
                            total[k, level, i] = total.get((k, level, i), 0) + own
            rows = [(*key, b // _BLOCK, _pack(x[b : b + _BLOCK].astype(np.float32))) for key, x in total.items() for b in range(0, len(x), _BLOCK)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["sample", "level", "kind", "block", "sums"])

        def add(batches):
            for (k, level, i, block), rows in _grouped(batches, "sample", "level", "kind", "block"):
                own = sum(_unpack(row["sums"], np.float32).astype(np.float64) for row in rows)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (k, level, i, block, _pack(own.astype(np.float32)))], ["sample", "level", "kind", "block", "sums"])

        key = ["sample", "level", "kind", "block"]
        schema = ", ".join(f"{c} long" for c in key) + ", sums binary"
        added = self.uses.select("part", "words", "sizes", "context", "n").mapInArrow(seat, schema).repartition(*key).sortWithinPartitions(*key).mapInArrow(add, schema)
        sums = [[tuple(np.zeros(1 << RESTAURANT_BITS if level else 1, np.float32) for _ in range(2)) for level in range(words_before + 1)] for _ in range(SAMPLES)]
        for row in added.toLocalIterator():
            own = _unpack(row.sums, np.float32)
            sums[row.sample][row.level][row.kind][row.block * _BLOCK :][: len(own)] = own
        shared.destroy()
        return sums


def _joined(uses: list[Uses]) -> Uses:
    if len(uses) == 1:
        return uses[0]
    return Uses(np.concatenate([u.word for u in uses]), [np.concatenate(c) for c in zip(*(u.context for u in uses))], np.concatenate([u.n for u in uses]))


def _grouped(batches, *key: str):
    """Rows of sorted batches as dictionaries, by key, one group after another."""
    rows = (row for batch in batches for row in batch.to_pylist())
    yield from groupby(rows, lambda row: row[key[0]] if len(key) == 1 else tuple(row[c] for c in key))


def language_scores(docs: DataFrame, training: DataFrame, words_before: int = WORDS_BEFORE) -> DataFrame:
    """Score every text of ``docs`` by a model learnt from all texts of ``training``.

    Words are runs of anything but ASCII white space, A-Z in lower case; each
    text ends with a token of its own, so null and empty texts have one.
    ``base_score`` is the add-one unigram score, ``score`` the model's, both
    sums of log10 probabilities.  Repeated rows count as often as they occur;
    other columns are not used.
    """
    model = Restaurants(training, words_before)
    parts, base, n_tokens, n_types = model.parts, model.base, model.n_tokens, model.n_types
    before, last = model.sums
    shared = docs.sparkSession.sparkContext.broadcast((before, last))
    asks = ["part", "turn", "shard", "words", "sizes", "context", "texts", "n", "ids"]
    schema = "part long, turn long, shard long, words binary, sizes binary, context binary, texts binary, n binary, ids array<long>"

    def ask(batches):
        """One row per part with the words it must judge, and one with the texts' own figures."""
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 24
        for batch in batches:
            for lo, hi, tokens in _shards(batch.column(1), words_before):
                order = np.argsort(tokens.word, kind="stable")
                word, text = tokens.word[order], tokens.text[order].astype(np.uint32)
                context = [c[order] for c in tokens.context]
                rows = []
                for part, at in _by_part(word, parts):
                    first = _starts(word[at])
                    sizes = np.diff(first, append=at.stop - at.start).astype(np.uint32)
                    rows.append((part, 1, shard, _pack(word[at][first]), _pack(sizes), _pack(np.stack([c[at] for c in context])), _pack(text[at]), None, None))
                lengths = np.bincount(tokens.text, minlength=hi - lo).astype(np.uint32)
                rows.append((shard % parts, 2, shard, None, None, None, None, _pack(lengths), batch.column(0).slice(lo, hi - lo).to_pylist()))
                types = [pa.int64()] * 3 + [pa.binary()] * 5 + [pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], asks)
                shard += 1

    figures = ["shard", "texts", "known", "base", "score", "n", "ids"]

    def judge(batches):
        """Sums of each shard's texts over the words of one part."""
        types = [pa.int64()] + [pa.binary()] * 5 + [pa.list_(pa.int64())]
        old, new = shared.value
        for part, rows in _grouped(batches, "part"):
            uses = seatings = None
            for row in rows:
                if row["turn"] == 0:
                    uses = Uses.unpacked([row], words_before)
                    uses.index()
                    seatings = [seat_words(uses, old and old[k], base, [k, part]) for k in range(SAMPLES)]
                    continue
                if row["turn"] == 2:
                    out = (row["shard"], None, None, None, None, row["n"], row["ids"])
                else:
                    if uses is None:
                        uses = Uses(np.empty(0, np.uint64), [np.empty(0, np.uint32)] * words_before, np.empty(0, np.int64))
                        uses.index()
                        seatings = [seat_words(uses, None, base, [0]) for _ in range(SAMPLES)]
                    words, sizes = _unpack(row["words"], np.uint64), _unpack(row["sizes"], np.uint32)
                    context = list(_unpack(row["context"], np.uint32).reshape(words_before, -1))
                    chance = sum(word_chances(uses, seatings[k], new[k], base, np.repeat(words, sizes), context) for k in range(SAMPLES)) / SAMPLES
                    at = np.minimum(np.searchsorted(uses.words, words), max(len(uses.words) - 1, 0))
                    n = np.where(uses.words[at] == words, uses.uses[at], 0) if len(uses.words) else np.zeros(len(words))
                    texts, back = np.unique(_unpack(row["texts"], np.uint32), return_inverse=True)
                    unigram = np.log10((n + 1) / (n_tokens + n_types + 1))
                    sums = [np.bincount(back, x, len(texts)) for x in (np.repeat(n > 0, sizes), np.repeat(unigram, sizes), np.log10(chance))]
                    out = (row["shard"], _pack(texts), _pack(sums[0].astype(np.uint32)), _pack(sums[1]), _pack(sums[2].astype(np.float32)), None, None)
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(out, types)], figures)

    def finish(batches):
        for _, rows in _grouped(batches, "shard"):
            sums, lengths, ids = None, None, None
            for row in rows:
                if row["ids"] is not None:
                    lengths, ids = _unpack(row["n"], np.uint32), row["ids"]
                    sums = np.zeros((3, len(ids)))
                else:
                    texts = _unpack(row["texts"], np.uint32)
                    for total, (column, dtype) in zip(sums, (("known", np.uint32), ("base", np.float64), ("score", np.float32))):
                        total[texts] += _unpack(row[column], dtype)
            columns = [pa.array(ids, pa.int64()), pa.array(lengths.astype(np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, schema)
    learnt = model.uses.select("part", F.lit(0).cast("long").alias("turn"), "words", "sizes", "context", "n")
    met = asked.unionByName(learnt, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "turn")
    judged = met.mapInArrow(judge, "shard long, texts binary, known binary, base binary, score binary, n binary, ids array<long>")
    # A shard's list of texts comes first.
    together = judged.repartition("shard").sortWithinPartitions("shard", F.col("ids").isNull())
    scores = together.mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, one in seven kept out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = hashed_part("doc_id", 7) == 2
    scores = language_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
