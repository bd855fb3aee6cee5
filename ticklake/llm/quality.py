"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from learnt
embeddings of its words and character n-grams, next to how its characters follow
each other and how its words repeat; gated attention, learnt from document
labels alone, decides how much each passage counts, and a logistic unit reads
the weighted mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import hashed_part, labelled_sample, ragged, sigmoid
from ticklake.llm.words import SPACED, Slice, text_slices
from ticklake.sources.tables import read_table

PASSAGE = 64
LAGS = (1, 2, 3, 4, 6, 8)

#: Character classes; the rest are other symbols (class 0).
CLASSES = [" \t\r", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!?", "'\"()[]{}"]
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate(CLASSES, 1):
    _CLASS[[ord(c) for c in _members]] = _number
_CLASS[128:] = len(CLASSES) + 1
N_CLASSES = len(CLASSES) + 2
N_FEATURES = N_CLASSES**2 + len(LAGS) + 1

#: Characters in an n-gram; words and n-grams are hashed to tables of 2**BUCKET_BITS embeddings each.
GRAM = 4
BUCKET_BITS = 15
DIM = 8
#: First value of the squared steps of every embedding: rare ones, which fit single texts, move less than frequent ones.
CAUTION = 1e-2
#: One good training text in this many is also shown with random letters, as a bad one.
NOISE = 4


@dataclass
class Passages:
    """Passages of 64 words: style features, and the buckets of the n-grams and words of each one after another.

    Text ``i`` has the passages ``first[i]..first[i + 1]``; ``count`` holds the
    number of n-grams and of words of each passage.
    """

    first: np.ndarray
    style: np.ndarray
    buckets: list[np.ndarray]
    count: list[np.ndarray]


def passages(part: Slice) -> Passages:
    """All passages of a slice; a wordless text is one passage."""
    many = np.maximum(-(-part.n_words // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(many)])
    begin_word = np.repeat(part.first[:-1], many) + ragged(np.zeros(len(many), np.int64), many) * PASSAGE
    begin = np.append(part.start, len(part.codes) - 1)[begin_word]
    begin[first[:-1]] = part.text_at[:-1]
    size = np.diff(np.append(begin, len(part.codes)))
    end_word = np.minimum(begin_word + PASSAGE, np.repeat(part.first[1:], many))
    owner = np.repeat(np.arange(len(begin)), size)
    kinds = _CLASS[part.raw[begin[0] :]]
    pairs = np.bincount((owner * N_CLASSES + kinds)[:-1] * N_CLASSES + kinds[1:], minlength=len(begin) * N_CLASSES**2)
    style = np.zeros((len(begin), N_FEATURES), np.float32)
    style[:, : N_CLASSES**2] = np.sqrt(pairs.reshape(len(begin), -1) / np.maximum(size, 1)[:, None])
    words, doc = part.word_hash() if len(part.start) else np.empty(0, np.uint64), part.doc
    if len(words):
        n_words = np.maximum(end_word - begin_word, 1)
        for k, lag in enumerate(LAGS):
            again = np.zeros(len(words) + 1)
            again[lag + 1 :] = np.cumsum((words[lag:] == words[:-lag]) & (doc[lag:] == doc[:-lag])) if len(words) > lag else 0
            style[:, N_CLASSES**2 + k] = (again[end_word] - again[begin_word]) / n_words
        style[:, -1] = np.log1p(size / n_words)
    # The n-gram at a place begins one character before it; the last places, which have none, repeat the last n-gram.
    grams = part.grams(GRAM) if len(part.codes) > GRAM else np.zeros(1, np.uint64)
    grams = grams[np.minimum(np.arange(begin[0] - 1, len(part.codes) - 1), len(grams) - 1)]
    return Passages(first, style, [(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in (grams, words)], [size, end_word - begin_word])


def _embedded(tables: np.ndarray, buckets: list[np.ndarray], count: list[np.ndarray]) -> np.ndarray:
    """Mean embedding of the n-grams of each passage, and that of its words; zeros where there are none."""
    out = np.zeros((len(count[0]), len(tables) * DIM))
    for k, (table, own, n) in enumerate(zip(tables, buckets, count)):
        some = np.flatnonzero(n)
        if len(some):
            start = (np.cumsum(n) - n)[some]
            for d in range(DIM):
                out[some, k * DIM + d] = np.add.reduceat(table[d][own], start) / n[some]
    return out


@dataclass
class QualityModel:
    """Embeddings of n-grams and words; encoder ``w_in``, gates ``w_tanh`` and ``w_gate``, attention ``w_att`` and reader ``w_out``.

    Constant inputs carry the biases.
    """

    mean: np.ndarray
    scale: np.ndarray
    tables: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(x: np.ndarray, first: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    h = np.tanh(x @ w["w_in"])
    t, g = np.tanh(h @ w["w_tanh"]), sigmoid(h @ w["w_gate"])
    e = (t * g) @ w["w_att"]
    e = np.exp(e - np.maximum.reduceat(e, first[:-1])[owner])
    a = e / np.add.reduceat(e, first[:-1])[owner]
    z = np.add.reduceat(a[:, None] * h, first[:-1])
    return {"owner": owner, "h": h, "t": t, "g": g, "a": a, "z": z, "p": sigmoid(z @ w["w_out"][:-1] + w["w_out"][-1])}


def _scaled(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((x - mean) * scale, -5, 5), np.ones((len(x), 1))])


def _with_noise(texts: pa.Array, labels: np.ndarray, rng) -> tuple[pa.Array, np.ndarray]:
    """The texts and, as bad ones, some good ones whose small letters are random: neat form alone makes no good text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    noise = []
    for i in np.flatnonzero(labels == 1)[::NOISE]:
        raw = np.frombuffer((texts[i].as_py() or "").encode(), np.uint8).copy()
        small = (raw >= 97) & (raw <= 122)
        raw[small] = rng.integers(97, 123, small.sum())
        noise.append(raw.tobytes().decode())
    return pa.concat_arrays([texts.cast(pa.large_string()), pa.array(noise, pa.large_string())]), np.append(labels, np.zeros(len(noise), labels.dtype))


def train_quality(texts: pa.Array, labels: np.ndarray, hidden: int = 24, gates: int = 12, epochs: int = 15, seed: int = 5) -> QualityModel:
    """Fit embeddings, encoder, attention and reader together; classes count equally."""
    rng = np.random.default_rng(seed)
    shapes = {"w_in": (N_FEATURES + 1 + 2 * DIM, hidden), "w_tanh": (hidden, gates), "w_gate": (hidden, gates), "w_att": (gates,), "w_out": (hidden + 1,)}
    w = {k: rng.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
    tables = np.zeros((2, DIM, 1 << BUCKET_BITS), np.float32)
    if len(np.unique(labels)) < 2:
        w["w_out"] = np.append(np.zeros(hidden), 4.0 if np.all(labels == 1) else -4.0)
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), tables, w)
    texts, labels = _with_noise(texts, labels, rng)
    parts = [passages(part) for part in text_slices(texts, SPACED)]
    x = np.concatenate([p.style for p in parts])
    count = np.concatenate([np.diff(p.first) for p in parts])
    buckets, sizes = ([np.concatenate([getattr(p, name)[k] for p in parts]) for k in (0, 1)] for name in ("buckets", "count"))
    starts = [np.cumsum(n) - n for n in sizes]
    mean, scale = x.mean(axis=0), 1.0 / (x.std(axis=0) + 0.02)
    x, first = _scaled(x, mean, scale), np.concatenate([[0], np.cumsum(count)])
    seen = np.full(tables.shape, CAUTION)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    m, v, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(epochs):
        for docs in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            own = np.concatenate([[0], np.cumsum(count[docs])])
            rows = ragged(first[docs], count[docs])
            n = [size[rows] for size in sizes]
            used = [own[ragged(start[rows], m)] for own, start, m in zip(buckets, starts, n)]
            bag = np.hstack([x[rows], _embedded(tables, used, n)])
            f = _forward(bag, own, w)
            error = (f["p"] - labels[docs]) * weight[docs] / len(docs)
            dz = error[:, None] * w["w_out"][:-1]
            along = (dz[f["owner"]] * f["h"]).sum(axis=1)
            de = f["a"] * (along - np.add.reduceat(f["a"] * along, own[:-1])[f["owner"]])
            dt = de[:, None] * w["w_att"] * f["g"] * (1 - f["t"] ** 2)
            dg = de[:, None] * w["w_att"] * f["t"] * f["g"] * (1 - f["g"])
            dh = f["a"][:, None] * dz[f["owner"]] + dt @ w["w_tanh"].T + dg @ w["w_gate"].T
            dh *= 1 - f["h"] ** 2
            pull = (dh @ w["w_in"][-2 * DIM :].T * len(docs)).reshape(len(rows), 2, DIM)
            for k in (0, 1):
                for d in range(DIM):
                    push = np.bincount(used[k], np.repeat(pull[:, k, d] / np.maximum(n[k], 1), n[k]), 1 << BUCKET_BITS)
                    seen[k, d] += push**2
                    tables[k, d] -= 0.1 * push / np.sqrt(seen[k, d])
            grads = {
                "w_in": bag.T @ dh,
                "w_tanh": f["h"].T @ dt,
                "w_gate": f["h"].T @ dg,
                "w_att": (f["t"] * f["g"]).T @ de,
                "w_out": np.append(error @ f["z"], error.sum()),
            }
            step += 1
            for k, grad in grads.items():
                grad = grad + 1e-4 * w[k]
                m[k] = 0.9 * m[k] + 0.1 * grad
                v[k] = 0.99 * v[k] + 0.01 * grad**2
                w[k] = w[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, tables, w)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality in 0..1 of every text, higher is better, with its most weighted passage.

    Null and empty texts are scored as one empty passage.  One row per row of
    ``docs``; columns besides doc_id and text are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            scores, heavy = [np.empty(0)], [np.empty(0, np.int64)]
            for part in text_slices(batch.column(1), SPACED):
                p = passages(part)
                x, first = np.hstack([_scaled(p.style, model.mean, model.scale), _embedded(model.tables, p.buckets, p.count)]), p.first
                f = _forward(x, first, model.weights)
                scores.append(f["p"])
                order = np.lexsort((np.arange(len(x)), -f["a"], f["owner"]))
                heavy.append(order[first[:-1]] - first[:-1])
            columns = [batch.column(0), pa.array(np.concatenate(scores)), pa.array(np.concatenate(heavy), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "top_passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, top_passage int")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Learn from up to ``per_class`` labelled texts of each class, one part in four kept out."""
    sample = labelled_sample(docs, labels.where(hashed_part("doc_id", 4) != 2), "quality", per_class)
    return train_quality(sample["text"], sample["label"].to_numpy().astype(np.int64))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with the documents kept out of training marked."""
    docs = read_table(spark, sf_dir, "documents")
    found = score_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return found.select(
        "doc_id",
        (hashed_part("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "top_passage",
    )
