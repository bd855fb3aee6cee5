"""Toxicity scores from subword-bag embeddings.

A word is the mean of the embeddings of its character n-grams, a text the average
of its words (damped by the root of its length, so that words which recur in a
long text still weigh), and a linear softmax reads the text.  Embeddings and softmax are
trained together, so a misspelt insult keeps most of its meaning through the
n-grams it shares.  A second pair of embeddings and softmax reads passages of a
few words in the same way.  A document scores by its whole text, where words
that recur add up, together with its worst passage, which keeps a single insult
visible in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import hashed_part, labelled_sample, ragged, sigmoid
from ticklake.llm.words import ALNUM, Slice, mix, text_slices
from ticklake.sources.tables import read_table

BUCKET_BITS = 18
GRAMS = (3, 4, 5)
PASSAGE = 12
#: First value of the squared steps of every n-gram: rare n-grams, which fit single texts, move less than frequent ones.
CAUTION = 1e-2


@dataclass
class ToxicityModel:
    """Each n-gram's embedding read by the softmax, toxic minus harmless: for whole texts and for passages."""

    text_margin: np.ndarray
    text_bias: float
    passage_margin: np.ndarray
    passage_bias: float


def _buckets(part: Slice, n: int) -> np.ndarray:
    """N-gram bucket at each place, padded to the slice's length."""
    out = np.zeros(len(part.codes) + n, np.int64)
    if len(part.codes) > n:
        grams = part.grams(n)
        out[1 : len(grams) + 1] = grams >> np.uint64(64 - BUCKET_BITS)
    return out


def _gram_range(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of each word's n-grams, its separators included."""
    return part.start - 1, np.maximum(part.end - part.start + 3 - n, 0)


def word_margins(part: Slice, margin: np.ndarray) -> np.ndarray:
    total, count = np.zeros(len(part.start)), np.zeros(len(part.start))
    for n in GRAMS:
        first, many = _gram_range(part, n)
        first = np.maximum(first, 1)
        sums = np.cumsum(margin[_buckets(part, n)], dtype=np.float64)
        total += np.where(many > 0, sums[first + many - 1] - sums[first - 1], 0.0)
        count += many
    return total / np.maximum(count, 1)


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and the first passage of every text.  A text's last passage may be short."""
    many = -(-np.diff(first) // PASSAGE)
    return ragged(np.zeros(len(many), np.int64), many) * PASSAGE + np.repeat(first[:-1], many), np.concatenate([[0], np.cumsum(many)])


def text_scores(part: Slice, model: ToxicityModel) -> np.ndarray:
    """Probability of the whole text or of its most toxic passage, whichever is higher; 0 for a text without words."""
    scores = np.zeros(part.n_docs)
    if len(part.start):
        begin, first = _passages(part.first)
        some = np.flatnonzero(part.n_words)
        whole = np.add.reduceat(word_margins(part, model.text_margin), part.first[some]) / _damped(part.n_words[some])
        sums = np.add.reduceat(word_margins(part, model.passage_margin), begin)
        worst = np.maximum.reduceat(sums, first[some]) / PASSAGE
        scores[some] = sigmoid(np.maximum(whole + model.text_bias, worst + model.passage_bias))
    return scores


def _damped(n_words: np.ndarray) -> np.ndarray:
    """What a text's sum of words is divided by: its length if that is one passage, and less than that for longer texts."""
    return np.sqrt(PASSAGE * n_words)


def _without_copies(texts: pa.Array, labels: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """One text of each group that shares its smallest five-word shingle hash."""
    smallest = [np.empty(0, np.uint64)]
    for part in text_slices(texts, ALNUM):
        words, least = part.word_hash(), np.arange(part.n_docs, dtype=np.uint64)
        for i in np.flatnonzero(part.n_words >= 5):
            own = words[part.first[i] : part.first[i + 1]]
            least[i] = mix(sum(own[k : len(own) - 4 + k] * np.uint64(2 * k + 3) for k in range(5))).min()
        smallest.append(least + np.uint64(part.lo) * (part.n_words < 5))
    kept = np.sort(np.unique(np.concatenate(smallest), return_index=True)[1])
    return texts.take(pa.array(kept)), labels[kept]


def train_toxicity(texts: pa.Array, labels: np.ndarray, dim: int = 8, rounds: int = 25, min_docs: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on document labels: one reader sees every text whole, the other its worst passage and a random one.

    In the first rounds all passages of a toxic text count as toxic; later
    only its worst one does, while harmless texts always give theirs as
    negative examples.  Copies of a text count once, and words of fewer than
    ``min_docs`` texts are not trained on, so that single mislabelled texts
    leave no mark.
    """
    rng = np.random.default_rng(seed)
    texts, labels = _without_copies(texts, labels)
    ids, word_doc, gram_lists = [], [], {}
    for part in text_slices(texts, ALNUM):
        hashes = part.word_hash()
        fresh, at = np.unique(hashes, return_index=True)
        ranges = [(_buckets(part, n), *_gram_range(part, n)) for n in GRAMS]
        for h, i in zip(fresh.tolist(), at.tolist()):
            if h not in gram_lists:
                gram_lists[h] = np.concatenate([b[max(f[i], 1) : max(f[i], 1) + m[i]] for b, f, m in ranges])
        ids.append(hashes)
        word_doc.append(part.doc + part.lo)
    if not ids or not sum(map(len, ids)) or len(np.unique(labels)) < 2:
        share = float(np.mean(labels)) if len(labels) else 0.0
        nothing = np.zeros(1 << BUCKET_BITS, np.float32)
        return ToxicityModel(nothing, float(np.log((share + 1e-3) / (1 - share + 1e-3))), nothing, -40.0)
    known = np.sort(np.fromiter(gram_lists, np.uint64, len(gram_lists)))
    words, doc = np.searchsorted(known, np.concatenate(ids)), np.concatenate(word_doc)
    grams = [gram_lists[h] for h in known.tolist()]
    size = np.array([len(g) for g in grams])
    seen_in = np.bincount(np.unique(doc * len(known) + words) % len(known), minlength=len(known))
    size[seen_in < min_docs] = 0
    grams = [g[:n] for g, n in zip(grams, size)]
    flat, start = np.concatenate(grams), np.concatenate([[0], np.cumsum(size)])
    bags = Bags(words, flat, start[:-1], size)
    texts_at = np.searchsorted(doc, np.arange(len(labels) + 1))
    some = np.flatnonzero(np.diff(texts_at))
    whole = _fit(bags, texts_at[some], texts_at[some + 1], np.arange(len(some) + 1), labels[some], True, dim, rounds, rng)
    begin, first = _passages(texts_at)
    stop = np.minimum(begin + PASSAGE, np.searchsorted(doc, doc[begin], "right"))
    return ToxicityModel(*whole, *_fit(bags, begin, stop, first[np.append(some, len(labels))], labels[some], False, dim, rounds, rng))


@dataclass
class Bags:
    """Words of all texts in order, and the n-grams ``flat[start[w] : start[w] + size[w]]`` of each word ``w``."""

    words: np.ndarray
    flat: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _fit(bags: Bags, begin, stop, first, labels, whole: bool, dim: int, rounds: int, rng) -> tuple[np.ndarray, float]:
    """Margins and bias of a reader of the spans ``begin..stop``; text ``i`` has the spans ``first[i]..first[i + 1]``.

    All spans are used if they are ``whole`` texts, otherwise the worst and a random one of each text.
    """
    words, flat, start, size = bags.words, bags.flat, bags.start, bags.size
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    over = _damped(stop - begin) if whole else np.full(len(begin), PASSAGE)
    embed = (rng.standard_normal((1 << BUCKET_BITS, dim)) * 0.05).astype(np.float32)
    read = np.zeros(dim)
    read[0] = 1.0
    bias, seen = -1.0, np.full(1 << BUCKET_BITS, CAUTION)
    seen_read, seen_bias = np.full(dim, 1e-2), 1e-2
    for step in range(rounds):
        if whole:
            use = np.arange(len(begin))
        else:
            margin = np.add.reduceat((embed @ read)[flat], np.minimum(start, len(flat) - 1)) * (size > 0) / np.maximum(size, 1)
            passage = np.add.reduceat(margin[words], begin)
            worst = np.array([a + passage[a:b].argmax() for a, b in zip(first, first[1:])])
            other = first[:-1] + (rng.random(len(labels)) * np.diff(first)).astype(np.int64)
            use = np.concatenate([worst, other if step < 5 else other[labels == 0]])
        for batch in np.array_split(rng.permutation(use), max(1, len(use) // 256)):
            many = stop[batch] - begin[batch]
            word = words[ragged(begin[batch], many)]
            owner = np.repeat(np.arange(len(batch)), many)
            gram = flat[ragged(start[word], size[word])]
            scale = np.repeat(1.0 / np.maximum(size[word], 1) / over[batch][owner], size[word])
            gram_owner = np.repeat(owner, size[word])
            bag = np.stack([np.bincount(gram_owner, embed[gram, k] * scale, len(batch)) for k in range(dim)], 1)
            error = sigmoid(bag @ read + bias) - labels[text[batch]]
            push = np.bincount(gram, error[gram_owner] * scale, 1 << BUCKET_BITS)
            moved = np.flatnonzero(push)
            grad_read = error @ bag
            seen[moved] += push[moved] ** 2
            embed[moved] -= (0.3 * push[moved] / np.sqrt(seen[moved]))[:, None] * read
            seen_read += grad_read**2
            read -= 0.1 * grad_read / np.sqrt(seen_read)
            seen_bias += error.sum() ** 2
            bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    return (embed @ read).astype(np.float32), float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity in 0..1 of every text; null, empty and wordless texts score 0.

    One row per row of ``docs``; columns besides doc_id and text are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [text_scores(part, shared.value) for part in text_slices(batch.column(1), ALNUM)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from up to ``per_class`` labelled texts of each class, one part in four kept out."""
    sample = labelled_sample(docs, labels.where(hashed_part("doc_id", 4) != 2), "toxic", per_class)
    return train_toxicity(sample["text"], sample["label"].to_numpy().astype(np.int64))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents kept out of training marked."""
    docs = read_table(spark, sf_dir, "documents")
    found = score_toxicity(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return found.select(
        "doc_id",
        (hashed_part("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
