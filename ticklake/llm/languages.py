"""Language identification of mixed-language text.

The script of a word (Latin, Greek, Cyrillic ...) narrows the languages it can
belong to; character trigrams score the rest.  A Viterbi pass over the words
of a document, with a penalty for each switch of language, labels spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import hashed_part, labelled_sample
from ticklake.llm.words import ALNUM, Slice, text_slices
from ticklake.sources.tables import read_table

BUCKET_BITS = 15
CHUNK = 64

#: First bytes of UTF-8 characters by script: (first, last, script).
SCRIPT_RANGES = [
    (0x61, 0x7A, 1),  # Latin, ASCII letters
    (0xC3, 0xCA, 1),  # Latin with marks
    (0xCD, 0xCF, 2),  # Greek
    (0xD0, 0xD4, 3),  # Cyrillic
    (0xD5, 0xD7, 4),  # Armenian, Hebrew
    (0xD8, 0xDF, 5),  # Arabic and neighbours
    (0xE0, 0xE2, 6),  # Indic, South-East Asian and others
    (0xE3, 0xE9, 7),  # Kana and Han
    (0xEA, 0xED, 8),  # Hangul
    (0xF0, 0xF4, 9),  # supplementary planes
]
_SCRIPT = np.zeros(256, np.uint8)
for _first, _last, _script in SCRIPT_RANGES:
    _SCRIPT[_first : _last + 1] = _script


@dataclass
class LanguageModel:
    names: list[str]
    log_p: np.ndarray  # language x trigram bucket
    allowed: np.ndarray  # script x language


def _word_scripts(part: Slice) -> np.ndarray:
    """Highest script number among a word's characters; 0: no letter."""
    return np.maximum.reduceat(_SCRIPT[part.codes], part.start) if len(part.start) else np.empty(0, np.uint8)


def _buckets(part: Slice) -> np.ndarray:
    """Trigram bucket at each place; a word's trigrams start one place before it."""
    grams = np.zeros(len(part.codes) + 1, np.int64)
    if len(part.codes) > 3:
        grams[1 : len(part.codes) - 2] = part.grams(3) >> np.uint64(64 - BUCKET_BITS)
    return grams


def train_languages(texts: pa.Array, langs: pa.Array) -> LanguageModel:
    """Trigram frequencies and scripts of each language in a labelled sample."""
    names, label = np.unique(np.array(langs.to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((len(names), 1 << BUCKET_BITS))
    scripts = np.zeros((10, len(names)))
    for part in text_slices(texts, ALNUM):
        lang = label[part.lo + part.doc]
        script = _word_scripts(part)
        np.add.at(scripts, (script, lang), 1)
        buckets = _buckets(part)
        for k in range(len(names)):
            own = np.flatnonzero((lang == k) & (script > 0))
            inside = np.zeros(len(buckets), np.int32)
            np.add.at(inside, part.start[own], 1)
            np.add.at(inside, np.maximum(part.end[own] - 2, part.start[own] + 1), -1)
            counts[k] += np.bincount(buckets[np.cumsum(inside) > 0], minlength=1 << BUCKET_BITS)
    log_p = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * (1 << BUCKET_BITS)))
    allowed = scripts >= 0.001 * scripts.sum(axis=0)
    allowed[0] = True
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel([str(x) for x in names], log_p.astype(np.float32), allowed)


def word_scores(part: Slice, model: LanguageModel) -> np.ndarray:
    """Log score of each word (column) in each language (row), relative to the word's best one."""
    script, buckets = _word_scripts(part), _buckets(part)
    scores = np.empty((len(model.names), len(part.start)), np.float32)
    last = np.maximum(part.end - 2, part.start + 1)
    for k in range(len(model.names)):
        sums = np.cumsum(model.log_p[k][buckets], dtype=np.float64)
        scores[k] = sums[last - 1] - sums[part.start - 1]
    scores -= scores.max(axis=0)
    np.maximum(scores, -12.0, out=scores)
    scores[~model.allowed.T[:, script]] = -25.0
    scores[:, script == 0] = 0.0
    return scores


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best sequence of languages for every document, switches costing ``penalty``.

    Documents are cut into chunks that are solved together for every language
    they may be entered in; the chunks' results are then chained in order.
    The result is the same as one Viterbi pass over each document.
    """
    n_langs, n_words = len(scores), np.diff(first)
    n_chunks = -(-n_words // CHUNK)
    chunk_first = np.concatenate([[0], np.cumsum(n_chunks)])
    owner = np.repeat(np.arange(len(n_words)), n_chunks)
    begin = first[owner] + (np.arange(len(owner)) - chunk_first[owner]) * CHUNK
    size = np.minimum(CHUNK, first[owner + 1] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    steps = int(size[0]) if len(size) else 0
    live = np.searchsorted(-size, -np.arange(steps), "left")
    # back[step, now, entered, chunk]: the language before ``now``
    back = np.zeros((steps, n_langs, n_langs, len(order)), np.uint8)
    value = np.full((n_langs, n_langs, len(order)), -np.inf, np.float32)
    value[np.arange(n_langs), np.arange(n_langs)] = 0.0
    for step, many in enumerate(live):
        now = value[:, :, :many]
        top, best = now[0].copy(), np.zeros(now[0].shape, np.uint8)
        for k in range(1, n_langs):
            better = now[k] > top
            np.copyto(top, now[k], where=better)
            best[better] = k
        top -= penalty
        word = scores[:, begin[:many] + step]
        for k in range(n_langs):
            back[step, k, :, :many] = np.where(now[k] >= top, np.uint8(k), best)
            np.maximum(now[k], top, out=now[k])
            now[k] += word[k]
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    total = np.zeros((n_langs, len(n_words)))
    came = np.zeros((n_langs, len(owner)), np.uint8)
    left, entered = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
    most = int(n_chunks.max()) if len(n_chunks) else 0
    for k in range(most):
        docs = np.flatnonzero(n_chunks > k)
        chunk = chunk_first[docs] + k
        paths = total[None, :, docs] + value[:, :, where[chunk]]
        came[:, chunk] = paths.argmax(axis=1)
        total[:, docs] = paths.max(axis=1)
    state = total.argmax(axis=0)
    for k in range(most - 1, -1, -1):
        docs = np.flatnonzero(n_chunks > k)
        chunk = chunk_first[docs] + k
        left[chunk] = state[docs]
        state[docs] = entered[chunk] = came[state[docs], chunk]
    path = np.zeros(scores.shape[1], np.uint8)
    entered, now = entered[order], left[order]
    for step in range(steps - 1, -1, -1):
        many = live[step]
        path[begin[:many] + step] = now[:many]
        now[:many] = back[step, now[:many], entered[:many], np.arange(many)]
    return path


SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<lang: string, first_word: int, n_words: int>>"
)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Main language, its share of the words and the language spans of every text.

    Null texts and texts without a letter are ``und`` with score 0 and no
    spans, and so is every text if the model knows no language.  Ties go to
    the language that sorts first.  Repeated rows give repeated results; other
    columns are not used.
    """
    if not model.names:
        none = {"lang_pred": F.lit("und"), "score": F.lit(0.0), "spans": F.array().cast(SCHEMA.split("spans ")[1])}
        return docs.select(F.col("doc_id").cast("long"), *[value.alias(name) for name, value in none.items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        model = shared.value
        names = np.array([*model.names, "und"], object)
        for batch in batches:
            for part in text_slices(batch.column(1), ALNUM):
                path = label_words(word_scores(part, model), part.first, penalty)
                doc, lettered = part.doc, _word_scripts(part) > 0
                votes = np.bincount((doc * len(model.names) + path)[lettered], minlength=part.n_docs * len(model.names))
                votes = votes.reshape(part.n_docs, len(model.names))
                total = votes.sum(axis=1)
                best = votes.argmax(axis=1)
                ascii_letter = np.maximum.reduceat((part.codes >= 97) & (part.codes <= 122), part.text_at[:-1])
                for i in np.flatnonzero(~ascii_letter):
                    text = part.raw[part.text_at[i] : part.text_at[i + 1]].tobytes().decode("utf-8", "replace")
                    if not any(map(str.isalpha, text)):
                        best[i], total[i] = len(model.names), 0
                share = np.where(total > 0, votes.max(axis=1) / np.maximum(total, 1), 0.0)
                known = best[doc] < len(model.names)
                new = np.flatnonzero((np.diff(doc * 256 + path, prepend=-1) != 0) & known)
                ends = np.append(new[1:], len(doc))
                ends = np.minimum(ends, part.first[doc[new] + 1])
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[new]], pa.string()), pa.array(new - part.first[doc[new]], pa.int32()), pa.array(ends - new, pa.int32())],
                    ["lang", "first_word", "n_words"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.lo, part.n_docs),
                        pa.array(names[best], pa.string()),
                        pa.array(share),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[new], np.arange(part.n_docs + 1)), pa.int32()), spans),
                    ],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, SCHEMA)


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from a bounded sample: ``per_language`` texts of each language, one document in five kept out."""
    known = docs.where(hashed_part("doc_id", 5) != 0)
    sample = labelled_sample(known, known, "lang", per_language)
    return train_languages(sample["text"], sample["label"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with the documents kept out of training marked."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_languages(docs))
    held_out = (hashed_part("doc_id", 5) == 0).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans"))
