"""Benchmark decontamination over a distributed positional inverted index.

Every document's postings (for each benchmark term it holds, the word
positions) are stored as rows of a Parquet table, sharded by document.  A
benchmark item is looked up by its windows of consecutive words: the postings
of the window's rarest terms give candidate places, which are intersected with
the offset-adjusted postings of the next rarest terms until the whole phrase
is confirmed.  Allowing each term to stray a few positions, and a few terms to
be missing, gives proximity matches from the same index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import ragged
from ticklake.llm.words import ALNUM, text_slices
from ticklake.session import new_work_dir
from ticklake.sources.tables import read_table

WINDOW = 13
#: Documents, and candidate places, that a task compares at a time: its arrays stay at some tens of MB.
_DOCS = 1000
_STEP = 1 << 18


@dataclass
class Phrases:
    """Windows of all items; ``words[i, j]`` is the term at offset ``j``, or -1 past the end of a short item."""

    terms: np.ndarray
    words: np.ndarray
    item: np.ndarray
    names: list[str]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Term number of each word, -1 for words that no item holds."""
        if not len(self.terms):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1).astype(np.int32)


def read_phrases(items: DataFrame, window: int = WINDOW, max_bytes: int = 64 << 20) -> Phrases:
    """Collect the benchmark, whose size is checked first.

    Items without id or text are left out; the same item stated twice counts
    once.  A benchmark of more than ``max_bytes`` is refused: match it in parts.
    """
    rows = items.select(F.col("item_id").cast("string").alias("item"), "text").where(
        "item is not null and text is not null"
    ).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than {max_bytes}; match it in parts")
    table = rows.orderBy("item", "text").toArrow()
    hashes, doc, base = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for part in text_slices(table["text"], ALNUM):
        hashes.append(part.word_hash())
        doc.append(part.doc + part.lo)
    hashes, doc = np.concatenate(hashes), np.concatenate(doc)
    terms, ids = np.unique(hashes, return_inverse=True)
    words, owner = [np.empty((0, window), np.int32)], [np.empty(0, np.int64)]
    names = table["item"].to_pylist()
    firsts = np.searchsorted(doc, np.arange(len(names) + 1))
    numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
    for name, a, b in zip(names, firsts[:-1], firsts[1:]):
        if b - a >= window:
            found = np.lib.stride_tricks.sliding_window_view(ids[a:b], window)
        elif b > a:
            found = np.full((1, window), -1)
            found[0, : b - a] = ids[a:b]
        else:
            continue
        words.append(found.astype(np.int32))
        owner.append(np.full(len(found), numbers[name]))
    return Phrases(terms, np.concatenate(words), np.concatenate(owner), list(numbers))


INDEX_SCHEMA = "doc_id long, n_words long, terms array<int>, positions array<array<int>>"


def index_documents(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Postings of every document: its benchmark terms in order, each with its word positions."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def postings(batches):
        known = shared.value
        for batch in (some.slice(lo, _DOCS) for some in batches for lo in range(0, len(some), _DOCS)):
            for part in text_slices(batch.column(1), ALNUM):
                term = known.lookup(part.word_hash())
                kept = np.flatnonzero(term >= 0)
                doc = part.doc[kept]
                place = kept - part.first[doc]
                key = doc * len(known.terms) + term[kept]
                order = np.argsort(key, kind="stable")
                key, place = key[order], place[order]
                new = np.flatnonzero(np.diff(key, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(key)), pa.int32()), pa.array(place, pa.int32()))
                per_doc = np.searchsorted(key[new] // max(1, len(known.terms)), np.arange(part.n_docs + 1))
                ends = pa.array(per_doc, pa.int32())
                terms = pa.array(key[new] % max(1, len(known.terms)), pa.int32())
                columns = [
                    batch.column(0).slice(part.lo, part.n_docs),
                    pa.array(part.n_words, pa.int64()),
                    pa.ListArray.from_arrays(ends, terms),
                    pa.ListArray.from_arrays(ends, lists),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "terms", "positions"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(postings, INDEX_SCHEMA)


def term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """Occurrences of every benchmark term in the indexed documents."""

    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            terms, positions = batch.column(0).flatten(), batch.column(1).flatten()
            total += np.bincount(terms.to_numpy(), positions.value_lengths().to_numpy(), n_terms).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["term", "n"])

    rows = index.select("terms", "positions").mapInArrow(count, "term int, n long")
    found = rows.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


MATCH_SCHEMA = "doc_id long, n_words long, hit_words array<int>, items array<string>, near_items array<string>"


def match_phrases(index: DataFrame, phrases: Phrases, counts: np.ndarray, slack: int = 2, near_share: float = 0.8) -> DataFrame:
    """Exact and near occurrences of the benchmark's windows in every indexed document.

    ``hit_words`` are the positions inside any exact occurrence, ``items`` the
    items that have one.  ``near_items`` are items of which a window occurs
    with at least ``near_share`` of its words at most ``slack`` positions from
    their places (exact occurrences included).
    """
    n, width = phrases.words.shape
    # Terms that no document holds come last: they rule out an exact match but not a near one.
    found = np.append(np.where(counts > 0, counts, np.iinfo(np.int64).max - 1), 0)
    rarity = np.where(phrases.words < 0, np.iinfo(np.int64).max, found[phrases.words])
    offsets = np.argsort(rarity, axis=1, kind="stable").astype(np.int32)
    length = (phrases.words >= 0).sum(axis=1)
    spare = length - np.ceil(near_share * length - 1e-9).astype(np.int64)
    # If so many words may be missing, one of the rarest words up to the next one is always there.
    anchor, rank = np.repeat(np.arange(n), np.minimum(spare + 1, length)), ragged(np.zeros(n, np.int64), np.minimum(spare + 1, length))
    term = phrases.words[anchor, offsets[anchor, rank]]
    by_term = np.argsort(term, kind="stable")
    first = np.searchsorted(term[by_term], np.arange(len(phrases.terms) + 1))
    anchor, shift = anchor[by_term], offsets[anchor, rank][by_term]
    shared = index.sparkSession.sparkContext.broadcast((phrases.words, phrases.item, phrases.names, offsets, anchor, shift, first, length, spare))

    def match(batches):
        words, item, names, offsets, anchor, shift, first, length, spare = shared.value
        names, pad = np.array(names, object), width + slack
        for batch in (some.slice(lo, _DOCS) for some in batches for lo in range(0, len(some), _DOCS)):
            n_words = batch.column("n_words").to_numpy()
            base = pad + np.concatenate([[0], np.cumsum(n_words + pad)])
            terms, lists = batch.column("terms"), batch.column("positions").flatten()
            doc = np.repeat(np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy()), lists.value_lengths().to_numpy())
            term = np.repeat(terms.flatten().to_numpy(), lists.value_lengths().to_numpy())
            place = base[doc] + lists.flatten().to_numpy()
            at = np.full(base[-1] + pad, -2, np.int32)
            at[place] = term
            rare = np.flatnonzero(first[term + 1] > first[term])
            expanded = np.cumsum(first[term[rare] + 1] - first[term[rare]])
            cuts = np.searchsorted(expanded, np.arange(_STEP, (expanded[-1] if len(expanded) else 0) + _STEP, _STEP))
            edge, exact, near = np.zeros(len(at) + 1, np.int32), [], []
            for some in np.split(rare, np.unique(cuts[:-1])):
                count = first[term[some] + 1] - first[term[some]]
                found = ragged(first[term[some]], count)
                window = anchor[found]
                start = np.repeat(place[some], count) - shift[found]
                owner = np.repeat(doc[some], count)
                inside = (start >= base[owner] - slack) & (start + length[window] <= base[owner] + n_words[owner] + slack)
                window, start, owner = window[inside], start[inside], owner[inside]

                full, missing = np.ones(len(window), bool), np.zeros(len(window), np.int64)
                for j in range(width):
                    wanted, there = words[window, offsets[window, j]], start + offsets[window, j]
                    full &= (wanted < 0) | (at[np.clip(there, 0, len(at) - 1)] == wanted)
                    close = wanted < 0
                    for by in range(-slack, slack + 1):
                        close |= at[np.clip(there + by, 0, len(at) - 1)] == wanted
                    missing += ~close
                    like = missing <= spare[window]
                    window, start, owner, full, missing = (x[like] for x in (window, start, owner, full, missing))
                np.add.at(edge, start[full], 1)
                np.add.at(edge, start[full] + length[window[full]], -1)
                exact.append(owner[full] * len(names) + item[window[full]])
                near.append(owner * len(names) + item[window])
            hit = np.flatnonzero(np.cumsum(edge) > 0)
            hit_doc = np.searchsorted(base, hit, "right") - 1

            def lists_of(keys):
                keys = np.unique(np.concatenate(keys)) if keys else np.empty(0, np.int64)
                ends = np.searchsorted(keys // max(1, len(names)), np.arange(len(batch) + 1))
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[keys % max(1, len(names))], pa.string()))

            hits = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(hit_doc, np.arange(len(batch) + 1)), pa.int32()), pa.array(hit - base[hit_doc], pa.int32())
            )
            columns = [batch.column("doc_id"), batch.column("n_words"), hits, lists_of(exact), lists_of(near)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hit_words", "items", "near_items"])

    return index.mapInArrow(match, MATCH_SCHEMA)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark phrases in every document: one row per row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case.  Null and empty texts have no words and no hits; repeated rows
    give repeated results; columns besides doc_id and text are not used.  An
    empty benchmark matches nothing.
    """
    phrases = read_phrases(items, window)
    path = new_work_dir(docs.sparkSession, "postings")
    index_documents(docs, phrases).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    return match_phrases(index, phrases, term_counts(index, len(phrases.terms)))


def contaminated(n_hit, n_words):
    """A document counts as contaminated when a twentieth of its words or more are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of benchmark text in every document, and which items it repeats."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
