"""Tokenizers by exact comparison, classifiers by held-out accuracy, the language model by its laws.  All texts are made up."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticklake.llm.language_model import DISCOUNT, Uses, _seat, language_scores, seat_words, word_chances
from ticklake.llm.languages import fit_languages, identify_languages, label_words, train_languages
from ticklake.llm.quality import fit_quality, score_quality, train_quality
from ticklake.llm.token_counts import TokenTree, _counter, build_trees, edit_trees, mask_contacts, read_ranks
from ticklake.llm.tokenization import FragmentCoder, encode_texts, tokenizer_path
from ticklake.llm.toxicity import fit_toxicity, score_toxicity, text_scores, train_toxicity
from ticklake.llm.words import ALNUM, text_slices


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_fragments_encode_as_whole_texts(spark, odd_docs, no_docs, sf0001):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path())
    tricky = ["<|endoftext|>a", "A<|ENDOFTEXT|>b", "it's 'S ''s", "ΟΔΟΣ İi Ångström", "é ́x", "12a34 5!?a...b", "tab\tnew\x85line　wide", "\U0001f44d\U0001f3fd!"]
    made = spark.createDataFrame(list(enumerate(tricky)), "doc_id long, text string")
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = made.union(stored).union(odd_docs.select("doc_id", "text"))
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    found = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encode_texts(docs, tokenizer_path()).collect())
    expected = Counter()
    for (doc_id, text), n in texts.items():
        ids = whole.encode(text, add_special_tokens=False).ids
        expected[doc_id, np.array(ids, "<u4").tobytes(), whole.decode(ids, skip_special_tokens=False)] += n
    assert found == expected
    assert encode_texts(no_docs, tokenizer_path()).count() == 0


def test_remembered_fragments_take_little_memory():
    with open(tokenizer_path(), encoding="utf-8") as file:
        coder = FragmentCoder(file.read())
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(1000)) for _ in range(40)]
    for _ in coder.encode(pa.array(texts[:1])):
        pass
    tracemalloc.start()
    try:
        for _ in coder.encode(pa.array(texts[1:])):
            pass
        assert tracemalloc.get_traced_memory()[0] < 100 * 39_000
    finally:
        tracemalloc.stop()


def test_trees_follow_random_edits(tokenizers):
    rng = random.Random(1)
    count = _counter(read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))
    pieces = ["don't", " ", "  ", "\n", "word", "12", "!?", " é", "'s", "\U0001f600", " the quick brown fox"]
    for _ in range(60):
        tree = TokenTree("".join(rng.choices(pieces, k=rng.choice([0, 1, 30, 600]))), count)
        for _ in range(5):
            start = rng.randint(0, len(tree.text))
            stop = min(len(tree.text), start + rng.choice([0, 1, 7, 900]))
            expected = tree.text[:start] + (new := "".join(rng.choices(pieces, k=rng.randint(0, 4)))) + tree.text[stop:]
            tree.edit(start, stop, new)
            assert tree.text == expected
            assert tree.tokens[1] == count(expected)
            assert tree.chars[1] == len(expected)


def test_edits_inside_long_insertions_stay_small(tokenizers):
    count = _counter(read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))
    tree = TokenTree("some words " * 50, count)
    tree.edit(100, 100, "a long insertion " * 4000)
    before = tree.encoded
    tree.edit(30_000, 30_001, "x")
    assert tree.tokens[1] == count(tree.text)
    assert tree.encoded - before < 1000


def test_masked_contacts_change_counts(spark, odd_docs, tokenizers):
    ranks = read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    count = _counter(ranks)
    text = "word " * 400 + "write to ann@example.com or call +1 555 010 9999 now"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "doc_id long, text string"))
    rows = edit_trees(build_trees(docs, ranks), ranks, mask_contacts).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens == count(r.text) for r in rows)
    masked = next(r for r in rows if r.doc_id == 99)
    assert masked.text.endswith("write to [mail] or call [phone] now")
    assert (masked.n_edits, masked.n_before) == (2, count(text))
    assert masked.n_encoded < len(text) / 2


def best_path(scores, penalty):
    """Viterbi over one text, word by word."""
    value, back = scores[:, 0].astype(float), []
    for word in scores[:, 1:].T:
        step = value[:, None] - penalty * (1 - np.eye(len(value)))
        back.append(step.argmax(axis=0))
        value = step.max(axis=0) + word
    return value.max()


def path_value(scores, path, penalty):
    return scores[path, np.arange(len(path))].sum() - penalty * (np.diff(path.astype(int)) != 0).sum()


def test_chunked_paths_are_as_good_as_one_pass():
    rng = np.random.default_rng(2)
    sizes = [0, 1, 63, 64, 65, 200, 700]
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = -rng.exponential(2, (3, first[-1])).astype(np.float32)
    path = label_words(scores, first, 4.0)
    for a, b in zip(first, first[1:]):
        if b > a:
            assert path_value(scores[:, a:b], path[a:b], 4.0) == pytest.approx(best_path(scores[:, a:b], 4.0), abs=1e-2)


def test_mixed_text_gives_spans(spark):
    one, two = "the house and the garden were there with them " * 5, "дом и сад были там вместе с ними всегда " * 5
    model = train_languages(pa.array([one, two]), pa.array(["en", "ru"]))
    docs = spark.createDataFrame([(1, one + two + two)], "doc_id long, text string")
    row = identify_languages(docs, model).first()
    assert row.lang_pred == "ru"
    assert [s.lang for s in row.spans] == ["en", "ru"]
    assert row.score == pytest.approx(2 / 3, abs=0.05)


def test_languages_of_documents_kept_out(spark, odd_docs, no_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs)
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect() if held_out(r.doc_id, 5, 0) and r.lang}
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert np.mean([found[i] == lang for i, lang in truth.items()]) > 0.97
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4
    assert odd[8].lang_pred in model.names
    assert identify_languages(no_docs, model).count() == 0
    unknown = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score, len(r.spans)) for r in identify_languages(odd_docs, unknown).collect()} == {("und", 0.0, 0)}


def area_under_curve(scores, labels):
    ranks = np.argsort(np.argsort(scores))
    positive = labels == 1
    return (ranks[positive].mean() - (positive.sum() - 1) / 2) / (~positive).sum()


@pytest.mark.parametrize("fit, score, label, least", [(fit_quality, score_quality, "quality", 0.9), (fit_toxicity, score_toxicity, "toxic", 0.75)])
def test_classifiers_on_documents_kept_out(spark, odd_docs, no_docs, data_root, fit, score, label, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels)
    truth = {r.doc_id: r[label] for r in labels.collect() if held_out(r.doc_id, 4, 2) and r[label] is not None}
    rows = [(r.score, truth[r.doc_id]) for r in score(docs, model).collect() if r.doc_id in truth]
    assert area_under_curve(*map(np.array, zip(*rows))) > least
    odd = score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score(no_docs, model).count() == 0


def test_toxic_words_that_recur_far_apart_count():
    """Made-up texts: all hold the same word, the toxic ones in every third passage, the others once."""
    rng = random.Random(11)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ra", "so") for b in ("ban", "dor", "fel", "gim", "hut", "jax", "lep")]
    labels = np.arange(600) % 2
    texts = []
    for toxic in labels:
        own = rng.choices(words, k=180)
        for at in range(5, 180, 36) if toxic else [rng.randrange(180)]:
            own[at] = "zwyrqo"
        texts.append(" ".join(own))
    model = train_toxicity(pa.array(texts[:400]), labels[:400])
    scores = np.concatenate([text_scores(part, model) for part in text_slices(pa.array(texts[400:]), ALNUM)])
    assert area_under_curve(scores, labels[400:]) > 0.95


def test_quality_reads_words(spark):
    """Made-up texts of one form: good and bad ones differ in their words alone, and random letters are no good text."""
    rng = random.Random(4)

    def words():
        return ["".join(rng.choice(p) for p in ("bdfgkl", "aeiou", "mnprst", "aeiou")) for _ in range(80)]

    shared, good, bad = words(), words(), words()

    def text(own):
        return "\n".join(" ".join(rng.choices(shared, k=6) + rng.choices(own, k=4)).capitalize() + "." for _ in range(12))

    labels = np.arange(800) % 2
    texts = [text(good if label else bad) for label in labels]
    model = train_quality(pa.array(texts[:600]), labels[:600])
    noise = [re.sub("[a-z]", lambda _: rng.choice("abcdefghijklmnopqrstuvwxyz"), t) for t in texts[601::2]]
    rows = [(i, t) for i, t in enumerate(texts[600:] + noise)]
    found = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    scores = np.array([found[i] for i in range(300)])
    assert ((scores[:200] >= 0.7) == (labels[600:] == 1)).mean() > 0.95
    assert (scores[200:] < 0.7).mean() > 0.95


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_classifiers_without_labels(odd_docs, fit, score):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    assert score(odd_docs, fit(odd_docs, labels)).count() == odd_docs.count()


def test_language_model(spark, odd_docs, no_docs):
    rng = random.Random(3)
    follow = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}

    def text(n):
        words = ["a"]
        for _ in range(n):
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, text(80).upper() if i % 3 else text(80) + " new" + str(i)) for i in range(120)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 90 or doc_id >= 500")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i < 90 or i >= 500 for w in t)
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language_scores(docs, training).collect()}
    for i, own in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    assert sum(found[i].score - found[i].base_score for i in range(90, 120)) > 100

    assert language_scores(odd_docs, odd_docs).count() == odd_docs.count()
    assert language_scores(odd_docs, no_docs).count() == odd_docs.count()
    assert language_scores(no_docs, odd_docs).count() == 0


@pytest.mark.parametrize("words_before", [1, 2])
def test_word_probabilities_add_up_to_one(words_before):
    rng = np.random.default_rng(5)
    words = np.sort(rng.integers(0, 1 << 63, 40).astype(np.uint64))
    context = rng.integers(0, 6, 900).astype(np.uint32)
    # Restaurants 2c and 2c + 1 of two words have the last word of restaurant c.
    contexts = [context, 2 * context + rng.integers(0, 2, 900).astype(np.uint32)][:words_before]
    uses = Uses(rng.choice(words, 900), contexts, np.ones(900, np.int64))
    uses.index()
    sums, base = None, 1 / 41
    for _ in range(3):
        before, seating = sums, seat_words(uses, sums, base, [1])
        at = [np.zeros(40, np.int64), *uses.restaurant]
        sums = [tuple(np.bincount(a, x, 14) for x in figures) for a, figures in zip(at, seating)]
    assert seating[0][1].sum() > 40 and before is not None
    for restaurant in range(14):  # the last two have no customers
        context = [np.full(41, r, np.uint32) for r in ([restaurant] if words_before == 1 else [restaurant // 2, restaurant])]
        asked = np.append(words, np.uint64(3))
        assert word_chances(uses, seating, sums, base, asked, context).sum() == pytest.approx(1)


def test_tables_are_taken_as_customers_seated_one_by_one_take_them():
    rng, n, new = random.Random(1), 12, 2.0

    def plain():
        tables = [1]
        for _ in range(n - 1):
            old = sum(tables) - DISCOUNT * len(tables)
            if rng.random() < new / (new + old):
                tables.append(1)
            else:
                tables[rng.choices(range(len(tables)), [t - DISCOUNT for t in tables])[0]] += 1
        return len(tables)

    found = _seat(np.random.default_rng(2), np.full(40_000, n), np.full(40_000, new))
    wanted = Counter(plain() for _ in range(40_000))
    for tables in range(1, n + 1):
        assert np.mean(found == tables) == pytest.approx(wanted[tables] / 40_000, abs=0.012)


def test_language_model_learns_which_words_follow_two_others(spark):
    """Made-up texts: the third word is settled by the two before it together, not by either, nor by how words end."""
    follow = {("red", "old"): "cat", ("red", "odd"): "dog", ("bad", "old"): "dog", ("bad", "odd"): "cat"}
    rows = [(i, " ".join((*pair, word))) for i, (pair, word) in enumerate([*follow.items()] * 40)]
    docs = spark.createDataFrame([*rows, (900, "red old cat"), (901, "red old dog")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_scores(docs.where("doc_id >= 900"), docs.where("doc_id < 900"), words_before=2).collect()}
    assert found[900] - found[901] > 0.5
