import random
import re
from collections import Counter

import numpy as np
import pytest

from ticklake.llm import frequent_hashes as H
from ticklake.llm.collocations import collocations, document_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, least, best):
    """The same phrases by counting everything in plain Python."""
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    rows = {}
    phrases = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i : i + size]
                inside[key] = max(inside[key], a)
    for (lang, words), a in phrases.items():
        if inside[lang, words] >= a:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
        for lang, own in rows.items()
        for i, (score, a, p, left, right) in enumerate(sorted(own)[:best])
    )


def found(frame):
    return sorted(tuple(r) for r in frame.select(*COLUMNS).collect())


def test_phrases_equal_plain_counting(spark):
    # The texts are made up for the test: few words, so that phrases of all lengths are frequent.
    rng = random.Random(1)
    words = ["New", "york", "is", "a", "city", "größer", "x\x00y", "ÄB", "the"]
    fixed = ["once upon a time", "New York City", "one two three four five six"]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["", "A\t"]) + "".join(rng.choice(words + fixed) + rng.choice([" ", "  ", "\t", ", ", "\n", ".", " "]) for _ in range(60))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("fr", "."), ("en", "la " * 3000)]
    rows = spark.createDataFrame([(lang, text, "x", 1) for lang, text in docs], "lang string, text string, phrase string, n int").repartition(5)
    assert found(collocations(rows, 20, 50)) == plain_collocations(docs, 20, 50)


def test_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    wanted = plain_collocations(docs, 100, 2000)
    assert wanted and found(document_phrases(spark, sf001)) == wanted


def test_no_documents(spark, no_docs):
    assert collocations(no_docs.selectExpr("*", "'en' lang")).count() == 0


@pytest.mark.parametrize("capacity", [40, 200, 10_000])
def test_summaries_keep_every_frequent_hash(capacity):
    rng = np.random.default_rng(0)
    keys = np.concatenate([np.repeat(np.arange(20, dtype=np.uint32), 50), rng.integers(100, 100_000, 9000).astype(np.uint32)])
    rng.shuffle(keys)
    summary = H.Summary(50, capacity)
    for some in np.array_split(keys, 30):
        own, n = np.unique(some, return_counts=True)
        summary.add(own, n)
        summary.merge()
    assert set(range(20)) <= set(summary.frequent().tolist())
    assert summary.lowered < 50
