"""Line and near-duplicate removal, phrase search and vector search against brute force.  All texts are made up."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ticklake.llm import line_dedup, near_dedup
from ticklake.llm.components import connected_components
from ticklake.llm.decontamination import find_contamination
from ticklake.llm.line_dedup import drop_recurring_lines
from ticklake.llm.near_dedup import near_duplicate_classes, similar_groups
from ticklake.llm.vector_search import _search_block, integer_vectors, top_products

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ra", "so") for b in ("ban", "dor", "fel", "gim", "hut", "jax", "lep")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_recurring_templates_go_but_their_first_use_stays(spark):
    rng = random.Random(1)
    shared, own = prose(rng, 60), [prose(rng, 12) for _ in range(4)]
    docs = texts(spark, f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", f"{own[2]}\npage 7 of 12 printed by the press office", f"page 8 of 12 printed by the press office\n{own[3]}")
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(docs).collect()}
    assert found == {0: (f"{own[0]}\n{shared}", 0), 1: (own[1], 1), 2: (docs.collect()[2].text, 0), 3: (own[3], 1)}


def test_long_lines_may_vary_in_one_half(spark):
    rng = random.Random(2)
    head, tail = prose(rng, 12), prose(rng, 20)
    docs = texts(spark, f"{head} {tail}", f"{head} {prose(rng, 1)} {tail.split(' ', 1)[1]}", prose(rng, 32))
    assert [r.n_dropped for r in drop_recurring_lines(docs).orderBy("doc_id").collect()] == [0, 1, 0]


def test_long_lines_may_vary_anywhere(spark):
    # Made-up passages: copies with one word changed in each of three fifths, wherever these lie, and one of equal length that shares a fifth only.
    rng = random.Random(8)
    words = prose(rng, 50).split()
    lines = [" ".join(words)]
    for fifths in itertools.combinations(range(5), 3):
        lines.append(" ".join(f"x{w}" if i in [10 * f + rng.randrange(10) for f in fifths] or i % 10 == 4 and i // 10 in fifths else w for i, w in enumerate(words)))
    lines.append(" ".join([*words[:10], *prose(rng, 40).split()]))
    dropped = [r.n_dropped for r in drop_recurring_lines(texts(spark, *lines)).orderBy("doc_id").collect()]
    assert dropped == [0] + [1] * 10 + [0]


def test_lines_of_odd_rows(odd_docs, no_docs):
    found = drop_recurring_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "n_dropped"]
    assert found.count() == odd_docs.count()
    assert found.where("doc_id = 0").first().text is None
    assert drop_recurring_lines(no_docs).count() == 0


def brute_hits(text, items, window):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words, hit, found = find(lower(text)), set(), set()
    for item, phrase in items:
        own = find(lower(phrase))
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(words), sorted(hit), sorted(found)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    items = [("1", prose(rng, 20)), ("2", "Kaban, LODOR"), ("10", prose(rng, 13)), ("11", ""), ("12", None)]
    docs = [prose(rng, 40) for _ in range(20)] + [None, "", f"{prose(rng, 9)} {items[0][1].upper()} {prose(rng, 5)}", items[2][1], f"É{items[0][1]}"]
    benchmark = spark.createDataFrame([*items, items[0], (None, "kaban")], "item_id string, text string")
    found = {r.doc_id: r for r in find_contamination(texts(spark, *docs), benchmark).collect()}
    for i, text in enumerate(docs):
        assert (found[i].n_words, found[i].hit_words, found[i].items) == brute_hits(text, items, 13)


def test_near_matches_forgive_a_changed_word(spark):
    rng = random.Random(4)
    item = prose(rng, 13).split()
    changed = [*item[:6], "other", *item[7:]]
    row = find_contamination(texts(spark, " ".join(changed)), spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")).first()
    assert (row.hit_words, row.items, row.near_items) == ([], [], ["q"])


def test_near_matches_forgive_any_two_changed_words(spark):
    rng = random.Random(14)
    item = rng.sample(WORDS, 13)
    changed = [[w if k not in (i, (i + 1) % 13) else "other" for k, w in enumerate(item)] for i in range(13)]
    docs = texts(spark, *map(" ".join, changed), " ".join([*item[:5], "other", "other", "other", *item[8:]]))
    found = find_contamination(docs, spark.createDataFrame([("q", " ".join(item))], "item_id string, text string"))
    assert [r.near_items for r in found.orderBy("doc_id").collect()] == [["q"]] * 13 + [[]]


def test_phrases_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("q", "same text here")], "item_id string, text string")
    assert find_contamination(odd_docs, items).where("size(items) = 1").count() == 3
    assert find_contamination(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert find_contamination(no_docs, items).count() == 0


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(5)
    docs, group = [], []
    for g in range(12):
        base = prose(rng, 300).split()
        for copy in range(rng.randint(1, 5)):
            own = list(base)
            if copy:
                own[rng.randrange(300)] = f"changed{copy}"
            docs.append(" ".join(own))
            group.append(g)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(texts(spark, *docs)).collect()}
    assert [found[i] for i in range(len(docs))] == [group.index(g) for g in group]


def test_texts_just_similar_enough_are_found(spark):
    """Pairs of texts that share 81 to 91 of 100 shingles, against all pairs."""
    rng = random.Random(23)
    docs = []
    for _ in range(150):
        base = prose(rng, 120).split()
        at = rng.randrange(10, 50), rng.randrange(60, 110)
        docs += [" ".join(base), " ".join("changed" if i in at else w for i, w in enumerate(base))]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    assert all(len(a & b) >= 0.81 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(texts(spark, *docs)).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, len(docs), 2)) >= 0.95 * 150
    assert all(c // 2 == i // 2 for i, c in found.items())


def test_large_bands_lose_no_link(spark, monkeypatch):
    """Every pair shares its bands, and blocks hold few texts: classes still equal those of all pairs."""
    monkeypatch.setattr(near_dedup, "CELL", 3)
    monkeypatch.setattr(near_dedup, "_bands", lambda first, *_: np.tile(np.arange(near_dedup.BANDS, dtype=np.uint64), (len(first), 1)))
    rng = random.Random(15)
    docs = []
    for size in (50, 60, 60, 90, 200, 200, 210, 400):
        base = prose(rng, size).split()
        docs += [" ".join([*base[:at], "changed", *base[at + 1 :]]) for at in (1, size // 2, size - 2)]
    rng.shuffle(docs)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert len(set(root)) < len(docs)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(texts(spark, *docs)).collect()}
    assert [found[i] for i in range(len(docs))] == root


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicate_classes(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.class_size for r in found.where("doc_id in (5, 6)").collect()} == {3}
    assert {r.class_size for r in found.where("doc_id < 3").collect()} == {1}
    assert near_duplicate_classes(no_docs).count() == 0


def test_groups_hold_every_link():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 32, 400, dtype=np.uint64).astype(np.uint32)
    # Neighbours overlap enough to link, ends do not: only a chain of links joins them.
    sets = [np.sort(base[i * 15 : i * 15 + 200]) for i in range(10)] + [np.sort(rng.integers(0, 1 << 32, 200, dtype=np.uint64).astype(np.uint32))]
    assert similar_groups(sets, np.ones(1 << 20, np.float32)).tolist() == [0] * 10 + [10]


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(1, 20)] + [(30, 40), (40, 31), (50, 50)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(1, 21)}, 30: 30, 31: 30, 40: 30}


def brute_top(vectors, k):
    ids, v = np.array([i for i, _ in vectors]), np.floor(256 * np.array([x for _, x in vectors]))
    out = set()
    for i in np.flatnonzero(ids % 50 == 0):
        score = v @ v[i]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out |= {(int(ids[i]), rank + 1, int(ids[j]), int(score[j])) for rank, j in enumerate(best)}
    return out


def test_products_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((400, 8)) * rng.lognormal(0, 1, (400, 1))
    x[10:20] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [float("nan")] * 8), (1100, [None] * 8), (None, [1.0] * 8)]
    vectors = integer_vectors(spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>"))
    found = {tuple(r) for r in top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0)).collect()}
    assert found == brute_top(rows, 5)


def test_pruning_keeps_every_match():
    import pyarrow as pa

    rng = np.random.default_rng(8)
    v = np.floor(rng.standard_normal((500, 6)) * 100)
    q = np.floor(v[:50] * 1.1)
    best = np.sort(q @ v.T, axis=1)[:, -3]
    block = pa.table({"vec_id": np.arange(500), "v": v.tolist()})
    asked = pa.table({"query_id": np.arange(1000, 1050), "q": q.tolist(), "beat": best.astype(float)})
    found = _search_block(asked, block, 5)
    assert np.bincount(found["query_id"].to_numpy() - 1000, minlength=50).min() >= 3


def test_products_of_few_rows(spark):
    one = integer_vectors(spark.createDataFrame([(50, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    assert top_products(one, one).count() == 0
    assert top_products(one.limit(0), one.limit(0)).count() == 0


def test_frequent_and_rare_lines_are_treated_alike(spark, monkeypatch):
    # Made-up documents: one line in all of them, one in two of them, and lines of their own.
    shared, rare = "this line stands in every single document of all", "only two of the documents hold this very line"
    texts = [f"{shared}\n" + (rare if i in (3, 7) else f"own words {chr(97 + i) * 4} that nobody else has written down") for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results = []
    for frequent in (1, 5, 10_000):  # no template, one template, all templates are frequent
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        results.append({r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()})
    expected = {i: text if i == 0 else "" if i == 7 else text.split("\n")[1] for i, text in enumerate(texts)}
    assert results == [expected] * 3
