import hashlib
import random
from collections import defaultdict

import pytest

from ticklake.llm import prefix_trie as T

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(paths):
    """The same figures from a plain dictionary of prefixes; ``paths`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves = saved = 0
        for child in children[node]:
            a, b = below(child)
            leaves, saved = leaves + a, saved + b
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return max(leaves, 1), saved + own

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(paths[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(frame):
    return sorted((tuple(r) for r in frame.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("broadcast_nodes", [T.BROADCAST_NODES, 1])
@pytest.mark.parametrize("ids_together", [T.IDS_TOGETHER, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, broadcast_nodes, ids_together):
    # The turns are made up for the test: few distinct ones, so that conversations share beginnings, repeats and ends.
    monkeypatch.setattr(T, "BROADCAST_NODES", broadcast_nodes)
    monkeypatch.setattr(T, "IDS_TOGETHER", ids_together)
    rng = random.Random(3)
    texts = ["yes", "no", "", "größer", "a longer answer"]
    paths = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(7))] for c in range(-5, 90)}
    paths |= {c: [("user", f"only {c}"), ("assistant", "yes"), ("user", "no")] for c in range(100, 120)}
    paths |= {c: [("user", "hello")] * 3 for c in range(200, 300)}
    rows = [(c, t, role, text or None, "x") for c, path in paths.items() for t, (role, text) in enumerate(path)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    assert found(T.prefix_trie(turns, everyone)) == plain_trie(paths)


def test_odd_turns(spark):
    rows = [(None, 1, "user", "a"), (7, None, None, None), (7, 2, "user", "b"), (7, 2, "user", "b"), (8, 1, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found(T.prefix_trie(turns)) == plain_trie({7: [("", ""), ("user", "b"), ("user", "b")], 8: [("", "")]})
    assert T.prefix_trie(turns.limit(0)).count() == 0


def test_a_narrow_sketch_changes_nothing(spark, monkeypatch):
    paths = {c: [("user", str(c % 50)), ("assistant", str(c))] for c in range(3000)}
    turns = spark.createDataFrame([(c, t, *x) for c, p in paths.items() for t, x in enumerate(p)], "conv_id long, turn int, role string, text string")
    monkeypatch.setattr(T, "GREATEST_WIDTH", T.LEAST_WIDTH)
    assert found(T.prefix_trie(turns)) == plain_trie(paths)
