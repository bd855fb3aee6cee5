import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm.packing import document_placement, pack_pieces, sequences, token_pieces
from ticklake.llm.packing_plan import fewest_sequences, locate, plan_packing
from ticklake.llm.tokenization import VOCABULARY


def placed(lengths, capacity):
    """Sorted (sequence, offset, length) of every piece under the plan."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    order = np.sort(lengths)
    rank = np.arange(len(order)) - np.searchsorted(order, order)
    plan = plan_packing(counts, capacity)
    sequence, offset = locate(plan.arrays(), order, rank)
    return plan, sorted(zip(sequence.tolist(), offset.tolist(), order.tolist()))


def assert_gapless(rows, capacity):
    at = Counter()
    for sequence, offset, length in rows:
        assert offset == at[sequence]
        at[sequence] += length
    assert max(at.values()) <= capacity


@pytest.mark.parametrize("kind", ["short", "long", "mixed", "equal", "full"])
@pytest.mark.parametrize("n", [1, 7, 300, 20_000])
def test_plan_fills_sequences_without_gaps(kind, n):
    rng = np.random.default_rng(n)
    lengths = {
        "short": rng.integers(1, 60, n),
        "long": rng.integers(300, 900, n),
        "mixed": np.minimum(rng.exponential(300, n).astype(int) + 1, 1000),
        "equal": np.full(n, 400),
        "full": np.full(n, 1000),
    }[kind]
    plan, rows = placed(lengths, 1000)
    assert_gapless(rows, 1000)
    assert plan.sequences == len({s for s, _, _ in rows})
    if kind in ("short", "mixed") and n > 7:
        assert plan.sequences <= 1 + 1.005 * -(-lengths.sum() // 1000)
    if kind == "equal":
        assert plan.sequences == -(-n // 2)


def test_few_sizes_are_packed_as_well_as_possible():
    # 6 = 3 + 3 and 7 = 4 + 3 leave room in sequences of 10; 4 + 3 + 3 does not.
    mixes, amount = fewest_sequences(np.array([4, 3]), np.array([100.0, 200.0]), 10)
    assert amount.sum() == pytest.approx(100)
    assert (mixes[amount > 0] @ [4, 3] <= 10).all()


def test_pieces_hold_the_tokenizers_ids(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for row in token_pieces(odd_docs, path, capacity=50).collect():
        assert row.start == 50 * row.piece and row.length == len(row.ids) // 4 <= 50
        found.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, np.uint32).tolist()))
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted(found[row.doc_id])
        if row.doc_id == 5:  # given twice
            own = own[::2]
        wanted = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert [i for _, ids in own for i in ids] == wanted


def test_packed_sequences_hold_every_piece(spark, odd_docs, tokenizers, tmp_path):
    pieces = token_pieces(odd_docs, os.path.join(tokenizers, VOCABULARY), capacity=64)
    pieces.write.parquet(str(tmp_path / "pieces"))
    stored = spark.read.parquet(str(tmp_path / "pieces"))
    packed = pack_pieces(stored, capacity=64)
    rows = packed.collect()
    assert len(rows) == stored.count()
    assert_gapless(sorted((r.sequence_id, r.offset, r.length) for r in rows), 64)
    by_place = {(r.sequence_id, r.offset): r for r in rows}
    for row in sequences(packed).collect():
        for part in row.pieces:
            own = by_place[row.sequence_id, part.offset]
            assert row.ids[4 * part.offset : 4 * (part.offset + part.length)] == own.ids


def test_no_documents(spark, no_docs, tokenizers):
    assert pack_pieces(token_pieces(no_docs, os.path.join(tokenizers, VOCABULARY))).count() == 0


def test_documents_are_packed_tightly(spark, sf001):
    rows = document_placement(spark, sf001).select("sequence_id", "offset", "length").collect()
    assert_gapless(sorted(map(tuple, rows)), 4096)
    assert len({r.sequence_id for r in rows}) <= 1 + 1.01 * sum(r.length for r in rows) / 4096
