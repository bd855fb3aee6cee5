"""Token counts that follow edits without encoding a text anew.

Every document keeps a segment tree: its leaves are runs of whole pre-tokens,
its inner nodes the sums of characters and tokens below them.  An edit finds
its leaves by descending the character sums, encodes only those again (with
the neighbours whose pre-tokens it could change) and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 400
#: A single space between two other characters always begins a pre-token.
_CUT = re.compile(r"(?<=\S) (?=\S)")

Edit = tuple[int, int, str]


def _pieces(text: str) -> list[str]:
    """Runs of whole pre-tokens of about LEAF_CHARS characters, longer only where the text offers no safe cut."""
    cuts, at = [0], _CUT.search(text, LEAF_CHARS)
    while at:
        cuts.append(at.start())
        at = _CUT.search(text, at.start() + LEAF_CHARS)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """Token count of one text, kept up to date under edits.

    ``chars`` and ``tokens`` are binary heaps: node ``i`` sums ``2i`` and ``2i + 1``.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaves: tuple[list[int], list[int]] | None = None):
        self.text, self.count = text, count
        if leaves is None:
            pieces = _pieces(text)
            leaves = [len(p) for p in pieces], [count(p) for p in pieces]
        self.encoded = 0
        self._plant(*leaves)

    def _plant(self, *leaves: list[int]) -> None:
        self.size = 1 << max(0, len(leaves[0]) - 1).bit_length()
        self.chars, self.tokens = ([0] * self.size + list(own) + [0] * (self.size - len(own)) for own in leaves)
        for i in range(self.size - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def leaves(self) -> tuple[list[int], list[int]]:
        kept = [i for i in range(self.size, 2 * self.size) if self.chars[i]]
        return [self.chars[i] for i in kept], [self.tokens[i] for i in kept]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if at - begin >= self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return i, begin

    def edit(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``stop``.

        What is encoded again is cut into leaves as a new text is, so a later
        edit inside a long insertion encodes one of its leaves only.
        """
        # A leaf's edge depends on the two characters after it and the one before.
        first, begin = self._leaf(max(0, start - 2))
        last, end = self._leaf(min(max(stop + 1, start), max(0, len(self.text) - 1)))
        end += self.chars[last]
        region = self.text[begin:start] + new + self.text[stop:end]
        self.text = self.text[:begin] + region + self.text[end:]
        self.encoded += len(region)
        pieces = _pieces(region)
        chars, tokens = [len(p) for p in pieces], [self.count(p) for p in pieces]
        spare = last + 1 - first - len(pieces)
        if spare < 0:
            # More leaves than there were: the tree is laid out anew from its sums.
            grown = [own[self.size : first] + new + own[last + 1 :] for own, new in ((self.chars, chars), (self.tokens, tokens))]
            kept = [i for i, n in enumerate(grown[0]) if n]
            self._plant(*([own[i] for i in kept] for own in grown))
            return
        self.chars[first : last + 1], self.tokens[first : last + 1] = chars + [0] * spare, tokens + [0] * spare
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._sum(i)
            low, high = low // 2, high // 2


def _counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    import tiktoken

    coder = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(coder.encode_ordinary(text))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


TREE = "doc_id long, text string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"


def build_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Segment tree and token count of every text.  A null text counts as an empty one; repeated rows stay."""
    return _with_trees(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), ranks, None, TREE)


def edit_trees(trees: DataFrame, ranks: dict[bytes, int], edits_of: Callable[[str], list[Edit]]) -> DataFrame:
    """Trees after edits: ``edits_of`` gives a text's edits (start, stop, new text), in order and apart.

    Adds ``n_edits``, the former count ``n_before`` and ``n_encoded``, the
    characters that had to be encoded again.
    """
    return _with_trees(trees, ranks, edits_of, f"{TREE}, n_edits int, n_before long, n_encoded long")


def _with_trees(rows: DataFrame, ranks: dict[bytes, int], edits_of, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def build(batches):
        count = _counter(shared.value)
        for whole in batches:
            for lo in range(0, len(whole), 500):
                batch = whole.slice(lo, 500)
                out = []
                for row in batch.to_pylist():
                    text = row["text"]
                    if edits_of is None:
                        tree = TokenTree(text, count)
                        out.append((text, tree.tokens[1], *tree.leaves))
                        continue
                    edits = edits_of(text)
                    if edits:
                        tree = TokenTree(text, count, (row["leaf_chars"], row["leaf_tokens"]))
                        for start, stop, new in reversed(edits):
                            tree.edit(start, stop, new)
                        out.append((tree.text, tree.tokens[1], *tree.leaves, len(edits), row["n_tokens"], tree.encoded))
                    else:
                        out.append((text, row["n_tokens"], row["leaf_chars"], row["leaf_tokens"], 0, row["n_tokens"], 0))
                types = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.int64()]
                names = ["text", "n_tokens", "leaf_chars", "leaf_tokens", "n_edits", "n_before", "n_encoded"]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names[: len(columns)]])

    return rows.mapInArrow(build, schema)


_CONTACT = re.compile(r"(?P<mail>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<phone>\+?\d[\d ()-]{7,16}\d)")


def mask_contacts(text: str) -> list[Edit]:
    """Edits that put placeholders for e-mail addresses and telephone numbers."""
    if "@" not in text and not any(map(str.isdigit, text)):
        return []
    return [(m.start(), m.end(), "[mail]" if m["mail"] else "[phone]") for m in _CONTACT.finditer(text)]


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document before and after contact details are masked."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    trees = build_trees(read_table(spark, sf_dir, "documents"), ranks)
    counted = edit_trees(trees, ranks, mask_contacts)
    return counted.select("doc_id", "n_before", "n_edits", "n_encoded", "n_tokens", F.size("leaf_tokens").alias("n_leaves"))
