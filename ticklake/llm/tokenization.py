"""BPE encoding and decoding of whole texts by forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged across.  Where such a pair also lies between two pre-tokens (white
space, or ASCII characters of different kinds), the text is cut.  The
fragments between cuts are encoded on their own, each distinct one once, and
the results are put back together in order; they equal those of encoding the
whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.samples import ragged
from ticklake.llm.words import Slice, text_slices
from ticklake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_FRAGMENTS = 800_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Fragments are told apart by their exact bytes; 255 occurs in no text and stands for 0.
_EXACT = np.arange(256, dtype=np.uint8)
_EXACT[0] = 255
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Kinds of ASCII characters; digits are pre-tokens of their own.
_KIND = np.full(256, 1, np.uint8)
_KIND[97:123] = 2
_KIND[65:91] = 2
_KIND[48:58] = 3


def _byte_letters() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def forced_cuts(spec: dict) -> np.ndarray:
    """``[a, b]`` is true if text may always be cut between bytes a and b (A-Z as a-z)."""
    letters, suffix = _byte_letters(), spec["model"].get("end_of_word_suffix") or ""
    inside = np.zeros((256, 256), bool)
    tokens = [[letters[c] for c in t.removesuffix(suffix)] for t in spec["model"]["vocab"] if all(c in letters for c in t)]
    tokens += [list(t["content"].encode()) for t in spec["added_tokens"]]
    for token in tokens:
        inside[_LOWER[token[:-1]], _LOWER[token[1:]]] = True
    ascii_pair = np.zeros((256, 256), bool)
    ascii_pair[:128, :128] = True
    apart = ascii_pair & (_KIND[:, None] != _KIND[None, :])
    apart |= _SPACE[:, None] | _SPACE[None, :]
    return apart & ~inside


class FragmentCoder:
    """Encodes texts with a tokenizer definition, remembering the ids of distinct fragments, and decodes ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.rules = self.tokenizer.model
        self.cuts = forced_cuts(json.loads(definition)).ravel()
        self.letters = {byte: letter for letter, byte in _byte_letters().items()}
        token = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.tokens = pa.array([token.get(i) for i in range(max(token, default=-1) + 1)], pa.string())
        self._forget()

    def _forget(self) -> None:
        """Remember no fragment but an empty one, whose hash is above all others.

        ``hashes`` are in order.  The fragment of ``hashes[i]`` has the number
        ``numbers[i]``, and fragment ``n`` the ids ``ends[n]`` to ``ends[n + 1]``.
        Arrays take a tenth of the memory of objects for each fragment.
        """
        self.hashes = np.full(1, np.iinfo(np.uint64).max, np.uint64)
        self.numbers = np.zeros(1, np.int32)
        self.ids, self.ends = array("I"), array("q", [0, 0])

    def _fragment_ids(self, text: str) -> list[int]:
        """Ids of one fragment; a plain Latin word goes straight to the merge rules."""
        if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
            word = unicodedata.normalize("NFC", text).lower()
            return [token.id for token in self.rules.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _fragments(self, part: Slice, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Numbers of the fragments of a slice, those not met before encoded first."""
        distinct, at, back = np.unique(part.span_hash(start, end), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > CACHED_FRAGMENTS:
            self._forget()
        place = np.searchsorted(self.hashes, distinct)
        numbers = self.numbers[place]
        fresh = np.flatnonzero(self.hashes[place] != distinct)
        if len(fresh):
            numbers[fresh] = np.arange(len(fresh)) + len(self.ends) - 1
            for i in at[fresh]:
                self.ids.extend(self._fragment_ids(part.raw[start[i] : end[i]].tobytes().decode()))
                self.ends.append(len(self.ids))
            self.hashes = np.insert(self.hashes, place[fresh], distinct[fresh])
            self.numbers = np.insert(self.numbers, place[fresh], numbers[fresh])
        return numbers[back]

    def _joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some fragments, one after another, and where each one's begin."""
        if not len(self.ids):
            return np.empty(0, np.uint32), np.zeros(len(numbers) + 1, np.int64)
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        first = ends[numbers]
        count = ends[numbers + 1] - first
        return ids[ragged(first, count)], np.append(0, np.cumsum(count))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of some texts at a time; text ``i`` of them has the ids ``edges[i]`` to ``edges[i + 1]``."""
        for part in text_slices(texts, _EXACT):
            raw = _LOWER[part.raw].astype(np.int64)
            edge = np.flatnonzero(self.cuts[raw[:-1] * 256 + raw[1:]]) + 1
            start, end = edge[:-1], edge[1:]
            filled = ~_SPACE[part.raw[start]]
            start, end = start[filled], end[filled]
            ids, begin = self._joined(self._fragments(part, start, end))
            yield ids, begin[np.searchsorted(start, part.text_at)]

    def encode_ids(self, texts: pa.Array) -> Iterator[bytes]:
        """Token ids (little-endian unsigned 32-bit) of every text."""
        for ids, edges in self.encode(texts):
            raw, at = ids.tobytes(), (4 * edges).tolist()
            yield from (raw[a:b] for a, b in zip(at, at[1:]))

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """What the ids of every text decode to, special tokens included."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), self.tokens.take(pa.array(ids))), " ")


def share_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer definition for all tasks, read once where the job is started."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def shared_coder(shared: Broadcast) -> FragmentCoder:
    """The coder of a Python process, kept beside the definition: later tasks find the fragments of earlier ones."""
    kept = shared.value
    if "coder" not in kept:
        kept["coder"] = FragmentCoder(kept["definition"])
    return kept["coder"]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and decoded text of every text; a null text is an empty one.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` what decoding them gives, special tokens included.  The
    definition file is read once, where the job is started.  One row per row
    of ``docs``; columns besides doc_id and text are not used.
    """
    shared = share_definition(docs.sparkSession, tokenizer_file)

    def encode(batches):
        coder = shared_coder(shared)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.slice(lo, 500)
                done = 0
                for ids, edges in coder.encode(some.column(1)):
                    n = len(edges) - 1
                    places = pa.py_buffer((4 * edges).astype(np.int32))
                    binary = pa.Array.from_buffers(pa.binary(), n, [None, places, pa.py_buffer(ids)])
                    columns = [some.column(0).slice(done, n), binary, coder.decode(ids, edges)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                    done += n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return token_digests(encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_path()))
