"""Words and character n-grams of many texts at once, as NumPy arrays.

Python tasks receive texts in Arrow batches.  ``text_slices`` cuts a batch
into slices of whole texts and finds every word of a slice with a few
vectorised passes over its bytes, so no Python object is made per word.  Each
word is known by a 64-bit hash of its bytes: prefix sums of ``byte * B**i``
(modulo 2**64) give the hash of any span from two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _table(is_word) -> np.ndarray:
    """Byte codes: 0 separates words; A-Z take the codes of a-z."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        if is_word(byte):
            table[byte] = byte + 32 if 65 <= byte <= 90 else byte
    if is_word(0):
        table[0] = 65  # free, as capitals have moved
    return table


#: Letters, digits and all non-ASCII characters form words.
ALNUM = _table(lambda b: b >= 128 or chr(b).isalnum())
#: Everything but ASCII white space forms words.
SPACED = _table(lambda b: b != 32 and not 9 <= b <= 13)
#: Words between blanks, line ends and punctuation; the last two also end a phrase.
PHRASE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
PHRASED = _table(lambda b: b not in b" \t" and not PHRASE_ENDS[b])


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + (1 << 17))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up[:n], cls.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash bits so that any of them can be used for buckets."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA24BAED4963EE407)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Slice:
    """Some consecutive texts of a batch and their words.

    ``codes`` holds one separator, then every text followed by a separator.
    Word ``i`` covers ``codes[start[i]:end[i]]`` and belongs to text
    ``doc[i]``; text ``j`` has the words ``first[j]:first[j + 1]``.
    """

    lo: int
    hi: int
    raw: np.ndarray
    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_at: np.ndarray
    _sums: np.ndarray | None = None

    @property
    def n_docs(self) -> int:
        return self.hi - self.lo

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.n_words)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        up, down = _Powers.get(len(self.codes))
        if self._sums is None:
            self._sums = np.cumsum(self.codes * up, dtype=np.uint64)
        return mix((self._sums[end - 1] - self._sums[start - 1]) * down[start])

    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` codes that begin at each place from 1 on; equal texts of other lengths differ."""
        up, down = _Powers.get(len(self.codes))
        if self._sums is None:
            self._sums = np.cumsum(self.codes * up, dtype=np.uint64)
        s = self._sums
        return mix((s[n:] - s[:-n]) * down[1 : len(s) - n + 1] + np.uint64(n))


def text_slices(texts: pa.Array, table: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of about ``limit`` bytes; a longer text gets a slice of its own.  Null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, space)
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    lo = 0
    while lo < len(joined):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        raw = np.empty(at[hi] - at[lo] + 1, np.uint8)
        raw[0] = 32
        raw[1:] = data[at[lo] : at[hi]]
        codes = table[raw]
        edge = np.flatnonzero((codes[1:] != 0) != (codes[:-1] != 0)) + 1
        start, end = edge[::2], edge[1::2]
        text_at = at[lo : hi + 1] - at[lo] + 1
        yield Slice(lo, hi, raw, codes, start, end, np.searchsorted(start, text_at), text_at)
        lo = hi
