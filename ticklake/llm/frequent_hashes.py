"""Finding what occurs often among very many hashes, with mergeable Misra-Gries summaries.

Hashes are divided into parts by their leading bits.  Tasks count the hashes
they see, and one task per part adds these counts up, keeping a bounded number
of counters: when there are too many, all are lowered by the same amount.  No
count is lowered by the threshold or more in total, so every frequent hash
survives.  Survivors are returned as a bitmap, which may also let a few others
pass (at most about one in seven, and far fewer while most counters end below
the threshold); whoever uses it counts again exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters that one part may hold: 12 bytes each.
COUNTERS = 4_000_000
GREATEST_BITMAP = 1 << 28
_FLUSH = 1 << 21


class HashFilter:
    """Which hashes may be frequent: two bits each in the stretch of a bitmap that their part owns."""

    def __init__(self, parts: int, part_bits: int, bitmap: np.ndarray | None = None):
        self.parts = parts
        self.shift = np.uint64(32 - (part_bits.bit_length() - 1))
        self.part_bits = part_bits
        self.bitmap = np.zeros(parts * part_bits // 8, np.uint8) if bitmap is None else bitmap

    def state(self) -> tuple[int, int, np.ndarray]:
        """Plain values that make the same filter elsewhere."""
        return self.parts, self.part_bits, self.bitmap

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(44)) * np.uint64(self.parts)) >> np.uint64(20)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two bits within a part for the last 32 bits of a hash."""
        keys = keys.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        other = (keys * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        return keys >> self.shift, other >> self.shift

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        base = self.part(hashes) * np.uint64(self.part_bits)
        found = np.ones(len(hashes), bool)
        for place in self.places(hashes):
            bit = base + place
            found &= (self.bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


class Summary:
    """Misra-Gries counters of one part."""

    def __init__(self, threshold: int, capacity: int = COUNTERS):
        self.threshold, self.capacity = threshold, capacity
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.lowered = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(len(self.keys), _FLUSH // 2):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first)
        if len(self.keys) > self.capacity:
            excess = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            # Never lower by the threshold in total: rather hold more counters than lose a frequent hash.
            excess = min(excess, self.threshold - 1 - self.lowered)
            self.lowered += excess
            self.counts -= excess
            kept = self.counts > 0
            self.keys, self.counts = self.keys[kept], self.counts[kept]

    def frequent(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.lowered >= self.threshold]


def frequent_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], threshold: int, mass: int) -> tuple[HashFilter, int]:
    """A filter that passes every hash occurring ``threshold`` times or more, and the number of all hashes.

    ``hashes`` gives the hashes (unsigned 64-bit) of a batch of ``rows``;
    ``mass`` is at least their number.  There are enough parts for the counters
    of each to exceed its mass divided by the threshold four times.
    """
    parts = max(64, 4 * mass // (threshold * COUNTERS) + 1)
    wanted = min(GREATEST_BITMAP, 4 * mass // threshold)
    part_bits = 1 << max(10, (wanted // parts).bit_length())
    empty = HashFilter(parts, part_bits, np.empty(0, np.uint8))

    def count(batches) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            part = empty.part(found)
            own, first = np.unique(part, return_index=True)
            edges = [*first.tolist(), len(found)]
            keys, n = found.astype(np.uint32), n.astype(np.uint32)
            blobs = [[x[lo:hi].tobytes() for lo, hi in zip(edges, edges[1:])] for x in (keys, n)]
            return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64)), *map(pa.array, blobs)], ["part", "keys", "counts"])

        for batch in batches:
            for some in hashes(batch):
                held.append(some)
                n_held += len(some)
                if n_held >= _FLUSH:
                    yield flush()
                    held, n_held = [], 0
        if n_held:
            yield flush()

    def survivors(batches) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            bits = np.zeros(part_bits, bool)
            for place in empty.places(summary.frequent()):
                bits[place] = True
            blob = np.packbits(bits, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([blob]), pa.array([mass])], ["part", "bits", "mass"])

        part, summary, mass = None, None, 0
        for batch in batches:
            for own, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if own != part:
                    if part is not None:
                        yield finish()
                    part, summary, mass = own, Summary(threshold), 0
                n = np.frombuffer(counts, np.uint32).astype(np.int64)
                summary.add(np.frombuffer(keys, np.uint32), n)
                mass += int(n.sum())
        if part is not None:
            yield finish()

    counted = rows.mapInArrow(count, "part long, keys binary, counts binary")
    found = counted.repartition("part").sortWithinPartitions("part").mapInArrow(survivors, "part long, bits binary, mass long")
    result = HashFilter(parts, part_bits)
    size, total = part_bits // 8, 0
    for row in found.toLocalIterator():
        result.bitmap[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
        total += row.mass
    return result, total
