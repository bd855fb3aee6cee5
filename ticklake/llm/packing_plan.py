"""Planning how pieces of known lengths share sequences of a fixed capacity.

The plan is made from the number of pieces of each length alone, so its size
depends on the capacity and not on the corpus.  Long pieces follow the linear
grouping scheme: sorted by length they are cut into groups of equal
cardinality, every length counts as the greatest of its group, and a linear
program over the few sizes left says how many sequences hold which mix of
groups.  Real pieces then take the places of the rounded ones, but for the
shortest place of each mix.  What is left goes, longest first, where it fits
best, and so makes use of the room that rounding left.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Pieces longer than this share of a sequence are grouped; shorter ones fill gaps.
LONG_SHARE = 1 / 4
GROUPS = 96
_MAX_PIVOTS = 4000


@dataclass
class Plan:
    """Runs of equally long pieces, numbered by length, and where they go.

    Piece ``start[i] + j`` goes to sequence ``sequence[i] + j // per[i]``, at
    ``offset[i] + j % per[i] * length``.
    """

    first: np.ndarray
    sequences: int = 0
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)

    def arrays(self) -> dict[str, np.ndarray]:
        table = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        return {"first": self.first, **dict(zip(("start", "sequence", "per", "offset"), table.T.copy()))}


def locate(plan: dict[str, np.ndarray], length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks among all of their length."""
    number = plan["first"][length] + rank
    run = np.searchsorted(plan["start"], number, "right") - 1
    turn, place = np.divmod(number - plan["start"][run], plan["per"][run])
    return plan["sequence"][run] + turn, plan["offset"][run] + place * length


def best_mix(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within the capacity whose values add up to the most."""
    best = np.zeros(capacity + 1)
    picks = []
    for _ in range(capacity // int(sizes.min())):
        better, pick = best.copy(), np.full(capacity + 1, -1)
        for i in np.flatnonzero(values > 0):
            with_it = best[: capacity + 1 - sizes[i]] + values[i]
            part = better[sizes[i] :]
            wins = with_it > part + 1e-12
            part[wins] = with_it[wins]
            pick[sizes[i] :][wins] = i
        if (pick < 0).all():
            break
        best = better
        picks.append(pick)
    mix, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            mix[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(best[capacity]), mix


def fewest_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixes of sizes (rows) and how often to use each, as a fraction, so that all demand is met.

    Column generation: the simplex method keeps one mix per size, and the
    prices it finds say which further mix would save sequences.
    """
    mixes = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(mixes))
    amount = inverse @ demand
    for _ in range(_MAX_PIVOTS):
        price = inverse.sum(axis=0)
        value, mix = best_mix(price, sizes, capacity)
        if value <= 1 + 1e-5:
            break
        change = inverse @ mix
        rising = change > 1e-9
        ratio = np.where(rising, amount / np.where(rising, change, 1), np.inf)
        out = int(ratio.argmin())
        step = max(ratio[out], 0.0)
        amount = amount - step * change
        amount[out] = step
        mixes[:, out] = mix
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    return mixes.T.round().astype(np.int64), np.maximum(amount, 0)


class _Group:
    """Pieces of neighbouring lengths, longest first, handed out in order."""

    def __init__(self, lengths: list[int], counts: list[int]):
        self.left = list(zip(lengths, counts))[::-1]

    def take(self, n: int) -> list[tuple[int, int]]:
        """(length, count) of the next ``n`` pieces."""
        taken = []
        while n:
            length, count = self.left.pop()
            some = min(n, count)
            taken.append((length, some))
            if count > some:
                self.left.append((length, count - some))
            n -= some
        return taken


def _groups(counts: np.ndarray, shortest: int, n_groups: int) -> list[_Group]:
    lengths = [int(x) for x in np.flatnonzero(counts)[::-1] if x >= shortest]
    share = max(1, -(-sum(int(counts[x]) for x in lengths) // n_groups))
    groups, own, room = [], ([], []), share
    for length in lengths:
        left = int(counts[length])
        while left:
            some = min(left, room)
            own[0].append(length)
            own[1].append(some)
            left, room = left - some, room - some
            if not room:
                groups.append(_Group(*own))
                own, room = ([], []), share
    return groups + ([_Group(*own)] if own[0] else [])


def plan_packing(counts: np.ndarray, capacity: int, n_groups: int = GROUPS) -> Plan:
    """A plan for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    counts = np.asarray(counts, np.int64).copy()
    plan = Plan(np.concatenate(([0], np.cumsum(counts)[:-1])))
    used = plan.first.copy()
    room: dict[int, list[tuple[int, int]]] = {}

    def put(length: int, n: int, sequence: int, per: int, offset: int) -> None:
        plan.runs.append((int(used[length]), sequence, per, offset))
        used[length] += n
        counts[length] -= n

    if counts[capacity]:
        n = int(counts[capacity])
        put(capacity, n, 0, 1, 0)
        plan.sequences = n

    groups = _groups(counts, int(capacity * LONG_SHARE) + 1, n_groups)
    if groups:
        sizes = np.array([g.left[-1][0] for g in groups])
        demand = np.array([sum(n for _, n in g.left) for g in groups], float)
        for mix, amount in zip(*fewest_sequences(sizes, demand, capacity)):
            n = int(amount + 1e-6)
            short = [g for g, k in zip(groups, mix) if k and sum(c for _, c in g.left) < k * n]
            if not n or short:
                continue
            # The shortest place of a mix stays open, for whichever piece fits the real room best.
            held = [g for g in np.flatnonzero(mix) for _ in range(mix[g])]
            slots = [groups[g].take(n) for g in (held[:-1] or held)]
            edges = sorted({0, n}.union(*[np.cumsum([c for _, c in slot]).tolist() for slot in slots]))
            at = [0] * len(slots)
            for lo, hi in zip(edges, edges[1:]):
                filled = 0
                for s, slot in enumerate(slots):
                    length, left = slot[at[s]]
                    put(length, hi - lo, plan.sequences + lo, 1, filled)
                    filled += length
                    slot[at[s]] = (length, left - (hi - lo))
                    at[s] += left == hi - lo
                room.setdefault(capacity - filled, []).append((plan.sequences + lo, hi - lo))
            plan.sequences += n

    _best_fit(plan, counts, capacity, room, put)
    return plan


def _best_fit(plan: Plan, counts: np.ndarray, capacity: int, room: dict, put) -> None:
    """Put the remaining pieces, longest first, where they leave the least room."""
    open_rooms = sum(1 << r for r in room)
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length]:
            left = int(counts[length])
            fitting = open_rooms >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                sequence, n = room[space].pop()
                if not room[space]:
                    open_rooms ^= 1 << space
            else:
                space, sequence, n = capacity, plan.sequences, -(-left // (capacity // length))
                plan.sequences += n
            per = space // length
            full = min(n, left // per)
            rest = left - full * per if full < n else 0
            parts = [(sequence, full, per), (sequence + full, int(rest > 0), rest), (sequence + full + (rest > 0), n - full - (rest > 0), 0)]
            for first, some, each in parts:
                if some:
                    if each:
                        put(length, some * each, first, each, capacity - space)
                    still = space - each * length
                    open_rooms |= 1 << still
                    room.setdefault(still, []).append((first, some))
