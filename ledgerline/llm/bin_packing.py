"""Bin packing on counts of lengths.

How pieces pack depends only on how many there are of each length, so the
instance never has more entries than a sequence has tokens, however large the
corpus.  Bins that are filled alike are planned once, with a count.

:func:`fix_dominating` is Martello and Toth's reduction: a set of items that is
at least as good as every other set with the same item can be fixed as a bin
for good.  :func:`best_fit` then places the rest, longest first, each where the
least room is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple


class Bins(NamedTuple):
    """``count`` bins, each holding ``n`` items of each length in ``items``."""

    count: int
    items: tuple[tuple[int, int], ...]


class _Instance:
    """Numbers of items by length, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            del self.lengths[bisect_left(self.lengths, length)]

    def largest(self, room: int, without: list[int]) -> int:
        """Longest item of at most ``room`` beyond those in ``without``; 0 if none."""
        at = bisect_left(self.lengths, room + 1) - 1
        while at >= 0 and self.counts[self.lengths[at]] <= without.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def smallest(self, n: int, without: int) -> list[int]:
        """The ``n`` shortest items besides one of length ``without``."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n, self.counts[length] - (length == without))
            if len(found) >= n:
                break
        return found[:n]


def _dominating(rest: _Instance, item: int, capacity: int) -> list[int] | None:
    """What joins ``item`` in a bin that no other bin with it beats, if known."""
    room = capacity - item
    best = rest.largest(room, [item])
    if not best:
        return []
    low = rest.smallest(3, item)
    # An exact fit; or nothing else fits beside any second item.
    if best == room or len(low) < 2 or low[0] + low[1] > room:
        return [best]
    if len(low) == 3 and sum(low) <= room:
        return None
    # At most two items can join.  In any such pair the longer is at most
    # `best`, so the pair is beaten if its shorter one is at most `second`.
    second = rest.largest(room - best, [item, best])
    shorter = room // 2
    while shorter := rest.largest(shorter, [item]):
        if rest.largest(room - shorter, [item, shorter]) >= shorter:
            break
        shorter -= 1
    return [best, second] if second and second >= shorter else None


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list[Bins], dict[int, int]]:
    """Bins that belong to some best packing, and the items that remain.

    Each removal can make other sets dominating, so passes over all lengths
    repeat until one fixes nothing.
    """
    rest, fixed = _Instance(counts), []
    changed = True
    while changed:
        changed = False
        for item in sorted(rest.counts, reverse=True):
            while item in rest.counts and (joined := _dominating(rest, item, capacity)) is not None:
                held = defaultdict(int)
                for length in (item, *joined):
                    held[length] += 1
                # It stays dominating until one of its lengths runs out.
                n = min(rest.counts[length] // k for length, k in held.items())
                for length, k in held.items():
                    rest.take(length, n * k)
                fixed.append(Bins(n, tuple(held.items())))
                changed = True
    return fixed, rest.counts


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Pack the items longest first, each into the fullest bin that takes it."""
    open_bins: dict[int, list[Bins]] = defaultdict(list)
    rooms: list[int] = []

    def add(room: int, bins: Bins) -> None:
        if not open_bins[room]:
            insort(rooms, room)
        open_bins[room].append(bins)

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                bins = open_bins[room].pop()
                if not open_bins[room]:
                    del rooms[at]
            else:
                room, bins = capacity, Bins(n // min(capacity // length, n), ())
            # A bin that took an item is now the fullest, so it takes the next.
            each = min(room // length, n)
            filled = min(bins.count, n // each)
            add(room - each * length, Bins(filled, (*bins.items, (length, each))))
            if bins.count > filled:
                add(room, Bins(bins.count - filled, bins.items))
            n -= filled * each
    return [bins for group in open_bins.values() for bins in group]
