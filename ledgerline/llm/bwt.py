"""Burrows-Wheeler transforms of text shards, and their merge.

The transform of a shard lists, in the order of its sorted rotations, the
symbol before each.  Shards are merged without sorting their suffixes again:
an interleave that is right for the first ``k`` symbols becomes right for
``k + 1`` when its entries are dealt out, in order, by their preceding symbols.
Where two neighbours part in pass ``k``, they share ``k - 1`` symbols, so the
passes also yield the common prefixes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Shard(NamedTuple):
    """Start of each sorted rotation, the symbol before it, and that rotation's rank."""

    order: np.ndarray
    before: np.ndarray
    step: np.ndarray


def transform(codes: np.ndarray) -> Shard:
    """Sort the rotations of one shard, doubling the compared length each time."""
    n = len(codes)
    rank = codes.astype(np.int64)
    length = 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -length) if length > 1 else rank * 512 + np.roll(rank, -1)
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        length *= 2
        if new[-1] == n - 1 or length >= n:
            break
    rank[order] = np.arange(n)
    return Shard(order, codes[order - 1], rank[order - 1])


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All rotations in the order of their first ``depth`` symbols.

    Returns the entries (numbered through all shards) and for each the number
    of its interval, within which all entries share these symbols.
    """
    offsets = np.cumsum([0, *(len(s.order) for s in shards)])
    before = np.concatenate([s.before for s in shards]).astype(np.uint16)
    step = np.concatenate([s.step + at for s, at in zip(shards, offsets)]).astype(np.int32)
    # Two symbols are dealt at once where a pair fits in 16 bits, as with UTF-8.
    base = int(before.max()) + 1
    passes = [(before, step)] * depth
    if base * base <= 1 << 16:
        pair = before[step] * np.uint16(base) + before
        passes = [(pair, step[step])] * (depth // 2) + passes[:depth % 2]
    entries = np.arange(len(before), dtype=np.int32)
    parted = np.zeros(len(before), bool)
    for before, step in passes:
        interval = np.cumsum(parted, dtype=np.int32)
        symbols = before[entries]
        dealt = np.argsort(symbols, kind="stable")
        entries, symbols, interval = step[entries[dealt]], symbols[dealt], interval[dealt]
        parted[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
    return entries, np.cumsum(parted, dtype=np.int32)
