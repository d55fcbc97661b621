"""Find passages in which a text says the same few words over and over.

A run is a stretch of words that repeats with some period and that no word
next to it continues.  Runs are found through internal pattern matching.  A
run of at least four periods holds a dyadic block (a power of two words,
beginning at a multiple of half its length) no shorter than the period, with
a further occurrence one period behind it.  Occurrences of a block in the
window of its own length behind it always form an arithmetic progression, so
its next occurrence alone gives the candidate period.  Blocks are ranges of a
suffix array, and a wavelet tree over the array answers which occurrence comes
next.  Each candidate is then extended to both sides as far as it holds.

Only suffixes whose first ``SHORTEST`` words recur in their text enter the
array, as no other can begin a block that matters.  That leaves little of
ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text

#: A run has at least this many words and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Words of the shortest blocks; they find all periods up to this length.
SHORTEST = 4


class WaveletTree:
    """The numbers below ``n`` in any order; answers which of a range comes next."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(int(len(values) - 1).bit_length(), 1) - 1, -1, -1)
        self.zeros = []  # per bit, from the highest: how many values before each place lack it
        for bit in self.bits:
            lacks = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(lacks)]))
            values = np.concatenate([values[lacks], values[~lacks]])

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The least value over ``above`` at the places ``[low, high)`` of each query, or -1."""
        bound = above + 1
        # Values below the bound split off where it has a bit that they lack.
        a, b, rank = low.copy(), high.copy(), np.zeros(len(low), np.int64)
        fits = bound < 1 << len(self.bits)
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = (bound >> bit) & 1 == 1
            rank += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = fits & (rank < high - low)
        # The value with that many smaller ones in the range.
        a, b, rank, value = low[found], high[found], rank[found], np.zeros(int(found.sum()), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank -= np.where(one, zb - za, 0)
            value |= np.where(one, 1 << bit, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(low), -1)
        out[found] = value
        return out


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """For each entry of sorted keys, where the entries that equal it begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _next_occurrences(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of dyadic blocks that recur within their own length, and how far behind."""
    none = np.empty(0, np.int64)
    starts = text.windows(at, SHORTEST)
    row = np.searchsorted(at, starts, side="right") - 1
    keys = text.mix(text.window_hash(codes, starts, SHORTEST) ^ text.mix(row.astype(np.uint64)))
    _, kind, count = np.unique(keys, return_inverse=True, return_counts=True)
    recurs = count[kind] > 1
    suffix, row, kind = starts[recurs], row[recurs], kind[recurs]
    if not len(suffix):
        return none, none
    slot = np.full(len(codes) + 1, -1)
    slot[suffix] = np.arange(len(suffix))

    # Sort the suffixes by ever longer prefixes.  Ranges of equal prefixes only
    # split up, so those of each length also hold in the final array.
    order = np.argsort(kind, kind="stable")
    group = _group_starts(kind[order])
    rank = np.empty(len(suffix), np.int64)
    queries, length = [], SHORTEST
    while True:
        rank[order] = group
        size = np.bincount(group, minlength=len(suffix))
        recurs = size[rank] > 1
        if not recurs.any():
            break
        ask = np.flatnonzero(recurs & ((suffix - at[row]) % (length // 2) == 0))
        queries.append((ask, rank[ask], rank[ask] + size[rank[ask]], np.full(len(ask), length)))
        behind = slot[np.minimum(suffix + length, len(codes))]
        # A prefix whose second half is alone in the text is alone too.
        second = np.where(behind >= 0, rank[behind], -1 - np.arange(len(suffix)))
        order = np.lexsort((second, rank))
        group = _group_starts(rank[order], second[order])
        length *= 2

    ask, low, high, length = (np.concatenate(x) for x in zip(*queries))
    after = WaveletTree(order).successor(low, high, ask)
    period = np.where(after >= 0, suffix[after] - suffix[ask], 0)
    # Shorter periods are found by shorter blocks.
    near = (period > np.where(length == SHORTEST, 0, length // 2)) & (period <= length)
    return suffix[ask[near]], period[near]


def _agreement(sums: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, going by ``step`` (1 or -1)."""
    known, size = np.zeros(len(a), np.int64), 1 << int(max(room.max(initial=0), 1)).bit_length()
    while size:
        longer = known + size
        fits = longer <= room
        x, y, n = a[fits], b[fits], longer[fits]
        if step < 0:
            x, y = x - n, y - n
        equal = text.span_hash(sums, x, x + n) == text.span_hash(sums, y, y + n)
        known[np.flatnonzero(fits)[equal]] += size
        size //= 2
    return known


def runs(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of each run, by start, then period.

    ``codes`` are the words of many texts; text ``i`` has those from ``at[i]`` to ``at[i + 1]``.
    """
    start, period = _next_occurrences(codes, at)
    row = np.searchsorted(at, start, side="right") - 1
    sums = text.running(codes)
    back = _agreement(sums, start, start + period, start - at[row], -1)
    ahead = _agreement(sums, start, start + period, at[row + 1] - start - period, 1)
    start, length = start - back, back + ahead + period
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    found = np.unique(np.stack([start[long], period[long], length[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _joined(t: text.Texts, w: text.Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    mark = np.zeros(len(t.data) + 1, np.int8)
    first = np.zeros(len(keep) + 1, bool)  # the first kept word of a text has no space in front
    kept = np.flatnonzero(keep)
    row = np.searchsorted(w.first, kept, side="right") - 1
    first[kept[np.concatenate([[True], row[1:] != row[:-1]])] if len(kept) else kept] = True
    mark[w.start[kept] - ~first[kept]] = 1
    mark[w.end[kept]] -= 1
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    data = np.where(text.PLAIN.in_word[t.data], t.data, np.uint8(32))[inside].tobytes()
    ends = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])[t.at]
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` (start, length, period) of its text, and the text ``collapsed``.

    Words lie between ASCII white space and count from 0.  A run has at least
    six words and four periods.  The collapsed text keeps the first period of
    each run, its other words joined by a space.  A null or empty text has no
    runs and collapses to an empty one.  Each row is judged by itself, so rows
    may repeat, and columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            t = text.texts(batch.column("text"))
            w = text.words(t, text.PLAIN)
            start, length, period = runs(text.word_hash(t, w, text.PLAIN), w.first)
            again = text.covered(len(w.start), start + period, length - period)
            at = np.searchsorted(start, w.first)
            start = start - w.first[np.searchsorted(w.first, start, side="right") - 1]
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)],
                                               names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), found),
                 pa.array(_joined(t, w, ~again), pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the least period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = find_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
