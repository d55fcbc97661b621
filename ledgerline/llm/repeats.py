"""Windows of symbols (bytes or words) that occur more than once in a corpus.

Comparing all windows would shuffle a hash for every symbol.  Instead each
window is represented by its anchor, the short gram in it with the smallest
hash.  Neighbouring windows mostly share their anchor and form one segment, and
equal windows always have equal anchors at the same place.  So segments are
brought together by anchor, and three cases remain:

* an anchor that occurs once: none of its windows repeats;
* equal segments: all windows of every copy but the first repeat an earlier one;
* different segments with one anchor: only these need to be compared symbol by
  symbol, which the operators do by their own methods (``compare``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.sources.tables import materialize

#: About how many symbols are compared at once, few enough for a processor's cache.
COMPARED = 1 << 17

#: In the slice where a segment was read, it was alone, the first of equal ones, or a later one.
ALONE, FIRST, LATER = range(3)

#: From a batch of texts to one code per symbol, and where each text starts.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: From the symbols of many segments, the bounds of each, their ids and their
#: starts to a flag for each symbol: whether the window that begins there counts.
Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def segments(codes: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, windows, anchor hash and content hash of each segment."""
    starts = text.windows(first, window)
    if not len(starts):
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))
    sums = text.running(text.mix(codes.astype(np.uint64) + np.uint64(1)))
    at = np.arange(len(codes) - gram + 1)
    grams = text.span_hash(sums, at, at + gram)
    # The place in the lower bits makes the first of equal grams the lowest.
    low = np.uint64((1 << int(len(codes)).bit_length()) - 1)
    anchor = (_lowest((grams & ~low) | at.astype(np.uint64), window - gram + 1)[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    n = np.diff(np.append(new, len(starts)))
    start = starts[new]
    return start, n, grams[anchor[new]], text.span_hash(sums, start, start + n + window - 1)


def _map_segments(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """One row per segment, with what the slice it was read in says about copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            codes, first = symbols(batch.column("text"))
            start, n, anchor, segment = segments(codes, first, window, gram)
            row = np.searchsorted(first, start, side="right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[row].astype(np.int64)
            start = start - first[row]
            order = np.lexsort((start, ids, segment, anchor))
            equal = (np.diff(anchor[order]) == 0) & (np.diff(segment[order]) == 0)
            seen = np.full(len(start), ALONE, np.int32)
            seen[order[:-1][equal]] = FIRST
            seen[order[1:][equal]] = LATER
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor.view(np.int64), segment.view(np.int64), ids, start, n, seen)],
                names=["anchor", "segment", "doc_id", "start", "n", "seen"])

    return docs.mapInArrow(run, "anchor bigint, segment bigint, doc_id bigint, start bigint, n bigint, seen int")


def _judge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the segments of whole anchors, those that repeat or may do so.

    A ``copy`` equals an earlier segment, and one with ``copies`` a later one.
    A segment is ``open`` if others of its anchor differ from it.
    """
    batches = list(batches)
    if not batches:
        return
    anchor, segment, ids, start, n, seen = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
    order = np.lexsort((start, ids, segment, anchor, seen == LATER))
    anchor, segment, ids, start, n, seen = (x[order] for x in (anchor, segment, ids, start, n, seen))
    later = seen == LATER  # these come last, away from their anchors
    new_anchor = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(later) != 0)])
    new = new_anchor | np.concatenate([[True], np.diff(segment) != 0])
    of_anchor, of_segment = np.cumsum(new_anchor) - 1, np.cumsum(new) - 1
    copy = later | ~new
    copies = ~copy & ((np.bincount(of_segment)[of_segment] > 1) | (seen == FIRST))
    is_open = ~copy & (np.bincount(of_anchor, weights=new)[of_anchor] > 1)
    keep = copy | copies | is_open
    yield pa.RecordBatch.from_arrays(
        [pa.array(x[keep]) for x in (anchor, ids, start, n, copy, copies, is_open)],
        names=["anchor", "doc_id", "start", "n", "copy", "copies", "open"])


def _cut(docs: DataFrame, parts: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """The symbols of the given segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            codes, first = symbols(batch.column("text"))
            rows = []
            for doc_id, at, segments_of in zip(batch.column("doc_id").to_pylist(), first, batch.column("parts").to_pylist()):
                rows += [(p["anchor"], doc_id, p["start"],
                          codes[at + p["start"]:at + p["start"] + p["n"] + window - 1].tobytes()) for p in segments_of]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["anchor", "doc_id", "start", "codes"])

    parts = parts.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("parts"))
    return docs.select("doc_id", "text").join(parts, "doc_id").mapInArrow(
        run, "anchor bigint, doc_id bigint, start bigint, codes binary")


def _compared(cut: DataFrame, compare: Compare, kind: type, window: int) -> DataFrame:
    """Runs of windows that repeat among different segments of one anchor."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        parts = [np.frombuffer(x, kind) for x in table["codes"].to_pylist()]
        at = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        flags = np.concatenate([[False], compare(np.concatenate(parts), at, ids, starts), [False]])
        edge = np.diff(flags.astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(at, begin, side="right") - 1
        return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(starts[row] + begin - at[row]), pa.array(end - begin)],
                                          names=["doc_id", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            size = np.cumsum(pc.binary_length(table["codes"]).to_numpy(), dtype=np.int64) // np.dtype(kind).itemsize
            # Cut only where a new anchor begins.
            new, a = np.flatnonzero(np.diff(table["anchor"].to_numpy())) + 1, 0
            while (k := np.searchsorted(size[new - 1], (size[a - 1] if a else 0) + COMPARED)) < len(new):
                yield repeats(table.slice(a, new[k] - a))
                a = int(new[k])
            waiting = table.slice(a)
        if waiting is not None and waiting.num_rows:
            yield repeats(waiting)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "doc_id bigint, start bigint, n bigint")


def repeated_windows(docs: DataFrame, symbols: Symbols, kind: type, compare: Compare, window: int, gram: int,
                     keep_first: bool) -> DataFrame:
    """``doc_id`` and ``runs`` (``start`` and ``n``) of windows that occur elsewhere.

    With ``keep_first`` only windows that also start earlier count (at a smaller
    id, or before in the same text).  ``kind`` is the type of the codes that
    ``symbols`` returns.
    """
    docs = docs.where("doc_id IS NOT NULL")
    # Later copies need no comparison; so a passage that very many texts hold
    # sends one row per slice to the task of its anchor.
    to = F.when(F.col("seen") == LATER, F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    judged = _map_segments(docs, symbols, window, gram).repartition(to).mapInArrow(
        _judge_segments,
        "anchor bigint, doc_id bigint, start bigint, n bigint, copy boolean, copies boolean, open boolean")
    judged = materialize(judged, "repeated-segments")
    compared = _compared(_cut(docs, judged.where("open"), symbols, window), compare, kind, window)
    runs = judged.where("copy" if keep_first else "copy OR copies").select("doc_id", "start", "n").union(compared)
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def covered_symbols(first: np.ndarray, runs: list[list[dict] | None], window: int) -> np.ndarray:
    """Which symbols of a batch of texts lie in any window of their runs."""
    n = int(first[-1])
    depth = np.zeros(n + 1, np.int64)
    for at, end, found in zip(first[:-1], first[1:], runs):
        if found:
            start = np.minimum(at + np.array([r["start"] for r in found]), end)
            np.add.at(depth, start, 1)
            np.add.at(depth, np.minimum(start + np.array([r["n"] for r in found]) + window - 1, end), -1)
    return np.cumsum(depth[:-1]) > 0
