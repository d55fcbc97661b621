"""Find benchmark items inside training documents.

Benchmark sets are small and training text is not, so the windows of all
benchmark items go to every task as one sorted set of hashes and the documents
are scanned once, without a shuffle.  A hash that is found is verified against
the words themselves before it counts.

The set is only sent while it is small: items are grouped into blocks of at
most ``BLOCK_WORDS`` words, and a larger benchmark is scanned block by block,
each pass adding to what the passes before it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text
from ledgerline.sources.tables import materialize, table_file

WINDOW = 10
#: Most benchmark words sent to the tasks at once, about 100 MB.
BLOCK_WORDS = 2_000_000

FOUND = ("n_words", "hit_spans", "item_ids")
_SPANS = "array<struct<start:bigint,end:bigint>>"


class Index(NamedTuple):
    """Windows of benchmark items of one length: sorted hashes, words, items."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[int]]


def _normal(t: text.Texts, w: text.Words, a: int, b: int) -> bytes:
    """Words ``a`` to ``b`` in lower case, joined by spaces."""
    return b" ".join(t.data[i:j].tobytes().lower() for i, j in zip(w.start[a:b], w.end[a:b]))


def build_index(items: list[tuple[int | None, str | None]], size: int = WINDOW) -> list[Index]:
    """Index all windows of ``size`` words; a shorter item is one window."""
    t = text.texts(pa.array([x for _, x in items], pa.string()))
    w = text.words(t, text.LETTERS)
    hashes = text.word_hash(t, w, text.LETTERS)
    found: dict[int, dict[bytes, tuple[int, set[int]]]] = {}
    for (item, _), a, b in zip(items, w.first[:-1], w.first[1:]):
        n = min(size, int(b - a))
        if not n:
            continue
        starts = np.arange(a, b - n + 1)
        for start, h in zip(starts, text.window_hash(hashes[a:b], starts - a, n)):
            known = found.setdefault(n, {}).setdefault(_normal(t, w, start, start + n), (int(h), set()))
            if item is not None:
                known[1].add(item)
    index = []
    for n, windows in found.items():
        ordered = sorted(windows.items(), key=lambda x: x[1][0])
        index.append(Index(n, np.array([h for _, (h, _) in ordered], np.uint64),
                           [x for x, _ in ordered], [sorted(i) for _, (_, i) in ordered]))
    return index


def _upper_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - 20)


def _seen(index: Index) -> np.ndarray:
    """Which upper bits any hash of the index has."""
    seen = np.zeros(1 << 20, bool)
    seen[_upper_bits(index.hashes)] = True
    return seen


def _occurrences(index: Index, seen: np.ndarray, t: text.Texts, w: text.Words,
                 hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Verified pairs of first word and window of the index."""
    starts = text.windows(w.first, index.size)
    probes = text.window_hash(hashes, starts, index.size)
    # Most probes fail on their upper bits, which index a small table.
    maybe = np.flatnonzero(seen[_upper_bits(probes)])
    left = np.searchsorted(index.hashes, probes[maybe], side="left")
    right = np.searchsorted(index.hashes, probes[maybe], side="right")
    for k in np.flatnonzero(right > left):
        start = int(starts[maybe[k]])
        words = _normal(t, w, start, start + index.size)
        for j in range(left[k], right[k]):
            if index.words[j] == words:
                yield start, j


def _scan_batch(batch: pa.RecordBatch, blocks: list[tuple[Index, np.ndarray]]) -> tuple[list, list, list]:
    t = text.texts(batch.column("text"))
    w = text.words(t, text.LETTERS)
    hashes = text.word_hash(t, w, text.LETTERS)
    hit = np.zeros(len(hashes), bool)
    items: dict[int, set[int]] = {}
    for index, seen in blocks:
        for start, j in _occurrences(index, seen, t, w, hashes):
            hit[start:start + index.size] = True
            row = int(np.searchsorted(w.first, start, side="right")) - 1
            items.setdefault(row, set()).update(index.items[j])
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    # A run of hit words also ends where its text ends.
    cuts = w.first[(w.first > 0) & (w.first < len(hit))]
    cuts = cuts[hit[cuts] & hit[cuts - 1]]
    begin = np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cuts]))
    spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    for row, a, b in zip(np.searchsorted(w.first, begin, side="right") - 1, begin, end):
        spans[row].append({"start": int(a - w.first[row]), "end": int(b - w.first[row])})
    return np.diff(w.first).tolist(), spans, [sorted(items.get(i, ())) for i in range(batch.num_rows)]


def scan(docs: DataFrame, index: Broadcast, carry: list[str]) -> DataFrame:
    """The columns ``carry`` and what one block of the benchmark hits in each text."""
    docs = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*carry, "text"])))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    kinds = (T.LongType(), T.ArrayType(span), T.ArrayType(T.LongType()))
    schema = T.StructType([*(docs.schema[c] for c in carry), *map(T.StructField, FOUND, kinds)])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(x, _seen(x)) for x in index.value]
        for batch in text.slices(batches, limit=text.SHORT_SLICE_BYTES):
            n_words, hits, items = _scan_batch(batch, blocks)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), pa.array(n_words, pa.int64()),
                 pa.array(hits, spans), pa.array(items, pa.list_(pa.int64()))], names=[*carry, *FOUND])

    return docs.mapInArrow(run, schema)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """Items in blocks of at most ``limit`` words (or one longer item)."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        n = len((row[1] or "").split()) + 1
        if block and size + n > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += n
    yield block


def find_items(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in each document.

    Returns the columns ``carry`` of ``docs`` (all by default; one named like
    an added column is replaced) with ``n_words``, ``hit_spans`` (runs of hit
    words, numbered within the document) and ``item_ids``.  A null text has no
    words; an item without words occurs nowhere; one without an id still marks
    words.  Repeated rows each get their own result.
    """
    carry = [c for c in carry or docs.columns if c.lower() not in FOUND]
    found = None
    for block in _blocks(benchmark, block_words):
        index = docs.sparkSession.sparkContext.broadcast(build_index(block))
        if found is None:
            found = scan(docs, index, list(dict.fromkeys([*carry, "text"])))
            continue
        # One more pass over the written texts, which carry the earlier findings.
        done = found.select(*(F.col(f"`{c}`") for c in found.columns if c not in FOUND),
                            F.col("hit_spans").alias("_hits"), F.col("item_ids").alias("_items"))
        done = materialize(done, "benchmark-hits")
        found = scan(done, index, done.columns).withColumns({
            "hit_spans": _joined(F.concat("_hits", "hit_spans")),
            "item_ids": F.array_sort(F.array_union("_items", "item_ids"))}).drop("_hits", "_items")
    return found.select(*(F.col(f"`{c}`") for c in carry), *FOUND)


def _joined(spans):
    """Overlapping or touching spans joined into one."""
    return F.aggregate(
        F.array_sort(spans), F.array().cast(_SPANS),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    docs = spark.read.parquet(table_file(tables, "documents"))
    found = find_items(docs, spark.read.parquet(table_file(tables, "benchmark")), ["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
