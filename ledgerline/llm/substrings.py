"""Remove long byte strings that occur earlier in the corpus.

Segments that may share a string (see :mod:`ledgerline.llm.repeats`) are laid
out in shards, each with its Burrows-Wheeler transform.  Merging the transforms
puts equal strings into one interval, and all but its earliest entry repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bwt, text
from ledgerline.llm.repeats import covered_symbols, repeated_windows
from ledgerline.sources.tables import table_file

WINDOW = 100
GRAM = 24
#: Bytes in one shard.
SHARD_BYTES = 1 << 14


def _raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text.texts(column)


def earlier_strings(codes: np.ndarray, at: np.ndarray, ids: np.ndarray, starts: np.ndarray,
                    window: int = WINDOW) -> np.ndarray:
    """Where a string of ``window`` bytes begins that also begins at an earlier place."""
    size, shards, places, a = np.diff(at), [], [], 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(at, at[a] + SHARD_BYTES, side="right")) - 1)
        # Every segment ends with a symbol of its own, which no byte equals.
        own = at[a:b + 1] - at[a]
        shard = np.full(own[-1] + b - a, 0, np.uint16)
        inside = np.ones(len(shard), bool)
        inside[own[1:] + np.arange(b - a)] = False
        shard[inside] = codes[at[a]:at[b]].astype(np.uint16) + 1
        place = np.full(len(shard), -1)
        place[inside] = np.arange(at[a], at[b])
        shards.append(bwt.transform(shard))
        places.append(place[shards[-1].order])
        a = b
    entries, interval = bwt.merge(shards, window)
    place = np.concatenate(places)[entries]
    row = np.searchsorted(at, place, side="right") - 1
    whole = (place >= 0) & (place + window <= at[row + 1])
    place, row, interval = place[whole], row[whole], interval[whole]
    order = np.lexsort((starts[row] + place - at[row], ids[row], interval))
    again = np.concatenate([[False], np.diff(interval[order]) == 0])
    flags = np.zeros(len(codes), bool)
    flags[place[order[again]]] = True
    return flags


def remove_earlier_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and the ``kept`` bytes of each text.

    Removes every byte in a string of ``window`` bytes that also starts earlier:
    at a smaller id, or before in the same text.  A null text is empty.  Ids
    should be unique: rows that repeat one share what is removed.  Rows without
    an id are not compared and stay whole.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    runs = repeated_windows(docs, _raw_bytes, np.uint8, lambda *x: earlier_strings(*x, window),
                            window, min(GRAM, window), keep_first=True)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            t = text.texts(batch.column("text"))
            gone = covered_symbols(t.at, batch.column("runs").to_pylist(), window)
            spans, kept = [], []
            for a, b in zip(t.at[:-1], t.at[1:]):
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                spans.append([{"start": x, "end": y} for x, y in edge.reshape(-1, 2).tolist()])
                kept.append(t.data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(t.at)), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(runs, "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def documents_without_copied_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    done = remove_earlier_strings(spark.read.parquet(table_file(tables, "documents")))
    return done.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
