"""Remove word passages that occur anywhere else in the corpus.

A passage of ``WINDOW`` words always holds one whole block of half its length,
wherever a text is divided into such blocks.  So only non-overlapping blocks
are indexed, every rolling window of that length is looked up, and each hit is
extended: the words around it must agree as far as a passage needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.llm.repeats import covered_symbols, repeated_windows
from ledgerline.sources.tables import table_file

WINDOW = 35
GRAM = 8


def _word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    t = text.texts(column)
    w = text.words(t, text.PLAIN)
    return text.word_hash(t, w, text.PLAIN), w.first


def repeated_passages(codes: np.ndarray, at: np.ndarray, ids: np.ndarray, starts: np.ndarray,
                      window: int = WINDOW) -> np.ndarray:
    """Where a passage of ``window`` words begins that also begins elsewhere."""
    block = (window + 1) // 2
    rolling = text.windows(at, block)
    hashes = text.window_hash(codes, rolling, block)
    row = np.searchsorted(at, rolling, side="right") - 1
    # Blocks are those of the whole text, not of the segment.
    fixed = (starts[row] + rolling - at[row]) % block == 0
    index, count = np.unique(hashes[fixed], return_counts=True)
    found = np.minimum(np.searchsorted(index, hashes), max(len(index) - 1, 0))
    hit = (index[found] == hashes) & (count[found] > fixed) if len(index) else np.zeros(len(hashes), bool)

    # A passage repeats if it holds a hit, or a block that others hit, and all
    # words around it agree; agreement over all places at once is equality of hashes.
    matched = np.isin(hashes, hashes[hit])
    total = np.zeros(len(codes) + 1, np.int64)
    total[rolling[matched] + 1] = 1
    total = np.cumsum(total)
    passages = text.windows(at, window)
    passages = passages[total[passages + window - block + 1] > total[passages]]
    _, kind, n = np.unique(text.window_hash(codes, passages, window), return_inverse=True, return_counts=True)
    flags = np.zeros(len(codes), bool)
    flags[passages[n[kind] > 1]] = True
    return flags


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of each text.

    Removes every word in a passage of ``window`` words that also starts
    anywhere else, in the same text or another.  Words lie between ASCII white
    space; kept ones are joined by a space.  A null text has none.  Ids should
    be unique: rows that repeat one share what is removed.  Rows without an id
    are not compared and stay whole.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    runs = repeated_windows(docs, _word_symbols, np.uint64, lambda *x: repeated_passages(*x, window),
                            window, min(GRAM, window), keep_first=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            w = text.words(text.texts(batch.column("text")), text.PLAIN)
            gone = covered_symbols(w.first, batch.column("runs").to_pylist(), window)
            kept = []
            for value, a, b in zip(batch.column("text").to_pylist(), w.first[:-1], w.first[1:]):
                words = (value or "").encode().split()
                kept.append(b" ".join(words if not gone[a:b].any() else [x for x, out in zip(words, gone[a:b]) if not out]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(w.first)), pa.array(text.count_in(gone, w.first)),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(runs, "doc_id", "left").mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a checksum of the rest."""
    done = remove_repeated_passages(spark.read.parquet(table_file(tables, "documents")))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
