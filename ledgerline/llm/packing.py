"""Pack tokenized documents into as few training sequences as possible.

Documents are encoded and cut where they are read; only lengths are counted.
The plan for these counts (see :mod:`ledgerline.llm.bin_packing`) is as small
as a sequence is long, so every task gets it whole and finds the place of a
piece from the piece's rank among those of its length.  Ranks come from fine
buckets, so a length that very many documents share is spread over many tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.llm.bin_packing import Bins, best_fit, fix_dominating
from ledgerline.llm.tokens import encoder
from ledgerline.sources.tables import materialize, table_file

CAPACITY = 2048
#: Follows the ids of each document.
END_OF_TEXT = 0
#: About how many pieces of one length are ranked together.
BUCKET_ROWS = 10_000
#: Texts are encoded in slices of about this many bytes, as their words take many times that.
ENCODED_BYTES = 512 << 10


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only a document longer than ``capacity`` is cut; its first piece may be
    shorter than the others.  A null or empty text is one piece, the id that
    ends each document.  ``with_ids`` adds the ids themselves as ``ids``.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, limit=ENCODED_BYTES):
            rows = []
            encoded = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                n, start = len(ids) // 4, 0
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    part = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if with_ids else None))
                    start = stop
            columns = [pa.array(x, pa.int64()) for x in list(zip(*rows))[:5]]
            if with_ids:
                columns.append(pa.array([r[5] for r in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'bigint'}" for c in names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """How many sequences to fill with which lengths."""
    fixed, rest = fix_dominating(counts, capacity)
    return fixed + best_fit(rest, capacity)


class _Places:
    """Finds the place of the piece with a given rank among those of its length."""

    def __init__(self, bins: list[Bins]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for count, items in bins:
            offset = 0
            for length, each in items:
                rank = taken.get(length, 0)
                rows.append((length, rank, each, sequence, offset))
                taken[length] = rank + count * each
                offset += length * each
            sequence += count
        self.length, self.rank, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.key = self._key(self.length, self.rank)

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self._key(length, rank), side="right") - 1
        nth = rank - self.rank[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def pack(pieces: DataFrame, capacity: int = CAPACITY, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row.

    Needs a ``length`` from 1 to ``capacity``; other columns pass through, but
    one named like an added column is replaced.  Pieces of equal length are
    interchangeable, so repeated rows are packed like any others.
    """
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = materialize(pieces.select(*(F.col(f"`{c}`") for c in own), F.monotonically_increasing_id().alias("_row")),
                         "document-pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = _Places(plan(counts, capacity))

    spread = F.create_map(*(F.lit(int(x)) for n, c in counts.items() if c > bucket_rows
                            for x in (n, -(-c // bucket_rows)))) if max(counts.values(), default=0) > bucket_rows else None
    buckets = F.lit(1) if spread is None else F.coalesce(F.try_element_at(spread, F.col("length").cast("int")), F.lit(1))
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("_row"), buckets))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
             .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    ranked = (pieces.withColumn("_nth", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("_row")))
              .join(first, ["length", "_bucket"])
              .select(*(F.col(f"`{c}`") for c in own), (F.col("_first") + F.col("_nth") - 1).alias("_rank")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            sequence, offset = places.find(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(sequence), pa.array(offset)],
                names=[*own, "sequence_id", "offset"])

    schema = pieces.select(*(F.col(f"`{c}`") for c in own)).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_table(spark.read.parquet(table_file(tables, "documents")))


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack documents with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_documents(docs, tokenizer))
