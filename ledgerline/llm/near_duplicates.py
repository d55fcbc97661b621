"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles.  Its sketch has one coordinate
per bin: in each round every shingle is thrown into one bin, and a bin keeps
the smallest value of the first round that reached it.  Rounds after as many as
there are bins send every shingle to one given bin, so each coordinate fills,
however small the set.  Two coordinates agree with the probability of the sets'
similarity, and as a large set fills nearly all bins in one or two rounds, a
sketch costs little more than reading the shingles once.

Coordinates are grouped into bands.  Documents that agree in a whole band are
candidates, and a link is confirmed on the full sets.  Within a band value,
documents are not compared pair by pair:

1. Equal sets are one node.
2. In each band value all nodes are compared with one leader.
3. Where a band value still spans several components, further pairs are
   compared only if counts that are already known allow a link.  So no link
   between components is lost, while a large group of alike documents costs a
   few comparisons per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.llm.components import components, near_kept
from ledgerline.llm.prefilter import anti_join, semi_join
from ledgerline.sources.tables import materialize, table_file

SHINGLE = 5
ROWS = 5
#: Largest probability that a pair of the smallest similarity misses all bands.
MISSED = 1e-6
#: Smallest similarity of a link, in percent.
MIN_PERCENT = 85


def enough_bands(min_percent: int, rows: int = ROWS) -> int:
    """How many bands find a pair of ``min_percent`` similarity, but for :data:`MISSED`."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(min_percent, 99) / 100) ** rows))


def shingles(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text.

    A text of fewer words has its whole word sequence as its only shingle, and
    one without words none.
    """
    t = text.texts(column)
    w = text.words(t, text.FOLDED)
    hashes = text.word_hash(t, w, text.FOLDED)
    sums = text.running(hashes)
    starts = text.windows(w.first, size)
    full = text.span_hash(sums, starts, starts + size)
    first = np.searchsorted(starts, w.first)
    for i in range(len(column)):
        a, b = w.first[i], w.first[i + 1]
        if b - a >= size:
            yield np.unique(full[first[i]:first[i + 1]])
        else:
            yield text.span_hash(sums, np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64)


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per non-empty set of hashes."""
    out = np.zeros(len(sets) * bins, np.uint64)
    empty = np.ones(len(sets) * bins, bool)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        thrown = text.mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if turn < bins:
            into = owner * bins + (thrown % np.uint64(bins)).astype(np.int64)
        else:
            into = owner * bins + (turn - bins)
        free = empty[into]
        into, thrown = into[free], thrown[free]
        low = np.full(len(out), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(low, into, thrown)
        out[into] = low[into]
        empty[into] = False
        open_sets = empty.reshape(-1, bins).any(axis=1) & (sizes > 0)
        if not open_sets.any():
            break
        left = open_sets[owner]
        values, owner = values[left], owner[left]
    return out.reshape(-1, bins)


def _sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Set size, two hashes that name the set, and the band values of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            # Words take much memory, so they are read a few texts at a time; sketches take time for each call.
            parts = text.slices(iter([batch]), limit=text.SHORT_SLICE_BYTES)
            sets = [s for part in parts for s in shingles(part.column("text"), size)]
            values = sketch(sets, bands * rows).reshape(len(sets), bands, rows)
            mixed = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands)).copy()
            for r in range(rows):
                mixed = text.mix(mixed ^ values[:, :, r])
            at = np.arange(len(sets) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(np.add.reduce(s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(text.mix(s)).view(np.int64)) if len(s) else 0 for s in sets],
                         pa.int64()),
                pa.ListArray.from_arrays(pa.array(at), pa.array(mixed.reshape(-1).view(np.int64))),
            ], names=["doc_id", "n_shingles", "sum", "xor", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, bands array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, limit=text.SHORT_SLICE_BYTES):
            sets = [s.view(np.int64) for s in shingles(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sizes of both full sets and how many shingles they share."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"),
        F.size(F.array_intersect("of_a", "of_b")).alias("shared"))


def _linked(min_percent: int) -> Column:
    return 100 * F.col("shared") >= min_percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _links(docs: DataFrame, min_percent: int, size: int, bands: int | None, rows: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and links ``a``, ``b`` that join all near duplicates.

    Within a component, only links that are needed to hold it together are sure to be there.
    """
    known = materialize(_sketches(docs, size, bands or enough_bands(min_percent, rows), rows), "document-sketches")
    found = known.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = found.groupBy("n_shingles", "sum", "xor").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = materialize(nodes, "distinct-sets")
    in_band = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    in_band = materialize(in_band.join(shared, "band"), "shared-bands")
    # How often a node agrees with others; an original agrees with each copy,
    # while two copies of it may differ too much from each other.
    weight = in_band.groupBy("node").agg(F.sum("n").alias("weight"))
    in_band = materialize(in_band.drop("n").join(weight, "node"), "weighted-bands")

    texts = semi_join(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"),
                      in_band.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    sets = materialize(_sets(texts, size), "candidate-sets")
    # Of two linked nodes, one has few shingles of its own (see _rest).
    light = 2 * min_percent * F.col("own") <= (100 - min_percent) * (F.col("size") - F.col("own"))
    in_band = materialize(in_band.join(_own(sets), "node").withColumn("light", light), "candidate-bands")

    # Every node against the leader of each of its band values.
    leader = F.max(F.struct("weight", "node")).alias("leader")
    led = in_band.join(in_band.where("light").groupBy("band").agg(leader), "band").select(
        "band", "node", "own", F.col("leader.node").alias("leader"))
    with_leader = materialize(_compared(
        led.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), sets),
        "leader-pairs")
    links = with_leader.where(_linked(min_percent)).select("a", "b")

    # What may link components that no leader joined.
    label = F.coalesce("component", "node").alias("component")
    led = led.join(components(links), "node", "left").select("band", "node", "own", "leader", label)
    known_sizes = sets.groupBy("doc_id").agg(F.max(F.size("shingles")).alias("size")).withColumnRenamed("doc_id", "node")
    shared = with_leader.select(F.col("a").alias("node"), F.col("b").alias("leader"), "shared")
    led = led.join(known_sizes, "node").join(shared, ["node", "leader"], "left").select(
        "band", "node", "component", "own", F.coalesce("shared", "size").alias("shared"),
        (F.col("size") - F.col("own")).alias("common"))
    rest = materialize(_compared(_rest(materialize(led, "led-bands"), min_percent), sets), "other-pairs")
    links = links.union(rest.where(_linked(min_percent)).select("a", "b"))

    # Rows of one document, and documents of one set, belong together.
    same = (found.join(nodes.drop("bands"), ["n_shingles", "sum", "xor"])
            .where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    return known, links.union(same)


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, size: int = SHINGLE,
                    bands: int | None = None, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Documents are linked if their shingle sets share at least ``min_percent``
    of their union; ``component_id`` is the smallest id that links reach, and
    one document of each component is kept.  A text that is null, empty or
    without words is linked with nothing.  Rows that repeat an id count as one
    document with several texts; rows without an id are returned alone, with a
    null component, and kept.  Only ``doc_id`` and ``text`` are read.  Without
    ``bands``, there are as many as ``min_percent`` needs.
    """
    known, links = _links(docs, min_percent, size, bands, rows)
    final = components(links)
    component = F.coalesce(F.col("component"), F.col("doc_id"))
    return known.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def remove_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, size: int = SHINGLE) -> DataFrame:
    """``docs`` without those that share ``min_percent`` of their shingles with one that stays.

    A document goes only for one that is itself near, not for one that a chain of
    further documents leads to.  The one with most links stays first, as an
    original is nearer to its copies than they are to each other.  Documents of
    one component that would stay side by side are compared once more, until
    none are near duplicates.  Rows without an id or without words stay.
    """
    links = materialize(_links(docs, min_percent, size, None, ROWS)[1], "document-links")
    while True:
        order = (links.select("a").union(links.select("b")).groupBy(F.col("a").alias("node"))
                 .agg(F.struct(-F.count("*"), "node").alias("first")).withColumn("then", F.xxhash64("node")))
        gone = materialize(near_kept(links, order), "near-documents").withColumnRenamed("node", "doc_id")
        stay = components(links).withColumnRenamed("node", "doc_id").join(gone, "doc_id", "left_anti")
        several = stay.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
        several = materialize(stay.join(several, "component").select("doc_id"), "staying-documents")
        if several.isEmpty():
            break
        more = materialize(_links(semi_join(docs.select("doc_id", "text"), several, "doc_id"), min_percent, size, None,
                                  ROWS)[1], "document-links")
        if more.isEmpty():
            break
        links = links.union(more)  # and choose again, so that what goes is near what stays in the end
    return anti_join(docs, gone, "doc_id")


def _own(sets: DataFrame) -> DataFrame:
    """How many shingles of each node no other candidate has."""
    held = sets.select(F.col("doc_id").alias("node"), F.explode("shingles").alias("shingle"))
    own = (held.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("n"))
           .where("n = 1").groupBy("node").agg(F.count("*").alias("own")))
    # Rows that repeat an id are one node: the bounds hold for the least of them.
    sizes = sets.groupBy(F.col("doc_id").alias("node")).agg(F.min(F.size("shingles")).alias("size"),
                                                            F.count("*").alias("texts"))
    return sizes.join(own, "node", "left").select(
        "node", "size", F.when(F.col("texts") == 1, F.coalesce("own", F.lit(0))).otherwise(0).alias("own"))


def _rest(led: DataFrame, min_percent: int) -> DataFrame:
    """Pairs in one band value but different components that may be linked.

    Let two sets share ``i`` shingles and differ in ``d``.  They are linked if
    ``p * d <= (100 - p) * i``.  Here ``i`` is at most what either has in
    ``common`` with any candidate, and ``d`` at least what each has of its
    ``own``, plus the difference between what they have ``shared`` with their
    leader.  Nodes with equal numbers have equal bounds, so these are compared
    first, and only nodes that may be linked are paired.  As linked nodes pass in
    every band value that they share, a pair is made only in the least of these.
    """
    sizes = led.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    led = led.join(largest.select("band", F.col("top.component").alias("top")), "band")
    numbers = ["band", "own", "shared", "common"]
    every = led.select(*numbers).distinct()
    outside = led.where("component != top")
    a = outside.select("band", *(F.col(c).alias(f"{c}_a") for c in numbers[1:])).distinct()
    possible = a.join(every, "band").where(
        min_percent * (F.col("own") + F.col("own_a") + F.abs(F.col("shared") - F.col("shared_a")))
        <= (100 - min_percent) * F.least("common", "common_a"))
    bands = led.groupBy("node").agg(F.collect_set("band").alias("bands"))
    a = (outside.join(bands, "node")
         .select("band", F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("bands").alias("bands_a"),
                 *(F.col(c).alias(f"{c}_a") for c in numbers[1:])))
    pairs = (a.join(possible, ["band", *(f"{c}_a" for c in numbers[1:])]).join(led.join(bands, "node"), numbers)
             .where("of_a != component AND (component = top OR a < node)")
             .where(F.array_min(F.array_intersect("bands_a", "bands")) == F.col("band")))
    return pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_duplicates(spark.read.parquet(table_file(tables, "documents")))
