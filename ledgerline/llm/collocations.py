"""Mine the phrases whose words go together more often than chance has it.

All phrases of up to three words are counted with suffix trees that are cut
off at three words.  One tree of a whole corpus fits no memory, so it is
partitioned vertically: by the first word of a phrase, and where very many
phrases begin with a word, by the words behind it too.  Word counts tell in
advance how large each part gets, and small parts share a group up to a budget
of phrases.  Every batch of texts yields a small subtree per group; subtrees
of a group meet in one task, which merges them independently of all others and
reads the count of each phrase from the totals of its leaves.

Everything is counted per language.  Words travel as 64-bit hashes; the word
counts, which are needed anyway, turn them back into text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.sources.tables import materialize, table_file

#: Phrases do not run across these.
BREAKS = b".,;:!?\n\v\f\r"
WORDS = text.alphabet(b" \t" + BREAKS, lower=True)
#: Rarer phrases are no candidates.
MIN_COUNT = 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
MOST_INSIDE = 50
TOP = 2000
#: The language of texts that name none.
NO_LANG = "und"

#: Phrases that one group holds in memory.
BUDGET = 2_000_000
#: First words are told apart by so many bits when sizes are planned.
CELL_BITS = 12
#: Where a phrase ends before its third word.
END = np.uint64(0)


class Groups(NamedTuple):
    """To which group each phrase belongs: per cell of first words, the first group and their number."""

    base: np.ndarray
    parts: np.ndarray

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        cell = first >> np.uint64(64 - CELL_BITS)
        return self.base[cell] + (text.mix(second ^ text.mix(third)) % self.parts[cell]).astype(np.int32)


def plan_groups(sizes: np.ndarray, budget: int) -> Groups:
    """Pack cells of ``sizes`` phrases into groups of ``budget``; split larger ones by their further words."""
    parts = np.maximum(-(-sizes // budget), 1)
    base = np.zeros(len(sizes), np.int32)
    group = filled = 0
    for cell, (size, n) in enumerate(zip(sizes, parts)):
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        base[cell] = group
        if n > 1:
            group, filled = group + int(n), 0
        else:
            filled += int(size)
    return Groups(base, parts.astype(np.uint64))


def _read(batch: pa.RecordBatch) -> tuple[text.Texts, text.Words, np.ndarray, np.ndarray, list[str]]:
    """The words of a batch, with their hashes alone and with that of the language; and the language of each text."""
    t = text.texts(batch.column("text"))
    w = text.words(t, WORDS)
    langs = pc.fill_null(batch.column("lang"), NO_LANG).to_pylist()
    of_lang = {x: int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "big") for x in set(langs)}
    code = text.word_hash(t, w, WORDS)
    of_text = np.array([of_lang[x] for x in langs], np.uint64)
    return t, w, code, text.mix(code ^ np.repeat(of_text, np.diff(w.first))), langs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        t, w, code, first, langs = _read(batch)
        first, at, n = np.unique(first, return_index=True, return_counts=True)
        start, size = w.start[at], w.end[at] - w.start[at]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        data = t.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        found = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data))
        row = np.searchsorted(w.first, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()).take(pa.array(row)), found.cast(pa.string()),
             pa.array(first.view(np.int64)), pa.array(code[at].view(np.int64)), pa.array(n)],
            names=["lang", "word", "first", "code", "n"])


def _pieces(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each of the ranges of ``values`` between ``bounds``."""
    at = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


#: A subtree, level by level: words, and under each how many there are on the next level (at the leaves: occurrences).
SUBTREE = {"first": np.uint64, "n_second": np.uint32, "second": np.uint64, "n_third": np.uint32, "third": np.uint64,
           "count": np.uint32}


def _grow(groups: Groups):
    """The subtrees of each batch of texts, one row per group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            t, w, code, first, _ = _read(batch)
            if len(code) < 2:
                continue
            breaks = np.concatenate([[0], np.cumsum(np.isin(t.data, np.frombuffer(BREAKS, np.uint8)))])
            joined = breaks[w.start[1:]] == breaks[w.start[:-1]]
            edges = w.first[1:-1]
            joined[edges[(edges > 0) & (edges < len(code))] - 1] = False  # nor do phrases run across texts
            third = np.where(joined[1:] & joined[:-1], code[2:], END)
            third = np.append(third, END)[joined]
            first, second = first[:-1][joined], code[1:][joined]
            if not len(first):
                continue
            group = groups.of(first, second, third)
            order = np.lexsort((third, second, first, group))
            group, first, second, third = group[order], first[order], second[order], third[order]
            change = [np.concatenate([[True], x[1:] != x[:-1]]) for x in (group, first, second, third)]
            starts = [np.flatnonzero(np.logical_or.reduce(change[:n])) for n in (1, 2, 3, 4)]
            sizes = [np.diff(np.searchsorted(below, np.append(here, len(group)))).astype(np.uint32)
                     for here, below in zip(starts[1:], [*starts[2:], np.arange(len(group))])]
            bounds = [np.searchsorted(level, np.append(starts[0], len(group))) for level in starts[1:]]
            columns = []
            for values, level, size, bound in zip((first, second, third), starts[1:], sizes, bounds):
                columns += [_pieces(values[level], bound), _pieces(size, bound)]
            yield pa.RecordBatch.from_arrays([pa.array(group[starts[0]]), *columns], names=["group", *SUBTREE])

    return run


def _merge(groups: Groups, least: int):
    """Merge the subtrees of one group; return its frequent phrases.

    Phrases of two words are left partial where their cell has several groups.
    """

    def run(table: pa.Table) -> pa.Table:
        first, n_second, second, n_third, third, count = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in SUBTREE.items())
        first, second = np.repeat(np.repeat(first, n_second), n_third), np.repeat(second, n_third)
        order = np.lexsort((third, second, first))
        first, second, third, count = first[order], second[order], third[order], count[order].astype(np.int64)
        pair = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        leaf = np.flatnonzero(pair | np.concatenate([[True], third[1:] != third[:-1]]))
        pair = np.flatnonzero(pair)
        in_pair, in_leaf = np.add.reduceat(count, pair), np.add.reduceat(count, leaf)
        split = groups.parts[first[pair] >> np.uint64(64 - CELL_BITS)] > 1
        pair, in_pair = (x[split | (in_pair >= least)] for x in (pair, in_pair))
        leaf, in_leaf = (x[(third[leaf] != END) & (in_leaf >= least)] for x in (leaf, in_leaf))
        at = np.concatenate([pair, leaf])
        return pa.table({
            "first": first[at].view(np.int64), "second": second[at].view(np.int64),
            "third": pa.array(third[at].view(np.int64), mask=np.arange(len(at)) < len(pair)),
            "n": np.concatenate([in_pair, in_leaf])})

    return run


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact while counts stay below 10 ** 15."""
    a, left, right = (F.col(x).cast("decimal(16,0)") for x in (a, left, right))
    return F.call_function("div", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                           (left * right).cast("decimal(38,0)"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first.

    Returns ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of its
    two parts at the weakest cut (``l``, ``r``), all words of the language
    (``n``) and the ``score``, which is 1,000,000 if no part ever occurs alone.
    Phrases with fewer than ``least`` occurrences don't count, nor do those that
    lie inside a longer one half of the time.  Letters A to Z are folded.  Texts
    without a language form one of their own, null and empty ones add nothing,
    and repeated rows count as often as they occur.
    """
    docs = docs.select("text", "lang")
    words = materialize(
        docs.mapInArrow(_count_words, "lang string, word string, first bigint, code bigint, n bigint")
        .groupBy("first", "lang", "word", "code").agg(F.sum("n").alias("n")), "word-counts")
    sizes = np.zeros(1 << CELL_BITS, np.int64)
    for cell, n in (words.groupBy(F.shiftrightunsigned("first", 64 - CELL_BITS)).agg(F.sum("n")).collect()):
        sizes[cell] = n  # at most one row per cell
    groups = plan_groups(sizes, budget)

    trees = docs.mapInArrow(_grow(groups), "group int, " + ", ".join(f"{name} binary" for name in SUBTREE))
    found = materialize(trees.groupBy("group").applyInArrow(
        _merge(groups, least), "first bigint, second bigint, third bigint, n bigint"), "frequent-phrases")

    common = words.where(F.col("n") >= least)
    one, two = (common.select(*[F.col(c).alias(f"{c}_{i}") for c in common.columns]) for i in (1, 2))
    pairs = found.where("third IS NULL").groupBy("first", "second").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    pairs = materialize(
        pairs.join(one, F.col("first") == F.col("first_1"))
        .join(two, (F.col("lang_1") == F.col("lang_2")) & (F.col("second") == F.col("code_2")))
        .select("first", "second", F.col("lang_1").alias("lang"), F.col("word_1").alias("left"),
                F.col("word_2").alias("right"), "n_1", "n_2", F.col("first_2").alias("next"), "a"), "frequent-pairs")

    # A phrase of three words is two pairs that share the middle one.
    behind = pairs.select(F.col("first").alias("next"), F.col("second").alias("third"), F.col("right").alias("last"),
                          F.col("a").alias("a_23"), F.col("n_2").alias("n_3"))
    triples = materialize(
        found.where("third IS NOT NULL").withColumnRenamed("n", "a_123").join(pairs, ["first", "second"])
        .join(behind, ["next", "third"]), "frequent-triples")
    around = (triples.select("a_123", F.explode(F.array(
        F.struct("first", "second"), F.struct(F.col("next").alias("first"), F.col("third").alias("second")))).alias("p"))
        .groupBy("p.first", "p.second").agg(F.max("a_123").alias("a_123")))

    long_first, long_last = _score("a_123", "n_1", "a_23"), _score("a_123", "a", "n_3")
    whole = triples.select(
        "lang", F.concat_ws(" ", "left", "right", "last").alias("phrase"), F.col("a_123").alias("a"),
        F.when(long_last < long_first, F.struct(long_last.alias("score"), F.col("a").alias("l"), F.col("n_3").alias("r")))
        .otherwise(F.struct(long_first.alias("score"), F.col("n_1").alias("l"), F.col("a_23").alias("r"))).alias("cut"))
    short = pairs.join(around, ["first", "second"], "left").where(
        F.coalesce(100 * F.col("a_123") < MOST_INSIDE * F.col("a"), F.lit(True)))
    short = short.select(
        "lang", F.concat_ws(" ", "left", "right").alias("phrase"), "a",
        F.struct(_score("a", "n_1", "n_2").alias("score"), F.col("n_1").alias("l"), F.col("n_2").alias("r")).alias("cut"))

    # Rank within parts of a language first, so that no task sorts a whole one.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = short.unionByName(whole).withColumn("_part", part)
    for keys in (["lang", "_part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))) \
            .where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return collocations(spark.read.parquet(table_file(tables, "documents")))
