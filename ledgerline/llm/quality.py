"""Quality rules whose thresholds follow the data.

What is normal for a text depends on its language and on where it comes from,
so a fixed cutoff is too strict for one group and too lax for another.  Here
every document is measured once; mergeable quantile sketches of the measures,
one per language and source, give each group its own limits; and documents
outside the limits of their group are rejected.

Sketches of small groups are not trusted: a group with fewer than
``MIN_GROUP`` measured documents takes the limits of its language, and a small
language those of all documents.  Both come from merging the group sketches,
so the documents are read only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import text
from ledgerline.sources.tables import materialize, table_file

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Documents a group needs before its own sketch sets its limits.
MIN_GROUP = 200
#: Sketch size; rank errors stay below about 0.3 %.
SKETCH_K = 1000
#: A limit lies this many interquartile ranges outside the quartiles.
REACH = 4.0
#: Measures with the smallest range that counts as spread, so that a group in
#: which nearly all documents agree does not reject the first that differs.
MEASURES = {
    "symbols_per_word": ("n_symbols", 0.05),
    "chars_per_word": ("word_chars", 0.5),
    "dup_lines_per_word": ("n_dup_lines", 0.02),
}

#: A line with a word is a run of bytes without a line break.
LINES = text.alphabet(b"\n")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(t: text.Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    lines = text.words(t, LINES)
    ink = np.concatenate([[0], np.cumsum(text.PLAIN.in_word[t.data], dtype=np.int64)])
    inked = ink[lines.end] > ink[lines.start]
    start, end = lines.start[inked], lines.end[inked]
    hashes = text.span_hash(text.running(LINES.code[t.data]), start, end)
    first = np.searchsorted(start, t.at)
    return np.array([b - a - len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a window that their text holds at least twice."""
    starts = text.windows(first, WINDOW)
    if not len(starts):
        return np.zeros(len(hashes), bool)
    of_text = np.searchsorted(first, starts, side="right").astype(np.uint64)
    key = text.window_hash(hashes, starts, WINDOW) ^ text.mix(of_text)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(starts), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return text.covered(len(hashes), starts[again], WINDOW)


def _counts(batch: pa.RecordBatch) -> list[np.ndarray]:
    t = text.texts(batch.column("text"))
    w = text.words(t, text.PLAIN)
    char = (t.data & 0xC0) != 0x80
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    repeated = _repeated_words(text.word_hash(t, w, text.PLAIN), w.first)
    return [
        np.diff(w.first),
        text.count_in(char & text.PLAIN.in_word[t.data], t.at),
        text.count_in(symbol[t.data], t.at),
        _repeated_lines(t),
        text.count_in(repeated, w.first),
    ]


def measure(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) and the five counts of whole texts.

    Columns of ``docs`` that have the name of a count are replaced.  A null
    text has no words.
    """
    carry = [c for c in carry or docs.columns if c.lower() not in COUNTS]
    docs = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*carry, "text"])))
    fields = [docs.schema[c] for c in carry]
    schema = T.StructType([*fields, *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, limit=text.SHORT_SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), *(pa.array(x, pa.int64()) for x in _counts(batch))],
                names=[*carry, *COUNTS])

    return docs.mapInArrow(run, schema)


def base_failed() -> Column:
    """The fixed rules: too few words, or too many in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _ratio(measure: str) -> Column:
    return F.col(MEASURES[measure][0]) / F.col("n_words")


def limits(measured: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    Only documents that pass the fixed rules count.  Returns one row for each
    (``lang``, ``source``) among them, null values included.
    """
    names = list(MEASURES)
    groups = (measured.where(~base_failed()).groupBy("lang", "source")
              .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(_ratio(m), SKETCH_K).alias(m) for m in names)))
    groups = materialize(groups, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, SKETCH_K).alias(m) for m in names))

    by_lang = merged("lang").select(F.col("lang").alias("of_lang"), F.struct("n", *names).alias("lang_level"))
    overall = merged().select(F.struct("n", *names).alias("top_level"))
    level = F.when(F.col("n") >= min_group, F.struct("n", *names)).when(
        F.col("lang_level.n") >= min_group, F.col("lang_level")).otherwise(F.col("top_level"))
    chosen = (groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .join(F.broadcast(overall))  # one row
              .select("lang", "source", level.alias("level")))
    found = []
    for m in names:
        low, high = (F.kll_sketch_get_quantile_double(F.col(f"level.{m}"), F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(MEASURES[m][1]))
        found += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return chosen.select("lang", "source", *found)


def judge(docs: DataFrame, carry: list[str] | None = None, min_group: int = MIN_GROUP) -> DataFrame:
    """The columns ``carry`` (all by default), the counts, ``base_failed`` and ``kept``.

    Needs the columns ``text``, ``lang`` and ``source``; other columns pass
    through, but one named like an added column is replaced.  A null language
    or source is a group like any other.  Documents without words fail the
    fixed rules.  Every row gets its own verdict, repeated rows the same one.
    """
    carry = [c for c in carry or docs.columns if c.lower() not in ("base_failed", "kept")]
    measured = materialize(measure(docs, list(dict.fromkeys([*carry, "lang", "source"]))), "quality-measures")
    bounds = materialize(limits(measured, min_group), "quality-limits").select(
        F.col("lang").alias("_of_lang"), F.col("source").alias("_of_source"),
        *(F.col(f"{m}_{side}").alias(f"_{m}_{side}") for m in MEASURES for side in ("low", "high")))
    within = F.lit(True)
    for m in MEASURES:
        within = within & _ratio(m).between(F.col(f"_{m}_low"), F.col(f"_{m}_high"))
    kept = F.when(base_failed(), False).otherwise(F.coalesce(within, F.lit(False)))
    joined = measured.join(bounds, F.col("lang").eqNullSafe(F.col("_of_lang"))
                           & F.col("source").eqNullSafe(F.col("_of_source")), "left")
    return joined.select(*(F.col(f"`{c}`") for c in carry), *COUNTS,
                         base_failed().alias("base_failed"), kept.alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(table_file(tables, "documents"))
    return judge(docs, ["doc_id"]).select("doc_id", *COUNTS, "base_failed", "kept")
