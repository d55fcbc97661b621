"""Repeated lines across documents, including lines with a few edits.

If two lines are within ``k`` edits and one is cut into ``k + 1`` segments, at
least one segment survives unchanged in the other, and not far from its place.
So every line is indexed under its segments and its length, and probes the
segments of lines that are up to ``k`` characters shorter, at the few places
where a match can matter.  Lines that meet are verified by their edit distance.

Where many different lines share a segment, as variants of one common line do,
these lines are cut into finer pieces, and two of them meet only if two pieces
agree and a few bits about the characters of the whole lines nearly do.

Equal lines are one entry from the start, so a line that a third of all
documents hold costs no more than any other.  All work is done by DataFrame
operations.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components, near_kept
from ledgerline.llm.prefilter import anti_join, semi_join, split
from ledgerline.sources.tables import materialize, table_file

#: Most edits between two lines that count as one.
EDITS = 2
#: Shorter lines are too common to say anything about their origin, and a few
#: edits make another line of them: they are alike only if they are equal.
MIN_CHARS = 20
#: Lines that share a segment with more others than this are cut into finer pieces.
CROWD = 8
#: Such lines are compared only if they hold nearly the same runs of this many characters.
GRAMS = (1, 2, 3)


def _segment(length: Column, i: int | Column, segments: int) -> tuple[Column, Column]:
    """First character (from 1) and size of segment ``i`` (from 0) of a line."""
    size, longer = F.floor(length / segments), length % segments
    extra = F.greatest(F.lit(i) - (segments - longer), F.lit(0))  # the last segments are longer
    return ((size * i + extra + 1).cast("int"),
            (size + F.when(F.lit(i) >= segments - longer, 1).otherwise(0)).cast("int"))


def _key(length: Column, i: int, part: Column) -> Column:
    return F.xxhash64(F.lit(i), length.cast("int"), part)


def _cut(chars: Column, start: Column, size: Column) -> Column:
    """Part of a line in UTF-32, where a character is found without reading those before it."""
    return F.substring(chars, 4 * start - 3, 4 * size)


def index_keys(chars: Column, length: Column, edits: int) -> Column:
    """The keys under which a line, given in UTF-32, is found."""
    keys = []
    for i in range(edits + 1):
        start, size = _segment(length, i, edits + 1)
        keys.append(_key(length, i, _cut(chars, start, size)))
    return F.array(*keys)


def probe_keys(chars: Column, length: Column, edits: int) -> Column:
    """The keys under which a line finds those up to ``edits`` characters shorter.

    Before segment ``i`` at most ``i`` edits matter, as with more of them a
    later segment matches too, and behind it at most ``edits - i``.  Of two
    lines of equal length each probes the other.  Up to three edits between them
    move text in one direction only, so one of the two finds it further on.
    """
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i in range(edits + 1):
            start, size = _segment(other, i, edits + 1)
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            if shorter == 0 and edits <= 3:
                low = 0
            keys += [_key(other, i, _cut(chars, start + move, size)) for move in range(low, high + 1)]
    return F.array_distinct(F.array(*keys))


def _whole_pieces(edits: int, shorter: int) -> list[tuple[tuple[int, int], ...]]:
    """All ways in which ``edits`` can leave two pieces of a line whole that is ``shorter`` than another.

    Each edit spoils one of ``edits + 2`` pieces and may move those behind it by
    one place.  A way lists both whole pieces, and how much further on each lies
    in the other line.  Where fewer pieces are spoiled, several ways apply.
    """
    ways = set()
    for spoiled, moves in product(combinations(range(edits + 2), edits), product((-1, 0, 1), repeat=edits)):
        if sum(moves) == shorter:
            ways.add(tuple((i, sum(move for at, move in zip(spoiled, moves) if at < i))
                           for i in range(edits + 2) if i not in spoiled))
    return sorted(ways)


def finer_keys(line: Column, length: Column, edits: int, probe: bool) -> Column:
    """Keys of two pieces each: those under which a line is found, or with ``probe`` those that find shorter ones."""
    keys = []
    for shorter in range(edits + 1 if probe else 1):
        other = length - shorter
        for way in _whole_pieces(edits, shorter):
            if probe or not any(move for _, move in way):
                parts = [(F.lit(i), F.substring(line, start + move, size))
                         for i, move in way for start, size in [_segment(other, i, edits + 2)]]
                keys.append(F.xxhash64(other.cast("int"), *(x for part in parts for x in part)))
    return F.array_distinct(F.array(*keys))


def odd_grams(line: Column, size: int) -> Column:
    """64 bits, each telling whether the runs of ``size`` characters that share it are odd in number.

    An edit removes and adds at most ``size`` runs each, so it changes at most
    ``2 * size`` bits, whatever the length of the line.
    """
    def flip(bits: Column, run: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(run), F.lit(64)).cast("int")))

    return F.aggregate(F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{size}}}))."), F.lit(1)), F.lit(0).cast("bigint"), flip)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines, given as strings or arrays of characters, are within ``edits``.

    Only the cells near the diagonal are computed.
    """
    return F.levenshtein(F.concat_ws("", a), F.concat_ws("", b), edits) >= 0


def _may_be_near(longer: Column, shorter: Column, edits: int) -> Column:
    """A cheap test that all lines within ``edits`` of each other pass, and few others.

    Each edit spoils at most one of the pieces that the shorter line is cut
    into; all others occur in the longer one, at most ``edits`` places away.
    """
    pieces = 4 * (edits + 1)
    size = F.floor(F.length(shorter) / pieces).cast("int")

    def survives(i: int) -> Column:
        start = size * i + 1
        part = F.substring(shorter, start, size)
        return F.contains(F.substring(longer, F.greatest(start - edits, F.lit(1)), size + 2 * edits), part)

    return sum((survives(i).cast("int") for i in range(pieces)), F.lit(0)) >= pieces - edits


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ``line_id`` whose lines are within ``edits`` of each other.

    Needs distinct lines with their ``length``, none shorter than ``edits + 1``.
    """
    coded = lines.select("line_id", "length", F.encode("line", "UTF-32").alias("chars"))
    index = coded.select("line_id", F.explode(index_keys(F.col("chars"), F.col("length"), edits)).alias("key"))
    probes = coded.select(F.col("line_id").alias("by"), F.explode(probe_keys(F.col("chars"), F.col("length"), edits)).alias("key"))
    crowded = materialize(index.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded-segments")
    # A crowded segment has one entry without a line, which tells who must look closer.
    index = anti_join(index, crowded, "key").union(crowded.select(F.lit(None).cast("bigint"), "key"))
    found = materialize(probes.join(index, "key").where("line_id IS NULL OR by != line_id").select("by", "line_id").distinct(), "lines-found")
    closer = found.where("line_id IS NULL").select(F.col("by").alias("line_id"))
    closer = materialize(semi_join(lines.select("line_id", "line", "length"), closer, "line_id"), "crowded-lines")
    by, of = (closer.select(F.col("line_id").alias(name), *(odd_grams(F.col("line"), n).alias(f"{name}_{n}") for n in GRAMS),
                            F.explode(finer_keys(F.col("line"), F.col("length"), edits, probe)).alias("key"))
              for name, probe in (("by", True), ("line_id", False)))
    alike = reduce(Column.__and__, (
        F.bit_count(by[f"by_{n}"].bitwiseXOR(of[f"line_id_{n}"])) <= 2 * n * edits for n in GRAMS))
    finer = by.join(of, (by["key"] == of["key"]) & (by["by"] != of["line_id"]) & alike)
    pairs = materialize(found.where("line_id IS NOT NULL").union(finer.select("by", "line_id")).toDF("a", "b").distinct(), "line-candidates")
    # Only lines that have met another are sent to be compared.
    met = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    met = materialize(semi_join(lines.select("line_id", "line"), met, "line_id"), "lines-met")
    a, b = (met.select(F.col("line_id").alias(x), F.col("line").alias(f"of_{x}")) for x in "ab")

    near = _may_be_near(F.col("of_a"), F.col("of_b"), edits) & within_edits(F.col("of_a"), F.col("of_b"), edits)
    return (pairs.join(a, "a").join(b, "b").where(near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _linked_lines(docs: DataFrame, edits: int, min_chars: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The place and name of each line, the different lines, and the pairs of these within ``edits``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(
        F.length("content") >= min_chars)
    names = [F.xxhash64(F.lit(k), "content").alias(f"name{k}") for k in (1, 2)]
    distinct = materialize(lines.select(F.col("content").alias("line")).distinct().select(
        "line", F.length("line").alias("length"), F.monotonically_increasing_id().alias("line_id"),
        *(F.xxhash64(F.lit(k), "line").alias(f"name{k}") for k in (1, 2))), "distinct-lines")
    links = materialize(similar_lines(distinct.where(F.col("length") >= max(MIN_CHARS, edits + 1)), edits), "line-links")
    return lines.select("doc_id", "line", *names), distinct, links


def line_classes(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The class of each line of at least ``min_chars`` characters.

    Lines of less than :data:`MIN_CHARS` are in one class only if they are equal.

    Returns ``doc_id``, ``line`` (its number from 0), ``class_doc_id`` and
    ``class_line`` (where the class occurs first), ``n_links`` (different lines
    within ``edits``) and ``kept`` (whether this is that first place).  Null
    texts have no lines; a null id sorts first.  Only ``doc_id`` and ``text``
    are read.
    """
    lines, distinct, links = _linked_lines(docs, edits, min_chars)
    degree = links.select("a").union(links.select("b")).toDF("line_id").groupBy("line_id").agg(F.count("*").alias("n_links"))
    classes = (distinct.select("line_id", "name1", "name2")
               .join(components(links).withColumnRenamed("node", "line_id"), "line_id", "left")
               .join(degree, "line_id", "left")
               .select("name1", "name2", F.coalesce("component", "line_id").alias("class"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links")))
    members = materialize(lines.join(classes, ["name1", "name2"])
                          .select("doc_id", "line", "class", "n_links"), "line-members")
    first = members.groupBy("class").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    return members.join(first, "class").select(
        "doc_id", "line", F.col("first.doc_id").alias("class_doc_id"), F.col("first.line").alias("class_line"), "n_links",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line") == F.col("first.line"))).alias("kept"))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that are within ``edits`` of one that stays.

    Of equal lines the first stays.  A line goes only for one that is itself
    near, not for one that a chain of further lines leads to.  A document that loses all its text goes.  Rows without an id stay as they
    are; other columns pass through.
    """
    lines, distinct, links = _linked_lines(docs, edits, min_chars)
    lines, names = materialize(lines, "line-places"), ["name1", "name2"]
    first = materialize(lines.groupBy(*names).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")), "first-lines")
    linked = links.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    linked = materialize(distinct.select("line_id", *names).join(linked, "line_id", "left_semi").join(first, names), "linked-lines")
    order = linked.select(F.col("line_id").alias("node"), F.struct("first", *names).alias("first"), F.struct(*names).alias("then"))
    gone = near_kept(links, order).withColumnRenamed("node", "line_id")
    gone = linked.join(gone, "line_id", "left_semi").select(*names, F.lit(True).alias("gone"))
    again = first.join(gone, names, "left").where("gone OR n > 1")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line") == F.col("first.line"))
    again = lines.join(again, names).where(F.col("doc_id").isNotNull() & (F.col("gone").isNotNull() | ~is_first)).groupBy(
        F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_lines"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    again = materialize(again, "lines-to-remove")
    # Texts that lose nothing stay where they are.
    touched, whole = split(docs, again.withColumnRenamed("_of", "doc_id"), "doc_id")
    joined = touched.join(again, F.col("doc_id") == F.col("_of"), "left").withColumn("text", text)
    return whole.union(joined.where(F.col("_lines").isNull() | F.col("text").rlike(r"[^\s]"))
                       .select(*(f"`{c}`" for c in docs.columns)))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-equal lines that each line of each document belongs to, however short it is."""
    return line_classes(spark.read.parquet(table_file(tables, "documents")), min_chars=0)
