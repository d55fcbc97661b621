"""Mix sources so that each gives its share of the training words.

Sources take turns as in weighted fair queueing.  The documents of each source
are put in random order, and each gets a finish time: the words its source has
given when the document ends, divided by the words that the source should give.
Taking documents by finish time keeps all sources at the same part of their
targets at any moment, so the mix can be cut off anywhere; it ends when the
word budget is spent.  A source whose target exceeds its size starts over, and
its documents are taken again.

No source is ever ordered by a single task: its random order is cut into
blocks, whose words are summed first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize, table_file

#: A word is what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in the mix for each word in the corpus.
SHARE = 1.5
#: How often a document may be taken.
MOST_PASSES = 2
#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
SEED = 17

#: The end of the mix is searched in steps of so many time slots, until a slot holds few documents.
SLOTS = 1024
FEW = 10_000


def count_words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add the ``target`` of each row of ``sources`` (``source_size`` and ``weight``).

    Targets follow the weights and add up to ``share`` times all words.  None
    exceeds ``most_passes`` times the size of its source; what is left over goes
    to the other sources by weight.  That comes to one common amount for each
    unit of weight, with the smallest sources held at their limits.
    """
    limit = F.col("source_size") * most_passes
    every = Window.partitionBy()
    fullest = Window.orderBy(F.col("_limit") / F.col("weight"), "_limit")
    # If all sources before this one are held at their limits, a unit of weight gets this much.
    rest = F.col("_budget") - F.coalesce(
        F.sum("_limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    unit = rest / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_limit", limit)
            .withColumn("_budget", F.sum("source_size").over(every) * F.lit(float(share)))
            .withColumn("_unit", unit)
            .withColumn("_unit", F.max(F.when(F.col("_unit") * F.col("weight") <= F.col("_limit"), F.col("_unit")))
                        .over(every))
            .withColumn("target", F.coalesce(F.least(F.col("_unit") * F.col("weight"), "_limit"), "_limit")
                        .cast("double"))
            .drop("_limit", "_budget", "_unit"))


def weigh_by_name(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources the ``weights`` in turn, by name, a null name last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int")))


def _end_of_mix(takes: DataFrame, budget: float) -> float:
    """The latest finish time up to which all takes (``time``, ``size``) fit into the budget."""
    low, high, spent = 0.0, float(MOST_PASSES + 1), 0
    while True:
        width = (high - low) / SLOTS
        slot = F.least(F.floor((F.col("time") - low) / width), F.lit(SLOTS - 1))
        rows = (takes.where((F.col("time") >= low) & (F.col("time") < high)).groupBy(slot.alias("slot"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("time").alias("first"),
                     F.max("time").alias("last")).orderBy("slot").collect())  # at most SLOTS rows
        for row in rows:
            if spent + row["size"] > budget:
                break
            spent += row["size"]
            low = row["last"]
        else:
            return high if not rows else low
        if row["n"] <= FEW or row["first"] == row["last"]:
            break
        low, high = row["first"], math.nextafter(row["last"], math.inf)
    # Takes of equal time count together: either all of them fit or none.
    so_far = F.sum("size").over(Window.orderBy("time"))
    last = (takes.where(F.col("time").between(row["first"], row["last"])).select("time", so_far.alias("_total"))
            .where(F.col("_total") <= budget - spent).agg(F.max("time")).first()[0])
    return low if last is None else last


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES,
        seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, and when.

    Takes ``docs`` with ``doc_id``, ``source`` and ``size``, and returns one row
    for each of them with also ``source_size``, ``target`` (the words its source
    should give), ``first_time`` (when it is taken first, null if its source is
    empty), ``pass_time`` (how much later again) and ``copies``.  The order
    depends on ids and the seed alone, so reruns agree.  Sources end up within
    one document of their target.  A null source is a source, a document
    without words is taken like its neighbours, and rows with equal ids are
    documents of their own.
    """
    docs = materialize(docs.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_key")), "mix-sizes")
    # As many blocks as documents in a block: neither sum below sees many rows at once.
    blocks = max(1, math.isqrt(docs.count()))
    docs = docs.withColumn("_block", F.floor((F.col("_key") / 2.0 ** 64 + 0.5) * blocks))

    by_source = Window.partitionBy("source")
    sums = docs.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    earlier = by_source.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "_block", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    sources = source_targets(weigh_by_name(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights), share, most_passes)
    sources = materialize(sources.withColumnRenamed("source", "_source"), "mix-targets")
    sums = sums.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    sums = sums.withColumnsRenamed({"source": "_source", "_block": "_of"})

    inner = Window.partitionBy("source", "_block").orderBy("_key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    timed = (docs.withColumn("_given", F.sum("size").over(inner))
             .join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))))
    timed = materialize(timed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, (F.col("_before") + F.col("_given")) / F.col("target")).alias("first_time"),
        F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).alias("pass_time")), "mix-times")

    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    times = [F.col("first_time") + n * F.col("pass_time") for n in range(most_passes)]
    end = _end_of_mix(timed.where("size > 0").select("size", F.explode(F.array(*times)).alias("time")), budget)
    copies = sum((F.when(t <= end, 1).otherwise(0) for t in times), F.lit(0))
    return timed.withColumn("copies", copies.cast("int"))


def in_order(mixed: DataFrame) -> DataFrame:
    """One row for each take of a document, sorted over all partitions by finish time."""
    takes = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return (takes.select("doc_id", "source", "size", "copy",
                         (F.col("first_time") + F.col("copy") * F.col("pass_time")).alias("time"))
            .orderBy("time", "doc_id", "copy"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(table_file(tables, "documents"))
    mixed = mix(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
