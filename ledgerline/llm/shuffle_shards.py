"""A uniform random shuffle into shards of exact size.

The rows start out in some partitions and must end in shards.  How many rows of
each partition go to each shard is one random matrix, whose row sums are the
partitions' sizes and whose column sums are the shards'.  Drawn from the
multivariate hypergeometric law, it has the same distribution as in a uniform
shuffle of all rows.  So it is drawn first, from row counts alone; then every
partition permutes its own rows and deals them out by the matrix, and every
shard permutes what it got.  Each order of all rows is equally likely, and no
shard is ever a row too long.

Random orders are orders by a hash of the row's number and the seed.  The rows
with their numbers are written before anything is drawn, so a task that is run
again makes the same choices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize, table_file

SHARDS = 8
SEED = 20_240_229
#: About how many rows are permuted in one sort.
BLOCK_ROWS = 10_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` items drawn from ``good`` and ``bad`` ones are good.

    By inversion over twelve standard deviations around the mean, beyond which
    less than 1e-30 of the probability lies; holds for any number of items,
    while NumPy's own method ends at a thousand million.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    share = good / (good + bad)
    mean, sd = n * share, (n * share * (1 - share)) ** 0.5
    low, high = max(low, int(mean - 12 * sd - 50)), min(high, int(mean + 12 * sd + 50))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (n - k)) - np.log((k + 1) * (bad - n + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def draw_matrix(sizes: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    total = sum(sizes)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = np.zeros((len(sizes), shards), np.int64)
    for i, size in enumerate(sizes):
        left, others = size, sum(room)
        for j in range(shards):
            others -= room[j]
            matrix[i, j] = hypergeometric(rng, room[j], others, left)
            left -= matrix[i, j]
            room[j] -= int(matrix[i, j])
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with a ``shard`` and a gapless ``slot`` in it, both uniformly random.

    Writes ``rows`` once, so select the columns that are needed first.  Columns
    named like an added one are replaced.  Every row is dealt for itself,
    whatever it holds: nulls and repeated rows are as good as any.
    """
    own = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = materialize(rows.select(*own, F.spark_partition_id().alias("_part"),
                                   F.monotonically_increasing_id().alias("_row")), "numbered-rows")
    sizes = sorted((r[0], r[1]) for r in rows.groupBy("_part").count().collect())  # one number per partition
    matrix = draw_matrix([n for _, n in sizes], shards, np.random.default_rng(seed))
    stops = rows.sparkSession.createDataFrame(
        [(part, row) for (part, _), row in zip(sizes, np.cumsum(matrix, axis=1).tolist())],
        "_part int, _stops array<bigint>")

    first, second = (F.xxhash64(F.lit(seed + k), "_row") for k in (1, 2))
    nth = F.row_number().over(Window.partitionBy("_part").orderBy(first, "_row"))
    dealt = (rows.withColumn("_nth", nth).join(stops, "_part")
             .withColumn("shard", F.size(F.filter("_stops", lambda stop: stop < F.col("_nth"))))
             .withColumn("_key", second))

    # Blocks are ranges of the key, so their order and the order in each make one permutation.
    bits = min(40, max(0, (sum(n for _, n in sizes) // (shards * BLOCK_ROWS)).bit_length()))
    dealt = materialize(dealt.select(*own, "shard", "_row", "_key", F.shiftrightunsigned(
        F.shiftrightunsigned("_key", 1), 63 - bits).alias("_block")), "dealt-rows")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_block").agg(F.count("*").alias("_n")).select(
        "shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", "_row"))
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_block"])
            .select(*own, "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    docs = spark.read.parquet(table_file(tables, "documents"))
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(content) + 1).cast("bigint").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
