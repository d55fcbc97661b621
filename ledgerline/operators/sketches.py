"""Distinct counts, quantiles and heavy hitters.

The approximate operators use Spark's mergeable sketches (HyperLogLog++ and
the Greenwald-Khanna quantile summary), so a hot group is summarised on each
partition and only fixed-size sketches are shuffled.  The exact percentile
pre-aggregates to one row per distinct amount and ranks those by range
partitioning, never per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import utc_date
from ledgerline.sources.tables import materialize


def approx_distinct_customers_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct customers per UTC event date."""
    return (silver.where(F.col("event_timestamp").isNotNull())
            .groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers")))


def approx_distinct_ids(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct transaction ids per currency text."""
    return (silver.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("transaction_id", rsd).cast("double").alias("distinct_ids")))


def _valid_amounts(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("currency").isNotNull() & F.col("amount").isNotNull()
                        & ~F.isnan("amount")).select("currency", "amount")


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000,
                            qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate amount quantiles per currency; each is an amount of the group.

    The rank error is at most 1/``accuracy`` of the group's size.
    """
    names = [f"p{round(q * 100)}" for q in qs]
    pct = F.percentile_approx("amount", list(qs), accuracy)
    out = _valid_amounts(silver).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return out.select("currency", "n", *[F.col("_p")[i].alias(nm) for i, nm in enumerate(names)])


def exact_amount_percentiles(silver: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Nearest-rank percentiles of amount per currency."""
    return exact_percentiles(_valid_amounts(silver), "currency", "amount", percents)


def exact_percentiles(rows: DataFrame, key: str, value: str, percents: tuple[int, ...]) -> DataFrame:
    """Row count ``n`` and nearest-rank percentiles of ``value`` per non-null ``key``.

    The p-th percentile is the smallest value with at least p% of the
    group's values at or below it; the rank ``ceil(n * p / 100)`` is computed
    in integers.  Values are first counted per key.  Those distinct values are
    then range-partitioned by key and value and written once, so a hot key
    spreads over many partitions; per partition and key the counts are summed
    into a small offsets table (one row per partition a key touches), and the
    cumulative count of each value is its partition's offset plus a running sum
    within that partition.  No step holds a whole key in one task.
    """
    hist = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    ranged = materialize(hist.repartitionByRange(key, value)
                         .withColumn("_pid", F.spark_partition_id()), "percentile-ranges")
    parts = ranged.groupBy(key, "_pid").agg(F.sum("c").alias("_pc"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("_off", F.coalesce(F.sum("_pc").over(earlier), F.lit(0)))
               .withColumn("n", F.sum("_pc").over(Window.partitionBy(key)))
               .select(key, "_pid", "_off", "n"))
    within = Window.partitionBy(key, "_pid").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (ranged.join(offsets, [key, "_pid"])
           .withColumn("cum", F.col("_off") + F.sum("c").over(within)))
    aggs = []
    for p in percents:
        rank = F.expr(f"(n * {p} + 99) div 100")
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col(value))).alias(f"p{p}"))
    return cum.groupBy(key).agg(F.max("n").cast("long").alias("n"), *aggs)


def heavy_hitters(df: DataFrame, key: str, fraction: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, in one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of at most ``counters`` keys,
    merged batch by batch; a summary underestimates any key's count by at most
    ``rows / (counters + 1)``, and the sum of the partitions' summaries keeps
    that bound for the whole table.  A key is reported when its estimate
    reaches ``fraction - 1 / (counters + 1)`` of all rows: every key at or
    above ``fraction`` is reported, and none below that threshold.
    Output: ``key`` and ``est_rows`` (double).  Null keys count only in the
    total.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("_est", T.LongType()),
                               T.StructField("_rows", T.LongType())])
    k = counters

    def summarise(batches):
        keys = np.zeros(0, dtype=np.int64)
        counts = np.zeros(0, dtype=np.int64)
        rows = 0
        for batch in batches:
            col = batch.column(0)
            rows += batch.num_rows
            vals = col.drop_null().to_numpy(zero_copy_only=False) if col.null_count else \
                col.to_numpy(zero_copy_only=False)
            if len(vals) == 0:
                continue
            u, c = np.unique(vals, return_counts=True)
            keys = np.concatenate([keys, u.astype(np.int64)])
            counts = np.concatenate([counts, c.astype(np.int64)])
            keys, inv = np.unique(keys, return_inverse=True)
            counts = np.bincount(inv, weights=counts).astype(np.int64)
            if len(keys) > k:
                cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
                counts = counts - cut
                keep = counts > 0
                keys, counts = keys[keep], counts[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(keys) + [None], type=pa.from_numpy_dtype(np.int64)).cast(_arrow(key_type)),
             pa.array(list(counts) + [0], type=pa.int64()),
             pa.array([0] * len(keys) + [rows], type=pa.int64())],
            names=[key, "_est", "_rows"])

    # The summaries are small (at most counters + 1 rows per partition); writing
    # them once lets the total and the merge read them without a second pass.
    partial = materialize(df.select(key).mapInArrow(summarise, out_schema), "heavy-hitter-summaries")
    total = partial.agg(F.sum("_rows")).scalar()
    merged = (partial.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.sum("_est").alias("_est")))
    threshold = total * F.lit(fraction - 1.0 / (counters + 1))
    return merged.where(F.col("_est") >= threshold) \
        .select(key, F.col("_est").cast("double").alias("est_rows"))


def _arrow(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.LongType):
        return pa.int64()
    raise TypeError("heavy_hitters supports integer keys")
