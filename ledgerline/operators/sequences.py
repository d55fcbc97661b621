"""Per-customer sequences in event-time order: running totals and sessions.

A window partitioned by customer alone sends all of a customer's rows to one
task, so one hot customer would serialise the job.  Both operators here cut
each customer's timeline into time buckets (a UTC day by default) and work in
two levels: a window partitioned by (customer, bucket), which spreads a hot
customer over as many tasks as it has active buckets, and a small per-bucket
summary (one row per customer and bucket) that carries state from earlier
buckets.  A (customer, day) holding at least ``hot_rows`` rows is cut into
finer buckets (a minute by default); such pairs are found by one partially
aggregated count and are at most rows / ``hot_rows`` many.  Buckets are
identified by their start time, so coarse and fine buckets order together.
The results equal those of a single ordered pass per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MICROS_PER_DAY, add_nullable, floor_div
from ledgerline.sources.tables import materialize

_BUCKET = "_bucket"
MICROS_PER_MINUTE = 60_000_000


def _start_of(micros, width: int):
    return floor_div(micros, width) * F.lit(width)


def _with_bucket(df: DataFrame, key: str, ts_col: str, bucket_micros: int,
                 fine_micros: int = MICROS_PER_MINUTE, hot_rows: int | None = 1_000_000,
                 max_hot: int = 100_000) -> DataFrame:
    """Add ``_bucket``: the start of the row's bucket, finer inside hot (key, bucket) pairs."""
    micros = F.unix_micros(ts_col)
    out = df.withColumn(_BUCKET, _start_of(micros, bucket_micros))
    if not hot_rows:
        return out
    hot = (out.groupBy(key, _BUCKET).count().where(F.col("count") >= hot_rows)
           .select(key, _BUCKET).limit(max_hot + 1).collect())
    if len(hot) > max_hot:
        raise ValueError(f"more than {max_hot} (key, bucket) pairs hold {hot_rows} rows; raise hot_rows")
    if not hot:
        return out
    schema = out.select(key, _BUCKET).schema
    marks = F.broadcast(df.sparkSession.createDataFrame(hot, schema).withColumn("_hot", F.lit(True)))
    return (out.join(marks, [key, _BUCKET], "left")
            .withColumn(_BUCKET, F.when(F.col("_hot"), _start_of(micros, fine_micros))
                        .otherwise(F.col(_BUCKET)))
            .drop("_hot"))


def running_total(df: DataFrame, key: str = "customer_id", ts_col: str = "event_timestamp",
                  amount_col: str = "amount", out_col: str = "running_total",
                  bucket_micros: int = MICROS_PER_DAY, hot_rows: int | None = 1_000_000,
                  fine_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Add the running sum of ``amount_col`` per ``key`` in ``ts_col`` order.

    The sum covers every row of the key at or before this row's time, so rows
    with equal times share one value.  It is null while no amount is non-null
    and NaN from the first NaN on.  Rows with a null key or time are dropped.
    """
    rows = _with_bucket(df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull()),
                        key, ts_col, bucket_micros, fine_micros, hot_rows)
    within = Window.partitionBy(key, _BUCKET).orderBy(ts_col) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_in_bucket", F.sum(amount_col).over(within))
    before = Window.partitionBy(key).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(key, _BUCKET).agg(F.sum(amount_col).alias("_bucket_sum"))
             .withColumn("_before", F.sum("_bucket_sum").over(before))
             .select(key, _BUCKET, "_before"))
    return (rows.join(carry, [key, _BUCKET])
            .withColumn(out_col, add_nullable(F.col("_before"), F.col("_in_bucket")))
            .drop(_BUCKET, "_in_bucket", "_before"))


def sessions(df: DataFrame, gap_micros: int, key: str = "customer_id",
             ts_col: str = "event_timestamp", amount_col: str = "amount",
             bucket_micros: int = MICROS_PER_DAY, hot_rows: int | None = 1_000_000,
             fine_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Group each key's rows into sessions split by gaps longer than ``gap_micros``.

    A session is a maximal run of rows, in time order, each at most the gap
    after the previous one.  One row per session: its first and last time, its
    rows and the sum of its amounts (null if none, NaN if any NaN).  Late rows
    simply join the session their time falls in.

    The rows are read once: within each (key, bucket) a window marks session
    starts and the rows are reduced to partial sessions, one per start plus
    one for rows continuing a session from an earlier bucket.  Only these
    partials, never the rows, are stitched across buckets.
    """
    rows = _with_bucket(df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull())
                        .select(key, ts_col, amount_col), key, ts_col, bucket_micros,
                        fine_micros, hot_rows)
    rows = rows.withColumn("_t", F.unix_micros(ts_col))

    # Last time of the previous non-empty bucket, from a per-bucket summary.
    by_bucket = Window.partitionBy(key).orderBy(_BUCKET)
    edges = (rows.groupBy(key, _BUCKET).agg(F.max("_t").alias("_last"))
             .withColumn("_prev_last", F.lag("_last").over(by_bucket))
             .select(key, _BUCKET, "_prev_last"))

    in_bucket = Window.partitionBy(key, _BUCKET).orderBy("_t")
    # A range frame: rows with equal times share a session whatever their tie order.
    so_far = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = (rows.join(edges, [key, _BUCKET])
               .withColumn("_prev", F.coalesce(F.lag("_t").over(in_bucket), F.col("_prev_last")))
               .withColumn("_start", F.when(F.col("_prev").isNull()
                                            | (F.col("_t") - F.col("_prev") > gap_micros),
                                            F.col("_t")))
               .withColumn("_local", F.max("_start").over(so_far)))
    # Partials are read twice below; writing them once to the checkpoint folder
    # keeps the rows from being scanned and windowed a second time.
    partials = materialize(flagged.groupBy(key, _BUCKET, "_local").agg(
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
        F.count(F.lit(1)).alias("_events"), F.sum(amount_col).alias("_total")), "session-partials")

    # Rows before a bucket's first start continue the latest earlier session.
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = (partials.groupBy(key, _BUCKET).agg(F.max("_local").alias("_last_start"))
               .withColumn("_carry", F.last("_last_start", ignorenulls=True).over(earlier))
               .select(key, _BUCKET, "_carry"))
    labelled = (partials.join(carried, [key, _BUCKET])
                .withColumn("_session", F.coalesce(F.col("_local"), F.col("_carry"))))
    return (labelled.groupBy(key, "_session").agg(
                F.min("_first").alias("session_start"),
                F.max("_last").alias("session_end"),
                F.sum("_events").cast("long").alias("events"),
                F.sum("_total").alias("total_amount"))
            .drop("_session"))
