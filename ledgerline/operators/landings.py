"""What has landed in silver, judged by message identity and landing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, utc_date
from ledgerline.operators.sketches import exact_percentiles

#: Offsets of one block, as a power of two; a task compares the offsets of a block.
BLOCK_BITS = 20


def missing_offsets(landed: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Unbroken ranges of offsets between landed ones that never landed.

    ``passed_at`` is when the offset after the range first landed.  Neighbours
    are found within blocks of offsets, so a busy topic partition spreads over
    many tasks; a second step, over one row per block, compares the block edges.
    """
    place, block = ["topic", "partition"], F.shiftright("offset", block_bits)
    at = (landed.select(*place, "offset", "landed_at", block.alias("block"))
          .repartition(*place, "block")
          .groupBy(*place, "block", "offset").agg(F.min("landed_at").alias("passed_at")))
    within = at.withColumn("before", F.lag("offset").over(Window.partitionBy(*place, "block").orderBy("offset")))
    edges = (at.groupBy(*place, "block").agg(F.min(F.struct("offset", "passed_at")).alias("first"),
                                             F.max("offset").alias("last"))
             .withColumn("before", F.lag("last").over(Window.partitionBy(*place).orderBy("block"))))
    columns = [*place, "offset", "passed_at", "before"]
    steps = within.select(*columns).union(
        edges.select(*place, "first.offset", "first.passed_at", "before"))
    return steps.where("offset - before > 1").select(
        *place, (F.col("before") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"), "passed_at")


def missing_messages(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """The ``messages`` whose topic, partition and offset no row of ``landed`` has.

    Offsets are first compared as bitmaps, one bit per message: stretches that
    landed whole, nearly all of them as a rule, need no comparison row by row.
    Unlike :func:`missing_offsets` this also finds messages before the first
    and after the last one that landed.
    """
    place = ["topic", "partition"]

    def stretches(rows: DataFrame, bits: str) -> DataFrame:
        return (rows.groupBy(*place, F.bitmap_bucket_number("offset").alias("stretch"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias(bits)))

    keys = [*place, "stretch"]
    whole = stretches(messages, "sent").join(stretches(landed, "landed"), keys).where("sent = landed").select(*keys)
    return (messages.withColumn("stretch", F.bitmap_bucket_number("offset")).join(whole, keys, "left_anti")
            .join(landed.select(*place, "offset"), [*place, "offset"], "left_anti").select(*messages.columns))


def late_rows(landed: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Rows, late rows and the exact 99th percentile of the lag per landing date and currency.

    The lag is the time from the event to the landing; a row is late when its
    lag exceeds the allowance.  Rows without an event time are left out.
    """
    lag = F.unix_micros("landed_at") - F.unix_micros("event_timestamp")
    rows = landed.where("event_timestamp IS NOT NULL").select(
        F.struct(utc_date("landed_at").alias("landed_date"), "currency").alias("of"), lag.alias("lag"))
    late = rows.groupBy("of").agg(F.count_if(F.col("lag") > allowance_seconds * 1_000_000).alias("late_rows"))
    lags = exact_percentiles(rows, "of", "lag", (99,))
    return lags.join(late, "of").select(
        "of.landed_date", "of.currency", F.col("n").alias("landed_rows"), "late_rows", F.col("p99").alias("lag_p99_us"))


def volume_revisions(landed: DataFrame, refresh_hour: int = 17) -> DataFrame:
    """What each daily gold refresh reported per event date and currency, where rows were new.

    A refresh runs at ``refresh_hour`` UTC and covers all rows landed by then.
    Rows are first summed per refresh, so the running totals go over at most one
    row per refresh, date and currency.
    """
    start = refresh_hour * MICROS_PER_HOUR
    refresh = -floor_div(-(F.unix_micros("landed_at") - start), MICROS_PER_DAY) * MICROS_PER_DAY + start
    new = landed.groupBy(F.timestamp_micros(refresh).alias("refresh_at"), utc_date("event_timestamp").alias("event_date"),
                         "currency").agg(F.count("*").alias("added_rows"), F.sum("amount").alias("volume"),
                                         F.count("transaction_id").alias("ids"))
    so_far = Window.partitionBy("event_date", "currency").orderBy("refresh_at").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("refresh_at", "event_date", "currency", "added_rows", F.sum("volume").over(so_far).alias("total_volume"),
                      F.sum("ids").over(so_far).alias("total_count"))
