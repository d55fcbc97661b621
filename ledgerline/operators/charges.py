"""Payments that were charged twice, and spending in one currency."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MICROS_PER_DAY, floor_div, utc_date

#: A currency code, the first UTC date of a rate, and the rate.
Rate = tuple[str, dt.date, float]


def double_charges(silver: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Payments made again under another id less than ``within_seconds`` after the first.

    Such payments have the same customer, amount and currency; ``earlier_id`` is
    the last one before.  Rows that lack a value, or whose amount isn't finite and
    above zero, are left out, and repeated rows count once.

    A group of like payments is split by day, so that a busy customer's payments
    don't all meet in one task.  The last payments of a day also go to the next
    day, as far as they can matter there.
    """
    columns = ["transaction_id", "customer_id", "amount", "currency", "event_timestamp"]
    reach = within_seconds * 1_000_000
    if not 0 < reach <= MICROS_PER_DAY:
        raise ValueError("within_seconds must be between 1 and 86400")
    at = F.unix_micros("event_timestamp")
    payments = (silver.select(*columns).dropna()
                .where((F.col("amount") > 0) & (F.col("amount") < float("inf")) & ~F.isnan("amount"))
                .withColumn("own_day", floor_div(at, MICROS_PER_DAY)))
    days = F.array_distinct(F.array(F.col("own_day"), floor_div(at + (reach - 1), MICROS_PER_DAY)))
    like = Window.partitionBy("customer_id", "amount", "currency", "day").orderBy("event_timestamp", "transaction_id")
    before = F.lag(F.struct("transaction_id", "event_timestamp")).over(like)
    # Within a run of one id, the payment ahead of the run is the last one with another id.
    found = (payments.withColumn("day", F.explode(days)).dropDuplicates([*columns, "day"])
             .withColumn("before", before)
             .withColumn("other", F.when(F.col("before.transaction_id") != F.col("transaction_id"), F.col("before")))
             .withColumn("other", F.last("other", ignorenulls=True).over(like)))
    return found.where((F.col("day") == F.col("own_day")) & (at - F.unix_micros("other.event_timestamp") < reach)).select(
        *columns, F.col("other.transaction_id").alias("earlier_id"))


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spending_converted(silver: DataFrame, rates: Sequence[Rate], total: str = "total_converted") -> DataFrame:
    """Spending per customer in one currency, at the rate of each payment's UTC date.

    A rate is valid until the next one of its currency.  Codes match without
    regard to ASCII case and spaces around them.  Amounts without a rate are
    left out of the total and counted.  ``rates`` are a short list that every
    task gets; the payments themselves move only as sums per customer.
    """
    spark = silver.sparkSession
    ordered = sorted(rates)
    ends = [b[1] if a[0] == b[0] else None for a, b in zip(ordered, [*ordered[1:], ("", None, 0.0)])]
    table = spark.createDataFrame([(*r, end) for r, end in zip(ordered, ends)],
                                  "code string, valid_from date, rate double, valid_to date")
    payments = silver.select("customer_id", "amount", utc_date("event_timestamp").alias("on"),
                             F.translate(F.trim("currency"), _LOWER, _UPPER).alias("paid_in"))
    valid = (F.col("paid_in") == F.col("code")) & (F.col("on") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("on") < F.col("valid_to")))
    return payments.join(F.broadcast(table), valid, "left").groupBy("customer_id").agg(
        F.sum(F.col("amount") * F.col("rate")).alias(total),
        F.count(F.col("amount") * F.col("rate")).alias("converted_count"),
        F.count_if(F.col("amount").isNotNull() & F.col("rate").isNull()).alias("unconverted_count"))
