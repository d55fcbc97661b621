"""Gold summaries over silver rows.

All are hash aggregations with a partial (map-side) step, so a hot customer or
currency is pre-reduced on every input partition before the shuffle and the
shuffle carries at most one row per key per partition.  Semantics shared by
every summary: a null key is its own group; counts of transactions skip null
ids (neither ``count(*)`` nor a distinct count); sums and means skip null
amounts, a NaN amount makes them NaN, and a group without amounts gives null.
Amounts in different currencies are added as plain numbers where the summary
is per customer, as the gold tables always have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import money, utc_date


def spending_by_customer(silver: DataFrame, scale: int | None = None) -> DataFrame:
    """Total, count and mean transaction amount per customer.

    With ``scale`` the amounts are summed as exact decimal money instead of
    doubles (see :func:`spending_by_customer_exact`).
    """
    if scale is not None:
        return spending_by_customer_exact(silver, scale)
    return silver.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        F.avg("amount").alias("avg_transaction_value"),
    )


def stats_by_currency(silver: DataFrame, scale: int | None = None) -> DataFrame:
    """Total volume and transaction count per exact currency text.

    With ``scale`` the amounts are summed as exact decimal money.
    """
    if scale is not None:
        return stats_by_currency_exact(silver, scale)
    return silver.groupBy("currency").agg(
        F.sum("amount").alias("total_volume"),
        F.count("transaction_id").alias("total_count"),
    )


def gold_summaries(silver: DataFrame) -> DataFrame:
    """Both gold summaries from one scan of silver.

    A grouping-sets aggregation computes the per-customer and per-currency
    groups in a single pass (each row is expanded into its two groups before
    the partial aggregation), so a large silver table is read once instead of
    twice.  The two results are split by ``grouping_id``.
    """
    both = silver.groupingSets([["customer_id"], ["currency"]], "customer_id", "currency").agg(
        F.sum("amount").alias("_total"),
        F.count("transaction_id").alias("_count"),
        F.avg("amount").alias("_avg"),
        F.grouping_id().alias("_set"),
    )
    return both


def split_gold_summaries(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer and currency summaries out of :func:`gold_summaries`."""
    customer = both.where(F.col("_set") == 1).select(
        "customer_id", F.col("_total").alias("total_spent"),
        F.col("_count").alias("transaction_count"), F.col("_avg").alias("avg_transaction_value"))
    currency = both.where(F.col("_set") == 2).select(
        "currency", F.col("_total").alias("total_volume"), F.col("_count").alias("total_count"))
    return customer, currency


def spending_by_customer_exact(silver: DataFrame, scale: int = 2) -> DataFrame:
    """Customer summary with amounts summed as exact decimal money.

    Each amount is rounded to ``scale`` decimals first; sums are exact decimals
    returned as double, so the result does not depend on row order or
    partitioning.  The mean is the total divided by the number of amounts.
    """
    m = money("amount", scale)
    total = F.sum(m)
    return silver.groupBy("customer_id").agg(
        total.cast("double").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        (total.cast("double") / F.count(m)).alias("avg_transaction_value"),
    )


def stats_by_currency_exact(silver: DataFrame, scale: int = 2) -> DataFrame:
    """Currency statistics with amounts summed as exact decimal money."""
    return silver.groupBy("currency").agg(
        F.sum(money("amount", scale)).cast("double").alias("total_volume"),
        F.count("transaction_id").alias("total_count"),
    )


def spending_by_customer_currency(silver: DataFrame) -> DataFrame:
    """Spend per customer and currency, never adding currencies together."""
    return silver.groupBy("customer_id", "currency").agg(
        F.sum("amount").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        F.avg("amount").alias("avg_transaction_value"),
    )


def spending_by_customer_code(silver: DataFrame) -> DataFrame:
    """Spend per customer and normalised currency code (trimmed, upper-cased).

    'USD', 'usd' and ' USD' fall into one code; ``raw_variants`` counts the
    distinct raw texts folded into it, so a report can see what was merged.
    Texts with look-alike letters stay apart, as no normalisation maps them.
    Null currency is its own group.
    """
    code = F.upper(F.trim(F.col("currency")))
    return silver.groupBy("customer_id", code.alias("currency_code")).agg(
        F.sum("amount").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        F.count_distinct("currency").alias("raw_variants"),
    )


def daily_currency_volume(silver: DataFrame) -> DataFrame:
    """Volume and count per UTC event date and currency; late rows count on their date."""
    return silver.groupBy(utc_date("event_timestamp").alias("event_date"), "currency").agg(
        F.sum("amount").alias("total_volume"),
        F.count("transaction_id").alias("total_count"),
    )


def customer_daily_spend(silver: DataFrame) -> DataFrame:
    """Spend and transaction count per customer and UTC event date."""
    return silver.groupBy("customer_id", utc_date("event_timestamp").alias("event_date")).agg(
        F.sum("amount").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
    )


def customer_activity_span(silver: DataFrame) -> DataFrame:
    """Per customer: first and last event time, active UTC days and rows."""
    return (silver.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.min("event_timestamp").alias("first_event"),
                F.max("event_timestamp").alias("last_event"),
                F.count_distinct(utc_date("event_timestamp")).alias("active_days"),
                F.count(F.lit(1)).alias("row_count")))


def distinct_customers_by_currency(silver: DataFrame) -> DataFrame:
    """Exact number of distinct non-null customers per currency text."""
    return silver.groupBy("currency").agg(F.count_distinct("customer_id").alias("customers"))


def top_customers_by_spend(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest total spend, ranked 1..n.

    The null customer and totals that are null or NaN are left out; ties go to
    the lower customer id.  The sort is a top-n per partition followed by one
    merge of at most ``n`` rows per partition, never a global sort.
    """
    totals = (silver.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("amount").alias("total_spent"))
              .where(F.col("total_spent").isNotNull() & ~F.isnan("total_spent")))
    top = totals.orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("total_spent"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "total_spent")


def hot_customers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most rows and their share of all rows.

    Exposes key skew.  The share's denominator counts every row, null
    customers included, and is a scalar subquery of one row.
    """
    counts = (silver.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count")))
    all_rows = silver.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("row_count"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("row_count"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "row_count",
                      (F.col("row_count") / all_rows).alias("share"))
