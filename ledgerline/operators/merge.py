"""Incremental merges: silver upserts and gold summaries updated from increments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import add_nullable
from ledgerline.operators.dedup import first_per_id
from ledgerline.schemas import SILVER_COLUMNS


def latest_per_id(rows: DataFrame, id_col: str = "transaction_id",
                  order: tuple[str, ...] = ("_msg_time", "_partition", "_offset")) -> DataFrame:
    """One row per non-null id: the one with the greatest ``order`` tuple.

    A ``max`` over a struct, pre-aggregated on every partition.
    """
    others = [c for c in rows.columns if c != id_col]
    key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(c) for c in others])
    best = rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(key).alias("_best"))
    return best.select(id_col, *[F.col(f"_best.{c}").alias(c) for c in others])


def upsert_by_id(existing: DataFrame, incoming: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Merge incoming silver rows into a silver table keyed by ``id_col``.

    ``incoming`` carries the message identity (``_msg_time``, ``_partition``,
    ``_offset``); per id the latest delivered message wins.  Existing rows are
    first reduced to one per id, then replaced where the id arrives again.
    Null ids are dropped from both sides.  Merging the same rows twice gives
    the same table.
    """
    base = first_per_id(existing.select(*SILVER_COLUMNS), id_col)
    newest = latest_per_id(incoming, id_col).select(*SILVER_COLUMNS)
    untouched = base.join(newest.select(id_col), id_col, "left_anti")
    return untouched.unionByName(newest)


def customer_state(silver: DataFrame) -> DataFrame:
    """Mergeable customer summary: totals plus the count of non-null amounts."""
    return silver.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        F.count("amount").alias("amount_count"))


def merge_customer_state(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Fold a silver increment into a mergeable customer summary.

    Customers absent from the increment keep their row unchanged; the null
    customer is a group like any other (matched null-safely).
    """
    inc = customer_state(increment).select(
        F.col("customer_id").alias("_c"), F.col("total_spent").alias("_t"),
        F.col("transaction_count").alias("_n"), F.col("amount_count").alias("_a"))
    joined = state.join(inc, state["customer_id"].eqNullSafe(inc["_c"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("customer_id"), F.col("_c")).alias("customer_id"),
        add_nullable(F.col("total_spent"), F.col("_t")).alias("total_spent"),
        (F.coalesce(F.col("transaction_count"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0)))
        .alias("transaction_count"),
        (F.coalesce(F.col("amount_count"), F.lit(0)) + F.coalesce(F.col("_a"), F.lit(0)))
        .alias("amount_count"))


def finish_customer_state(state: DataFrame) -> DataFrame:
    """The customer summary's four columns from a mergeable state."""
    return state.select(
        "customer_id", "total_spent", "transaction_count",
        F.when(F.col("amount_count") > 0, F.col("total_spent") / F.col("amount_count"))
        .alias("avg_transaction_value"))
