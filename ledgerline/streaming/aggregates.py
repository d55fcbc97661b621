"""Continuously maintained summaries over streaming silver rows.

Aggregation state lives in the checkpoint, so a stopped query resumes with
its totals intact and neither repeats nor loses rows.  Each micro-batch's full
result replaces the target table as a new committed version (complete output
mode), which plain Parquet supports without a merge; readers always see one
whole version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import replace_table
from ledgerline.streaming.runner import run_each_batch, run_to_table


def maintain_table(stream: DataFrame, summary: Callable[[DataFrame], DataFrame], path: str,
                   checkpoint: str, max_batches: int | None = None) -> None:
    """Keep ``summary(stream)`` current in the replaced table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path)

    run_each_batch(summary(stream), checkpoint, write, output_mode="complete",
                   max_batches=max_batches)


def hourly_currency_volume(silver: DataFrame) -> DataFrame:
    """Volume and count per UTC event hour and exact currency.

    Without a watermark every window stays open, so rows count in their own
    hour however late they arrive; state grows with hours times currencies,
    not with rows.
    """
    return (silver.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.window("event_timestamp", "1 hour").start.alias("window_start"), "currency")
            .agg(F.sum("amount").alias("total_volume"),
                 F.count("transaction_id").alias("total_count")))


def finalized_hourly_volume(stream: DataFrame, path: str, checkpoint: str,
                            lateness: str = "2 hours", max_batches: int | None = None) -> None:
    """Hourly volume per currency, emitting each window once it is final.

    A window is final when the watermark (the latest event time seen minus
    ``lateness``) passes its end; rows arriving later than that are dropped,
    which bounds the state to the open windows.
    """
    windowed = (stream.where(F.col("event_timestamp").isNotNull())
                .withWatermark("event_timestamp", lateness)
                .groupBy(F.window("event_timestamp", "1 hour"), "currency")
                .agg(F.sum("amount").alias("total_volume"),
                     F.count("transaction_id").alias("total_count"))
                .select(F.col("window.start").alias("window_start"), "currency",
                        "total_volume", "total_count"))
    run_to_table(windowed, path, checkpoint, max_batches=max_batches)
