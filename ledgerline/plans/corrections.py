"""Correct silver rows and carry the corrections into gold.

Silver is a replaced table here (see :mod:`ledgerline.sources.tables`).  A
correction writes the rows that changed, as signed rows, beside gold, and then
silver's next version.  Gold is brought up to date from these signed rows and the
state of :mod:`ledgerline.operators.signed_totals`, without reading silver again.

The state is kept per version of silver and committed after both gold tables.  A
run that breaks off is finished by the next one: it folds in the changes of every
version that gold has not seen.  One correction may run at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import signed_totals
from ledgerline.plans.lake import CURRENCY_TABLE, CUSTOMER_TABLE
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.tables import committed_versions, materialize, read_table, replace_table


@dataclass(frozen=True)
class Correction:
    """Rows for which ``where`` is true get the values in ``values``, or go if there are none."""

    where: Column
    values: Mapping[str, Column] | None = None


def _row(prefix: str = "") -> Column:
    return F.struct(*(F.col(f"{prefix}{c}").alias(c) for c in SILVER_COLUMNS))


def corrected(silver: DataFrame, corrections: Sequence[Correction]) -> DataFrame:
    """``before`` and ``after`` of each silver row; ``after`` is null for deleted rows.

    Corrections apply in their order, each to the values that the earlier ones left.
    """
    rows = silver.select(*SILVER_COLUMNS, _row().alias("before"), F.lit(False).alias("deleted"))
    for c in corrections:
        hit = F.coalesce(c.where, F.lit(False))
        if c.values is None:
            rows = rows.withColumn("deleted", F.col("deleted") | hit)
        else:
            rows = rows.withColumns({name: F.when(hit, value).otherwise(F.col(name)).cast(rows.schema[name].dataType)
                                     for name, value in c.values.items()})
    return rows.select("before", F.when(~F.col("deleted"), _row()).alias("after"))


def _signed(pairs: DataFrame) -> DataFrame:
    """Changed rows as they were (``sign`` -1) and as they are now (1)."""
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
                   F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    changed = pairs.where(~F.col("before").eqNullSafe(F.col("after"))).select(F.explode(both).alias("c"))
    return changed.where("c.row IS NOT NULL").select("c.sign", "c.row.*")


def _commit(spark: SparkSession, silver: str, gold: str, after: DataFrame, signed: DataFrame) -> bool:
    refresh_gold(spark, silver, gold)  # also finishes a run that broke off
    changes = f"{gold}/_changes/{committed_versions(spark, silver)[-1]}"
    replace_table(signed, changes)
    if read_table(spark, changes).isEmpty():
        return False
    replace_table(after, silver)
    refresh_gold(spark, silver, gold)
    return True


def correct(spark: SparkSession, silver: str, gold: str, corrections: Sequence[Correction]) -> bool:
    """Apply corrections to the silver table at ``silver`` and to both gold tables under ``gold``.

    Returns whether any row changed.  The same corrections again change nothing.
    """
    pairs = corrected(read_table(spark, silver), corrections)
    return _commit(spark, silver, gold, pairs.where("after IS NOT NULL").select("after.*"), _signed(pairs))


def upsert(spark: SparkSession, silver: str, gold: str, rows: DataFrame) -> bool:
    """Replace all silver rows that have the ``transaction_id`` of one of ``rows`` by those rows.

    Rows without an id are added.  Returns whether anything was written.
    """
    now, rows = read_table(spark, silver).select(*SILVER_COLUMNS), rows.select(*SILVER_COLUMNS)
    ids = rows.select("transaction_id").distinct()
    gone = now.join(ids, "transaction_id", "left_semi").select(F.lit(-1).alias("sign"), *SILVER_COLUMNS)
    stay = now.join(ids, "transaction_id", "left_anti").select(*SILVER_COLUMNS)
    return _commit(spark, silver, gold, stay.union(rows), gone.union(rows.select(F.lit(1).alias("sign"), *SILVER_COLUMNS)))


def refresh_gold(spark: SparkSession, silver: str, gold: str) -> None:
    """Bring both gold tables up to date with the current version of silver.

    Reads only the changes since the version that gold shows; without one, all of silver.
    """
    versions = committed_versions(spark, silver)
    shown = next((i for i in reversed(range(len(versions))) if committed_versions(spark, f"{gold}/_state/{versions[i]}")), None)
    if shown == len(versions) - 1:
        return
    if shown is not None:
        state = read_table(spark, f"{gold}/_state/{versions[shown]}")
        for version in versions[shown:-1]:
            change = signed_totals.signed_totals(read_table(spark, f"{gold}/_changes/{version}"))
            state = signed_totals.merge_totals(state, change)
    else:
        state = signed_totals.signed_totals(read_table(spark, silver).withColumn("sign", F.lit(1)))
    state = materialize(state, "gold-state")
    replace_table(signed_totals.customer_summary(state), f"{gold}/{CUSTOMER_TABLE}")
    replace_table(signed_totals.currency_summary(state), f"{gold}/{CURRENCY_TABLE}")
    replace_table(state, f"{gold}/_state/{versions[-1]}")
