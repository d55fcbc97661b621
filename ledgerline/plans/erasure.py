"""Erase customers from every layer of a lake, on their request.

Bronze and silver are written and read by streams, whose logs name each file,
so files cannot simply be rewritten under them.  Instead the rows that stay are
copied into a new generation of each table.  The topic still holds the erased
messages, so the new bronze notes where each topic partition had ended and takes
only what lies behind; the new silver starts with an empty stream over the new
bronze.  So later refreshes go on as before and bring nothing back.

Each table changes by one marker file.  An erasure that breaks off leaves tables
that are whole and can be refreshed, and is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import records
from ledgerline.plans import lake as stages
from ledgerline.plans.lake import ADOPTED, KEPT, Lake
from ledgerline.schemas import ENVELOPE_COLUMNS, SILVER
from ledgerline.sources.tables import children, committed_versions
from ledgerline.sources.topic import Topic


def _without(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of other customers; rows without one stay."""
    return rows.join(customers.select("customer_id").distinct(), "customer_id", "left_anti")


def _rewrite_bronze(spark: SparkSession, lake: Lake, schema_json: str, customers: DataFrame) -> tuple[int, int]:
    bronze = stages.read_bronze(spark, lake)
    decoded = records.decode_records(bronze, schema_json, keep=ENVELOPE_COLUMNS)
    stay = _without(decoded.withColumn("customer_id", F.col("record.customer_id")), customers)
    before, after = bronze.count(), stay.count()
    if before == after:
        return before, after  # nothing to erase: the table stays as it is
    stages.rewrite_bronze(spark, lake, stay)
    return before, after


def _rewrite_silver(spark: SparkSession, lake: Lake, schema_json: str, customers: DataFrame) -> tuple[int, int]:
    silver = stages.read_silver(spark, lake)
    before, after = silver.count(), _without(silver, customers).count()
    if before == after:
        return before, after
    previous, generation = stages.silver_generation(spark, lake), stages.new_generation(spark, lake)
    parts = {ADOPTED: [], KEPT: []}
    for part in children(spark, f"{lake.silver_root}/{previous}"):
        rows = stages.read_part(spark, lake, f"{lake.silver_root}/{previous}/{part}", SILVER)
        parts[ADOPTED if part == ADOPTED else KEPT].append(_without(rows, customers).select(*SILVER.fieldNames()))
    for part, frames in parts.items():
        for rows in frames:
            rows.write.mode("append").format(lake.fmt).save(f"{lake.silver_root}/{generation}/{part}")
    stages.mark_refined(spark, lake, schema_json, generation)  # bronze may not have changed
    stages.commit_generation(spark, lake.silver_root, generation)
    return before, after


def erase_customers(spark: SparkSession, topic: Topic, lake: Lake, schema_json: str, customers: DataFrame) -> DataFrame:
    """Remove all rows of ``customers`` (``customer_id``) from bronze and silver, and recompute gold.

    First lands and refines what is new in the topic, so that nothing is caught
    between the tables.  Returns ``table_name``, ``rows_before``, ``rows_erased``
    and ``rows_after``.  The files with the erased rows stay on disk, where
    running queries may need them, until they are deleted: see :func:`superseded`.
    """
    stages.land_bronze(spark, topic, lake)
    stages.refine_silver(spark, lake, schema_json)
    stages.quarantine_undecodable(spark, lake, schema_json)
    counts = {"bronze": _rewrite_bronze(spark, lake, schema_json, customers),
              "silver": _rewrite_silver(spark, lake, schema_json, customers)}
    stages.refresh_gold(stages.read_silver(spark, lake), lake)
    return spark.createDataFrame(
        [(name, before, before - after, after) for name, (before, after) in counts.items()],
        "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


def superseded(spark: SparkSession, lake: Lake) -> list[str]:
    """Folders of a lake that hold only earlier versions of its tables.

    To finish an erasure, delete them once no query reads them any more.  After a
    compaction, first run the stages that read bronze.
    """
    folders = []
    for root in (lake.bronze_rewritten, lake.silver_root, lake.gold_customer, lake.gold_currency):
        current = committed_versions(spark, root)[-1:]
        folders += [f"{root}/{name}" for name in children(spark, root) if name[0] in "gv" and name not in current]
    return ([lake.bronze] if stages.bronze_generation(spark, lake) else []) + folders
