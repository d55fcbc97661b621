"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from ledgerline.operators import dedup, records, sequences, summaries
from ledgerline.plans import silver_jobs, topic_jobs
from ledgerline.schemas import TRANSACTION_SCHEMA_JSON


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_customer_summary_is_one_partial_aggregation_over_pruned_columns(spark, sf_small):
    plan = _plan(silver_jobs.customer_spending(spark, sf_small))
    assert "partial_sum" in plan and "partial_count" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<transaction_id:string,customer_id:int,amount:double>"


def test_refine_decodes_each_message_once_and_reads_only_the_value(spark, sf_small):
    silver = records.refine(topic_jobs.load_messages(spark, sf_small), TRANSACTION_SCHEMA_JSON)
    plan = _plan(silver)
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan
    assert re.search(r"ReadSchema: struct<value:binary>", plan)


def test_both_gold_summaries_come_from_one_scan(spark, sf_small):
    plan = _plan(summaries.gold_summaries(silver_jobs.load_silver(spark, sf_small)))
    assert _scans(plan) == 1 and "Expand" in plan


def test_one_row_per_id_is_an_aggregate_not_a_window(spark, sf_small):
    plan = _plan(dedup.first_per_id(silver_jobs.load_silver(spark, sf_small)))
    assert "Window" not in plan and "partial_min" in plan


def test_sequences_window_by_customer_and_bucket(spark, sf_small):
    silver = silver_jobs.load_silver(spark, sf_small)
    plan = _plan(sequences.running_total(silver, hot_rows=None))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows, plan
    # The window over all rows is partitioned by customer and bucket; only the
    # small per-bucket summary is windowed by customer alone.
    assert any("_bucket" in w for w in windows)


def test_reconciliation_decodes_once(spark, sf_small):
    plan = _plan(topic_jobs.stage_reconciliation(spark, sf_small))
    assert plan.count("MapInArrow") == 1
