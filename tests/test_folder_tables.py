"""Topic and stream jobs on tables stored as one file and as a folder of part files."""

from __future__ import annotations

import os

from ledgerline.plans import lake_jobs, topic_jobs


def test_folders_give_the_same_results_as_single_files(spark, sf_small, tmp_path):
    for name in ("topic_messages", "refined_transactions", "schema_versions"):
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (topic_jobs.read_topic, lake_jobs.silver_refine, lake_jobs.hourly_currency_volume_stream):
        one, parts = job(spark, sf_small), job(spark, str(tmp_path))
        assert one.count() == parts.count() > 0
