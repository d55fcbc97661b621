"""Lake stages: exactly-once landing, replaced tables, catalog, refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ledgerline.operators import records
from ledgerline.plans import lake as stages
from ledgerline.schemas import ENVELOPE, SILVER, TRANSACTION_SCHEMA_JSON
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table, replace_table
from ledgerline.sources.topic import Topic, publish

T0 = dt.datetime(2026, 1, 1)


def _transactions(spark, n, start=0):
    rows = [(f"t{i}", i % 7, float(i), "USD", 1_700_000_000_000 + i) for i in range(start, start + n)]
    return spark.createDataFrame(rows, "transaction_id string, customer_id int, amount double, "
                                       "currency string, timestamp long")


def _publish(spark, topic, n, start=0):
    encoded = records.encode_records(_transactions(spark, n, start), TRANSACTION_SCHEMA_JSON, 1)
    publish(encoded.select("value").repartition(3), topic)


def test_bronze_lands_each_message_once_across_stops_and_reruns(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    lake = stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, 30)
    stages.land_bronze(spark, topic, lake, max_batches=1, max_files_per_trigger=1)
    stages.land_bronze(spark, topic, lake, max_files_per_trigger=1)
    stages.land_bronze(spark, topic, lake)  # idle
    _publish(spark, topic, 20, start=30)
    stages.land_bronze(spark, topic, lake, max_files_per_trigger=1)
    bronze = spark.read.schema(ENVELOPE).parquet(lake.bronze)
    assert bronze.count() == 50
    assert bronze.select("partition", "offset").distinct().count() == 50
    assert bronze.where(F.col("key").isNotNull()).count() == 0


def test_silver_refine_rerun_adds_nothing_and_rebuild_replaces(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    lake = stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, 12)
    stages.land_bronze(spark, topic, lake)
    first = stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    assert stages.read_silver(spark, lake).count() == 12
    rebuilt = stages.rebuild_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    assert rebuilt != first and stages.read_silver(spark, lake).count() == 12
    _publish(spark, topic, 5, start=12)
    stages.land_bronze(spark, topic, lake)
    stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    silver = stages.read_silver(spark, lake)
    assert silver.count() == 17
    assert silver.select("transaction_id").distinct().count() == 17


def test_missing_schema_stops_the_refresh_before_gold(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    lake = stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, 4)
    with pytest.raises(ValueError):
        stages.refresh(spark, topic, lake, None)
    assert not (tmp_path / "lake" / "gold").exists()


def test_replaced_table_keeps_previous_version_when_a_write_fails(spark, tmp_path):
    path = str(tmp_path / "gold")
    replace_table(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    failing = spark.range(3).select(
        F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("z"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        replace_table(failing, path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a")]
    replace_table(spark.createDataFrame([(2.5,)], "w double"), path)
    back = read_table(spark, path)
    assert back.columns == ["w"] and back.count() == 1


def test_catalog_registration_is_replaced_not_duplicated(spark, tmp_path):
    lake = stages.Lake(str(tmp_path / "lake"))
    silver = spark.createDataFrame(
        [("a", 1, 1.0, "USD", 1, None), ("b", 1, 2.0, "EUR", 1, None), (None, None, None, None, None, None)],
        SILVER)
    stages.refresh_gold(silver, lake)
    stages.register_gold(spark, lake)
    stages.refresh_gold(silver.limit(1), lake)
    names = stages.register_gold(spark, lake)
    tables = [t.name for t in spark.catalog.listTables() if t.name in names]
    assert sorted(tables) == sorted(names)
    assert spark.sql("SELECT * FROM customer_spending_summary").count() == 1
    summary = {r.table_name: (list(r.column_names), r.row_count)
               for r in catalog.registered_summary(spark, names).collect()}
    assert summary["currency_stats"] == (["currency", "total_volume", "total_count"], 1)


def test_quarantine_stage_lands_each_undecodable_message_once(spark, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    lake = stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, 6)
    # Made-up broken messages for the test: null, header only, cut short.
    bad = spark.createDataFrame([(None,), (bytes.fromhex("0000000001"),), (bytes.fromhex("0000000001047431"),)],
                                "value binary")
    publish(bad, topic)
    stages.land_bronze(spark, topic, lake)
    stages.quarantine_undecodable(spark, lake, TRANSACTION_SCHEMA_JSON)
    stages.quarantine_undecodable(spark, lake, TRANSACTION_SCHEMA_JSON)  # idle rerun
    got = sorted(r.reason for r in stages.read_quarantine(spark, lake).collect())
    assert got == ["null_value", "too_short", "undecodable"]
