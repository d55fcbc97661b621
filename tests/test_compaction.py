"""Merging the files of bronze while stages go on reading it."""

from __future__ import annotations

import pytest

from ledgerline.operators import records
from ledgerline.plans import erasure
from ledgerline.plans import lake as stages
from ledgerline.schemas import SILVER, TRANSACTION_SCHEMA_JSON
from ledgerline.sources.topic import Topic, place_messages, publish, topic_ends


def _publish(spark, topic, ids):
    rows = [(f"t{i}", i % 5, 1.0, "USD", 1_700_000_000_000 + i) for i in ids]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id int, amount double, currency string, timestamp long")
    values = records.encode_records(df, TRANSACTION_SCHEMA_JSON, 1).select("value")
    values = values.unionByName(spark.createDataFrame([(b"\\0",)], "value binary"))  # made up: not decodable
    publish(place_messages(values, topic_ends(spark, topic)), topic)


def _ids(df):
    return sorted(r.transaction_id or "" for r in df.collect())


def _want(*runs):
    return sorted([f"t{i}" for run in runs for i in run] + [""] * len(runs))


def test_stages_read_each_message_once_across_compactions(spark, tmp_path):
    topic, lake = Topic(path=str(tmp_path / "topic")), stages.Lake(str(tmp_path / "lake"))
    runs = [range(10 * i, 10 * i + 10) for i in range(6)]
    for run in runs[:3]:
        _publish(spark, topic, run)
        stages.land_bronze(spark, topic, lake)
        if run is runs[0]:
            stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    before = stages.read_bronze(spark, lake)
    files, rows = len(before.inputFiles()), sorted(map(tuple, before.collect()))
    _publish(spark, topic, runs[3])  # not landed yet
    stages.compact_bronze(spark, topic, lake)
    after = stages.read_bronze(spark, lake)
    assert len(after.inputFiles()) == 1 < files and set(rows) < set(map(tuple, after.collect()))
    assert sorted(map(tuple, before.collect())) == rows  # a reader that had begun still sees every row
    _publish(spark, topic, runs[4])
    stages.land_bronze(spark, topic, lake)
    stages.compact_bronze(spark, topic, lake)  # again, with silver two rewrites behind
    for _ in range(2):
        stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
        stages.quarantine_undecodable(spark, lake, TRANSACTION_SCHEMA_JSON)
        assert _ids(stages.read_silver(spark, lake)) == _want(*runs[:5])
        assert stages.read_quarantine(spark, lake).count() == 5
    _publish(spark, topic, runs[5])
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    assert _ids(stages.read_silver(spark, lake)) == _want(*runs)
    stages.rebuild_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    assert _ids(stages.read_silver(spark, lake)) == _want(*runs)


def test_a_failed_compaction_leaves_bronze_as_it_was(spark, tmp_path, monkeypatch):
    topic, lake = Topic(path=str(tmp_path / "topic")), stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, range(10))
    with monkeypatch.context() as m:
        m.setattr(stages, "commit_generation", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stages.compact_bronze(spark, topic, lake)
    assert stages.read_bronze(spark, lake).count() == 11
    stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    stages.compact_bronze(spark, topic, lake)
    stages.refine_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    assert _ids(stages.read_silver(spark, lake)) == _want(range(10))


def test_erasing_only_adopted_rows_repeats_no_message(spark, tmp_path):
    topic, lake = Topic(path=str(tmp_path / "topic")), stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, range(10))
    stages.adopt_silver(spark, lake, spark.createDataFrame([("old", 77, 1.0, "USD", 1, None)], SILVER))
    requests = spark.createDataFrame([(77,)], "customer_id int")
    erasure.erase_customers(spark, topic, lake, TRANSACTION_SCHEMA_JSON, requests)
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    assert _ids(stages.read_silver(spark, lake)) == _want(range(10))
