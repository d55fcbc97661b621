"""Erasing customers from a lake that goes on being refreshed; tables in another format."""

from __future__ import annotations

import pytest

from ledgerline.operators import records, summaries
from ledgerline.plans import erasure, lake_jobs
from ledgerline.plans import lake as stages
from ledgerline.schemas import SILVER, TRANSACTION_SCHEMA_JSON
from ledgerline.sources.tables import current_location
from ledgerline.sources.topic import Topic, place_messages, publish, topic_ends


def _publish(spark, topic, customers):
    rows = [(f"t{i}", c, float(i), "USD", 1_700_000_000_000 + i) for i, c in customers]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id int, amount double, currency string, timestamp long")
    values = records.encode_records(df, TRANSACTION_SCHEMA_JSON, 1).select("value")
    values = values.unionByName(spark.createDataFrame([(b"\\0",), (None,)], "value binary"))  # made up: not decodable
    publish(place_messages(values, topic_ends(spark, topic)), topic)


def _ids(df):
    return sorted((r.transaction_id or "", r.customer_id if r.customer_id is not None else -1) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_erased_rows_stay_away_and_others_come_once(spark, tmp_path, fmt):
    topic, lake = Topic(path=str(tmp_path / "topic")), stages.Lake(str(tmp_path / "lake"), fmt)
    # Customer 5 has all last messages, so the ends of the partitions are erased.
    messages = [(i, i % 5) for i in range(40)] + [(i, 5) for i in range(40, 80)]
    _publish(spark, topic, messages)
    existing = spark.createDataFrame([("old1", 5, 1.0, "USD", 1, None), ("old2", None, 1.0, "USD", 1, None)], SILVER)
    stages.adopt_silver(spark, lake, existing)

    def check(want):
        assert _ids(stages.read_silver(spark, lake)) == sorted(want)
        gold = {r.customer_id: r.transaction_count for r in stages.read_gold_customer(spark, lake).collect()}
        known = summaries.spending_by_customer(stages.read_silver(spark, lake)).collect()
        assert gold == {r.customer_id: r.transaction_count for r in known}

    def erase(*customers):
        requests = spark.createDataFrame([(c,) for c in customers], "customer_id int")
        got = erasure.erase_customers(spark, topic, lake, TRANSACTION_SCHEMA_JSON, requests)
        return {r.table_name: (r.rows_before, r.rows_erased, r.rows_after) for r in got.collect()}

    broken = [("", -1)] * 2
    want = [("old2", -1)] + [(f"t{i}", c) for i, c in messages if c != 5] + broken
    assert erase(5) == {"bronze": (82, 40, 42), "silver": (84, 41, 43)}
    check(want)
    assert erase(5) == {"bronze": (42, 0, 42), "silver": (43, 0, 43)}
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    check(want)

    later = [(i, i % 7) for i in range(100, 130)]
    _publish(spark, topic, later)
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    want += [(f"t{i}", c) for i, c in later] + broken
    check(want)
    erase(1, 2)
    want = [x for x in want if x[1] not in (1, 2)]
    check(want)
    stages.rebuild_silver(spark, lake, TRANSACTION_SCHEMA_JSON)
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    check(want)
    assert stages.read_bronze(spark, lake).count() == len(want) - 1  # all but the adopted row
    assert stages.read_quarantine(spark, lake).count() == len(broken) * 2
    old = erasure.superseded(spark, lake)
    assert lake.bronze in old and not any(current_location(spark, lake.silver_root) == f for f in old)


def test_an_erasure_that_breaks_off_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    topic, lake = Topic(path=str(tmp_path / "topic")), stages.Lake(str(tmp_path / "lake"))
    _publish(spark, topic, [(i, i % 3) for i in range(30)])
    requests = spark.createDataFrame([(1,)], "customer_id int")
    with monkeypatch.context() as m:
        m.setattr(erasure, "_rewrite_silver", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_customers(spark, topic, lake, TRANSACTION_SCHEMA_JSON, requests)
    _publish(spark, topic, [(50, 2)])
    stages.refresh(spark, topic, lake, TRANSACTION_SCHEMA_JSON)
    assert stages.read_silver(spark, lake).count() == 30 + 2 + 1 + 2
    erasure.erase_customers(spark, topic, lake, TRANSACTION_SCHEMA_JSON, requests)
    assert stages.read_silver(spark, lake).count() == 20 + 2 + 1 + 2
    assert stages.read_bronze(spark, lake).count() == 20 + 2 + 1 + 2


def test_erasure_job_counts_all_rows(spark, sf_small):
    got = {r.table_name: r.asDict() for r in lake_jobs.customer_erasure(spark, sf_small).collect()}
    silver = spark.read.parquet(f"{sf_small}/refined_transactions.parquet")
    assert got["silver"]["rows_before"] == silver.count()
    assert got["silver"]["rows_erased"] == silver.where("customer_id = 500").count() > 0
    assert got["bronze"]["rows_before"] == spark.read.parquet(f"{sf_small}/topic_messages.parquet").count()
    assert got["bronze"]["rows_erased"] > 0
