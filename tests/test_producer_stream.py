"""The incremental producer: state across runs, quarantine, idempotent publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import records
from ledgerline.schemas import OFFER, TRANSACTION_SCHEMA_JSON
from ledgerline.sources.topic import Topic, read_topic
from ledgerline.streaming.producer import run_producer

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _offer(tid, user, minutes, amount=10.0):
    return (tid, user, amount, "USD", 1767225600 + minutes * 60, "web_pos", "completed",
            T0 + dt.timedelta(minutes=minutes))


def test_producer_keeps_seen_ids_across_runs(spark, tmp_path):
    src, work = str(tmp_path / "offers"), str(tmp_path / "work")
    topic = Topic(path=str(tmp_path / "topic"))

    def land(rows):
        spark.createDataFrame(rows, OFFER).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(OFFER).option("maxFilesPerTrigger", 1).parquet(src)
        run_producer(stream, topic, work, TRANSACTION_SCHEMA_JSON)

    land([_offer("a", "user-1", 0), _offer("b", "guest", 1), _offer("a", "user-1", 30)])
    run()
    land([_offer("a", "user-1", 50), _offer("a", "user-1", 61), _offer("c", "user-3", 62)])
    run()
    run()  # nothing new: publishes nothing

    messages = read_topic(spark, topic)
    decoded = records.flatten_record(records.decode_records(messages, TRANSACTION_SCHEMA_JSON, keep=[]))
    got = sorted((r.transaction_id, r.timestamp) for r in decoded.collect())
    assert got == [("a", 1767225600000), ("a", (1767225600 + 61 * 60) * 1000),
                   ("c", (1767225600 + 62 * 60) * 1000)]
    assert messages.select("partition", "offset").distinct().count() == 3
    report = spark.read.parquet(f"{work}/report").orderBy("batch_id").collect()
    assert [(r.offered, r.invalid, r.sent, r.duplicates_blocked) for r in report] == [(3, 1, 1, 1), (3, 0, 2, 1)]
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert [r.reason for r in quarantined.collect()] == ["customer_id"]
    assert quarantined.where(F.col("transaction_id") == "b").count() == 1


def test_batch_publishing_continues_offsets_without_rescanning(spark, tmp_path):
    from ledgerline.sources.topic import publish
    topic = Topic(path=str(tmp_path / "topic"))
    values = spark.createDataFrame([(bytes([i]),) for i in range(5)], "value binary").repartition(2)
    nxt = publish(values, topic, batch_id=0)
    nxt2 = publish(values, topic, batch_id=1, base_offset=nxt)
    again = publish(values, topic, batch_id=1, base_offset=nxt)  # a retried batch replaces its output
    assert again == nxt2
    offsets = [r.offset for r in read_topic(spark, topic).collect()]
    assert len(offsets) == 10 and len(set(offsets)) == 10
    first = spark.read.parquet(topic.path).where("batch_id = 0").agg(F.max("offset")).first()[0]
    second = spark.read.parquet(topic.path).where("batch_id = 1").agg(F.min("offset")).first()[0]
    assert first < nxt <= second


def test_receipts_name_the_place_of_each_message(spark, tmp_path):
    from ledgerline.streaming.producer import deliveries, read_receipts
    src, work = str(tmp_path / "offers"), str(tmp_path / "work")
    topic = Topic(path=str(tmp_path / "topic"))
    for lo, hi in ((0, 60), (60, 61), (61, 200)):
        rows = [_offer(f"t{i}", f"user-{i}" if i % 9 else "guest", i) for i in range(lo, hi)]
        spark.createDataFrame(rows + rows[:3], OFFER).repartition(3).write.mode("append").parquet(src)
        run_producer(spark.readStream.schema(OFFER).parquet(src), topic, work, TRANSACTION_SCHEMA_JSON)

    assert read_receipts(spark, work).columns == ["transaction_id", "offered_at", "topic", "partition", "offset"]
    receipts = {(r.partition, r.offset): (r.transaction_id, r.offered_at) for r in read_receipts(spark, work).collect()}
    assert sorted(t for t, _ in receipts.values()) == sorted(f"t{i}" for i in range(200) if i % 9)
    found = records.decode_records(read_topic(spark, topic), TRANSACTION_SCHEMA_JSON, keep=["partition", "offset"])
    assert {(r.partition, r.offset): r.record.transaction_id for r in found.collect()} == \
        {place: t for place, (t, _) in receipts.items()}
    taken = {r.partition: r.messages for r in deliveries(spark, work).collect()}
    assert len(taken) > 1
    for partition, n in taken.items():  # no gaps
        assert sorted(o for p, o in receipts if p == partition) == list(range(n))


def test_a_batch_that_failed_after_publishing_gives_the_same_receipts(spark, tmp_path, monkeypatch):
    import pytest
    from ledgerline.streaming import producer
    src, work = str(tmp_path / "offers"), str(tmp_path / "work")
    topic = Topic(path=str(tmp_path / "topic"))
    spark.createDataFrame([_offer(f"t{i}", "user-1", i) for i in range(50)], OFFER).write.parquet(src)

    def run():
        run_producer(spark.readStream.schema(OFFER).parquet(src), topic, work, TRANSACTION_SCHEMA_JSON)

    def broken(self, *args):
        raise RuntimeError("lost the executor")

    with monkeypatch.context() as m:
        m.setattr(producer.AdmissionLog, "add", broken)
        with pytest.raises(Exception):
            run()
    before = sorted(map(tuple, producer.read_receipts(spark, work).collect()))
    assert len(before) == 50 and read_topic(spark, topic).count() == 50
    run()
    assert sorted(map(tuple, producer.read_receipts(spark, work).collect())) == before
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 50
    assert read_topic(spark, topic).count() == 50


def test_numbering_continues_an_existing_topic(spark, tmp_path):
    from ledgerline.sources.topic import place_messages, publish, topic_ends
    topic = Topic(path=str(tmp_path / "topic"))
    messages = spark.createDataFrame([(bytes([i % 5]), i) for i in range(300)], "value binary, n int")
    for _ in range(2):
        publish(place_messages(messages, topic_ends(spark, topic)), topic)
    for part in range(12):
        offsets = sorted(r.offset for r in read_topic(spark, topic).where(F.col("partition") == part).collect())
        assert offsets == list(range(len(offsets))) and len(offsets) > 2
