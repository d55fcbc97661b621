"""Missing offsets, late rows, retention and registration, against small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import landings, profiles
from ledgerline.plans import lake_jobs
from ledgerline.schemas import SILVER
from ledgerline.sources.catalog import register_table
from ledgerline.sources.tables import replace_table

T0 = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_missing_offsets_within_and_between_blocks(spark):
    rows = [("t", 0, o, _at(o)) for o in (2, 3, 3, 7, 8, 40)] + [("t", 0, 7, _at(1)), ("t", 1, 5, _at(0)), ("u", 0, 1, _at(0))]
    landed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, landed_at timestamp")
    for bits in (2, 20):
        found = landings.missing_offsets(landed, bits).select("topic", "partition", "first_missing", "last_missing",
                                                              F.unix_seconds("passed_at") - int(T0.timestamp()))
        assert sorted(map(tuple, found.collect())) == [("t", 0, 4, 6, 1), ("t", 0, 9, 39, 40)]


def test_late_rows_count_lags_over_the_allowance(spark):
    rows = [(_at(4000), "USD", _at(400)), (_at(4000), "USD", _at(399)), (_at(0), "USD", _at(5)),
            (_at(0), None, _at(-1)), (_at(0), "USD", None)]
    landed = spark.createDataFrame(rows, "landed_at timestamp, currency string, event_timestamp timestamp")
    got = {tuple(r) for r in landings.late_rows(landed).collect()}
    assert got == {(T0.date(), "USD", 3, 1, 3_601_000_000), (T0.date(), None, 1, 0, 1_000_000)}


def _silver(spark, folder, times):
    rows = [("a", 1, 1.0, "USD", 0, t) for t in times]
    spark.createDataFrame(rows, SILVER).write.parquet(f"{folder}/refined_transactions.parquet")
    return str(folder)


def test_retention_keeps_recent_and_undated_rows(spark, tmp_path):
    days = [dt.datetime(2025, 12, d, 12, tzinfo=dt.timezone.utc) for d in (1, 1, 2)]
    out = lake_jobs.silver_retention(spark, _silver(spark, tmp_path, [*days, None]))
    assert {tuple(r) for r in out.collect()} == {
        (dt.date(2025, 12, 1), 0, 2), (dt.date(2025, 12, 2), 1, 0), (None, 1, 0)}


def test_empty_silver(spark, tmp_path):
    tables = _silver(spark, tmp_path, [])
    by_date = lake_jobs.silver_by_event_date(spark, tables)
    assert by_date.schema["event_date"].dataType.simpleString() == "date" and by_date.count() == 0
    assert tuple(profiles.duplicate_report(spark.createDataFrame([], SILVER)).first()) == (0,) * 6


def test_registered_table_takes_new_columns(spark, tmp_path):
    path = str(tmp_path / "gold")
    replace_table(spark.range(2).toDF("a"), path)
    register_table(spark, "landings_test_gold", path)
    replace_table(spark.range(3).toDF("b"), path)
    register_table(spark, "landings_test_gold", path)
    assert [r.b for r in spark.sql("SELECT b FROM landings_test_gold ORDER BY b").collect()] == [0, 1, 2]
    spark.sql("DROP TABLE landings_test_gold")


def test_replay_appends_exactly_what_is_missing(spark, tmp_path):
    from ledgerline.operators import records
    from ledgerline.plans.replay import IDENTITY, replay_missing
    from ledgerline.schemas import TRANSACTION_SCHEMA_JSON
    # Offsets around the ends of a stretch of bits; the last messages cannot be decoded.
    offsets = [0, 1, 2, 32_767, 32_768, 32_769, 65_536, 65_537, 10 ** 12]
    sent = spark.createDataFrame([(f"t{o}", 7, 1.0, "USD", o, p, o) for o in offsets for p in (0, 1)],
                                 "transaction_id string, customer_id int, amount double, currency string, timestamp long, "
                                 "partition int, offset long")
    messages = records.encode_records(sent, TRANSACTION_SCHEMA_JSON, 1).selectExpr(
        "'a' AS topic", "partition", "offset", "IF(offset < 65537, value, NULL) AS value")
    messages = messages.union(messages.selectExpr("'b'", "partition", "offset", "value").where("partition = 0"))
    silver = str(tmp_path / "silver")
    decoded = records.decode_records(messages, TRANSACTION_SCHEMA_JSON, keep=IDENTITY)
    whole = records.with_event_time(decoded.select(*IDENTITY, "record.*"))
    whole.where("topic = 'a' AND (partition = 1 OR offset IN (1, 32768))").repartition(2).write.parquet(silver)

    def rows(df):
        return sorted(map(str, df.select(*whole.columns).collect()))

    before = rows(spark.read.parquet(silver))
    # A replay that was broken off has appended some of the messages.
    whole.where("topic = 'b' AND offset < 3").write.mode("append").parquet(silver)
    added = replay_missing(spark, messages, silver, TRANSACTION_SCHEMA_JSON)
    assert added.count() == 27 - 9 - 2 - 3
    assert rows(spark.read.parquet(silver)) == rows(whole)
    assert set(before) <= set(rows(whole))
    assert replay_missing(spark, messages, silver, TRANSACTION_SCHEMA_JSON).count() == 0
