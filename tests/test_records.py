"""Record operators on Spark: framing, decoding, flattening, event time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date
from ledgerline.operators import records
from ledgerline.schemas import ENVELOPE, TRANSACTION_SCHEMA_JSON

BODY = bytes.fromhex("047431ca01000000000000294006555344f6d18fa59863")
UTC = dt.timezone.utc


def _messages(spark, values):
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(None, v, "payments.transactions", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_refine_gives_one_row_per_message(spark):
    # One valid message and three broken ones, made up for this test.
    values = [bytes.fromhex("0000000001") + BODY, None, b"\x00\x00", bytes.fromhex("0000000001")]
    silver = records.refine(_messages(spark, values), TRANSACTION_SCHEMA_JSON)
    rows = silver.collect()
    assert len(rows) == 4
    first = rows[0].asDict()
    assert first["transaction_id"] == "t1" and first["customer_id"] == 101
    assert first["event_timestamp"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    for r in rows[1:]:
        assert all(v is None for v in r)


def test_strip_header_cases(spark):
    df = _messages(spark, [None, b"\x00\x01\x02", b"\x00\x00\x00\x00\x01", b"\x00\x00\x00\x00\x01ab"])
    out = [r.payload for r in records.strip_headers(df).orderBy("offset").collect()]
    assert out == [None, bytearray(b""), bytearray(b""), bytearray(b"ab")]


@pytest.mark.parametrize("value, expected", [
    (1704067200123, dt.datetime(2024, 1, 1, 0, 0, 0, 123000)),
    (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999000)),
    (1772323200, dt.datetime(1970, 1, 21, 12, 18, 43, 200000)),
    (None, None),
    (2 ** 63 - 1, None),
])
def test_event_time_in_milliseconds(spark, value, expected):
    df = spark.createDataFrame([(value,)], "timestamp long")
    got = records.with_event_time(df).first()["event_timestamp"]
    assert (got.replace(tzinfo=None) if got else None) == expected


def test_event_time_in_seconds(spark):
    df = spark.createDataFrame([(1772323200,)], "timestamp long")
    got = records.with_event_time(df, unit="s").first()["event_timestamp"]
    assert got.replace(tzinfo=None) == dt.datetime(2026, 3, 1)


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1704067200123,)], "ms long").select(
            F.timestamp_millis("ms").alias("ts"))
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encode_then_decode_on_spark(spark):
    rows = [("a", 1, 2.5, "USD", 10), ("", -7, float("nan"), "", -1), ("b", None, 1.0, "EUR", 2)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id int, amount double, "
                                     "currency string, timestamp long")
    encoded = records.encode_records(df, TRANSACTION_SCHEMA_JSON, 1)
    decoded = records.flatten_record(records.decode_records(encoded, TRANSACTION_SCHEMA_JSON, keep=[]))
    got = decoded.collect()
    assert tuple(got[0]) == rows[0]
    assert got[1][0] == "" and got[1][2] != got[1][2]  # NaN survives
    assert all(v is None for v in got[2])  # a null field gives a null value


def test_missing_schema_fails_before_reading(spark):
    with pytest.raises(ValueError):
        records.refine(_messages(spark, [None]), None)
