"""Jobs without SQL, checked against a plain-Python decoder and round trips."""

from __future__ import annotations

import json
import math
import os
import struct

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import lake_jobs, topic_jobs

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class _Short(Exception):
    pass


def _varint(buf, pos):
    """A zigzag varint of at most 10 bytes, read one byte at a time."""
    acc, shift = 0, 0
    for i in range(10):
        if pos + i >= len(buf):
            raise _Short
        b = buf[pos + i]
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            acc &= (1 << 64) - 1
            return (acc >> 1) ^ -(acc & 1), pos + i + 1
    raise _Short


def py_decode(value, fields):
    """Independent per-byte decoder: the record after the 5-byte header, or None."""
    if value is None:
        return None
    buf, pos, out = bytes(value), 5, []
    try:
        for name, kind in fields:
            if kind == "nullable_string":
                branch, pos = _varint(buf, pos)
                if branch == 0:
                    out.append(None)
                    continue
                if branch != 1:
                    raise _Short
                kind = "string"
            if kind == "string":
                n, pos = _varint(buf, pos)
                if n < 0 or pos + n > len(buf):
                    raise _Short
                out.append(buf[pos:pos + n].decode("utf-8"))
                pos += n
            elif kind in ("int", "long"):
                v, pos = _varint(buf, pos)
                if kind == "int" and not INT_MIN <= v <= INT_MAX:
                    raise _Short
                out.append(v)
            else:
                if pos + 8 > len(buf):
                    raise _Short
                out.append(struct.unpack("<d", buf[pos:pos + 8])[0])
                pos += 8
    except (_Short, UnicodeDecodeError):
        return None
    return tuple(out)


def _fields(schema_json):
    kinds = {"string": "string", "int": "int", "long": "long", "double": "double"}
    out = []
    for f in json.loads(schema_json)["fields"]:
        t = f["type"]
        out.append((f["name"], kinds[t] if isinstance(t, str) else "nullable_string"))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (x == y or (math.isnan(x) and math.isnan(y))):
                return False
        elif x != y:
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    """The smallest scale, and the copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def sf_small(tables):
    return tables


@pytest.fixture(scope="module")
def messages(sf_small):
    return pq.read_table(os.path.join(sf_small, "topic_messages.parquet")).to_pylist()


@pytest.fixture(scope="module")
def registry(sf_small):
    rows = pq.read_table(os.path.join(sf_small, "schema_versions.parquet")).to_pylist()
    return {r["schema_id"]: r["schema_json"] for r in rows}, {r["version"]: r["schema_json"] for r in rows}


def test_decode_records_matches_plain_decoder(spark, sf_small, messages, registry):
    v1 = _fields(registry[1][1])
    got = {(r.partition, r.offset): (tuple(r.record) if r.record else None)
           for r in topic_jobs.decode_records_job(spark, sf_small).collect()}
    assert len(got) == len(messages)
    for m in messages:
        assert _same(got[(m["partition"], m["offset"])], py_decode(m["value"], v1)), m["offset"]


def test_writer_schema_decoding_matches_plain_decoder(spark, sf_small, messages, registry):
    by_id, by_version = registry
    target = _fields(by_version[3])
    got = {(r.partition, r.offset): tuple(r)[3:] for r in
           topic_jobs.decode_with_writer_schema(spark, sf_small).collect()}
    for m in messages:
        v = m["value"]
        sid = int.from_bytes(v[1:5], "big") if v is not None and len(v) >= 5 else None
        want = None
        if sid is not None and v[0] == 0 and sid in by_id:
            rec = py_decode(v, _fields(by_id[sid]))
            if rec is not None:
                names = [n for n, _ in _fields(by_id[sid])]
                full = dict(zip(names, rec))
                want = tuple(full.get(n, "completed" if n == "status" else None) for n, _ in target)
        row = got[(m["partition"], m["offset"])]
        assert row[0] == sid
        assert _same(None if all(x is None for x in row[1:]) else row[1:], want), m["offset"]


def test_quarantine_and_reconciliation(spark, sf_small, messages, registry):
    v1 = _fields(registry[1][1])
    bad = {(r.partition, r.offset): r.reason for r in lake_jobs.undecodable_quarantine(spark, sf_small).collect()}
    for m in messages:
        v, key = m["value"], (m["partition"], m["offset"])
        if v is None:
            assert bad[key] == "null_value"
        elif len(v) <= 5:
            assert bad[key] == "too_short"
        elif py_decode(v, v1) is None:
            assert bad[key] == "undecodable"
        else:
            assert key not in bad
    rec = topic_jobs.stage_reconciliation(spark, sf_small).first()
    decoded = [py_decode(m["value"], v1) for m in messages]
    assert rec.bronze_rows == rec.silver_rows == len(messages)
    assert rec.undecodable_rows == sum(d is None for d in decoded)
    assert rec.counted_ids == rec.customer_total == rec.currency_total
    assert rec.balanced


def test_lateness_buckets_add_up(spark, sf_small, messages, registry):
    v1 = _fields(registry[1][1])
    rows = topic_jobs.message_lateness_profile(spark, sf_small).collect()
    decoded = sum(1 for m in messages if (py_decode(m["value"], v1) or (None,) * 5)[4] is not None)
    assert sum(r.decoded for r in rows) == decoded
    for r in rows:
        assert r.future + r.lag_under_1m + r.lag_1m_1h + r.lag_1h_1d + r.lag_over_1d == r.decoded


def test_published_topic_decodes_to_complete_silver_rows(spark, sf_small):
    v1 = _fields(topic_jobs.TRANSACTION_SCHEMA_JSON)
    published = lake_jobs.publish_topic(spark, sf_small).collect()
    silver = pq.read_table(os.path.join(sf_small, "refined_transactions.parquet")).to_pylist()
    complete = [tuple(r[n] for n, _ in v1) for r in silver if all(r[n] is not None for n, _ in v1)]
    assert len(published) == len(complete)
    assert all(r.key is None and r.topic == "payments.transactions" for r in published)
    got = sorted(repr(py_decode(r.value, v1)) for r in published)
    assert got == sorted(repr(t) for t in complete)


def test_refine_and_rebuild_equal_the_batch_decode(spark, sf_small):
    expected = topic_jobs.load_topic_silver(spark, sf_small)
    for job in (lake_jobs.silver_refine, lake_jobs.silver_rebuild):
        got = job(spark, sf_small)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_upsert_and_incremental_gold(spark, sf_small, messages, registry):
    v1 = _fields(registry[1][1])
    silver = pq.read_table(os.path.join(sf_small, "refined_transactions.parquet")).to_pylist()

    def order(r):
        a = r["amount"]
        return (r["timestamp"] is None, r["timestamp"] or 0, a is None,
                a is not None and math.isnan(a), a if a is not None and not math.isnan(a) else 0.0,
                r["currency"] is None, r["currency"] or "", r["customer_id"] is None, r["customer_id"] or 0)
    merged = {}
    for r in sorted((r for r in silver if r["transaction_id"] is not None), key=order, reverse=True):
        merged[r["transaction_id"]] = r["amount"]
    latest = {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        rec = py_decode(m["value"], v1)
        if rec is not None:
            latest[rec[0]] = rec[2]
    merged.update(latest)
    got = {r.transaction_id: r.amount for r in lake_jobs.silver_upsert_by_transaction(spark, sf_small).collect()}
    assert got.keys() == merged.keys()
    assert all(_same((got[k],), (merged[k],)) for k in got)

    gold = {r.customer_id: (r.total_spent, r.transaction_count)
            for r in lake_jobs.gold_incremental_merge(spark, sf_small).collect()}
    decoded = [py_decode(m["value"], v1) for m in messages]
    totals = {}
    rows = [(r["customer_id"], r["amount"], r["transaction_id"]) for r in silver]
    rows += [(d[1], d[2], d[0]) if d else (None, None, None) for d in decoded]
    for c, a, t in rows:
        s, n = totals.get(c, (None, 0))
        totals[c] = (s if a is None else (a if s is None else s + a), n + (t is not None))
    assert gold.keys() == totals.keys()
    for c, (s, n) in totals.items():
        gs, gn = gold[c]
        assert gn == n
        assert (gs is None and s is None) or math.isclose(gs, s, rel_tol=1e-9) or (
            math.isnan(gs) and math.isnan(s))


def test_watermarked_windows_are_final_hourly_totals(spark, sf_small):
    final = {(r.window_start, r.currency): (r.total_volume, r.total_count)
             for r in lake_jobs.watermarked_hourly_volume(spark, sf_small).collect()}
    full = {(r.window_start, r.currency): (r.total_volume, r.total_count)
            for r in lake_jobs.hourly_currency_volume_stream(spark, sf_small).collect()}
    assert final and set(final) <= set(full)
    for k, (v, n) in final.items():
        assert n == full[k][1]


def test_date_partitioned_silver_prunes_to_one_date(spark, sf_small):
    from pyspark.sql import functions as F
    table = lake_jobs.silver_by_event_date(spark, sf_small)
    some_date = table.where(F.col("event_date").isNotNull()).select("event_date").first()[0]
    one_day = table.where(F.col("event_date") == F.lit(some_date))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = one_day._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(event_date" in plan and "(event_date" in plan
    silver = pq.read_table(os.path.join(sf_small, "refined_transactions.parquet")).to_pylist()
    expected = sum(1 for r in silver if r["event_timestamp"] is not None
                   and r["event_timestamp"].astimezone(__import__("datetime").timezone.utc).date() == some_date)
    assert one_day.count() == expected
    assert table.count() == len(silver)


def test_topic_refresh_summarises_the_decoded_topic(spark, sf_small):
    from ledgerline.operators import summaries
    got = {r.customer_id: (r.transaction_count,) for r in lake_jobs.topic_refresh(spark, sf_small).collect()}
    want = {r.customer_id: (r.transaction_count,) for r in
            summaries.spending_by_customer(topic_jobs.load_topic_silver(spark, sf_small)).collect()}
    assert got == want
