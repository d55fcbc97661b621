"""Deduplication operators against hand cases and a brute-force model."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators import dedup
from ledgerline.streaming.dedup_state import dedup_ttl_stream
from ledgerline.streaming.runner import run_to_table

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DDL = "k string, t timestamp, v double"


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def _secs(t):
    """Seconds after BASE of a collected timestamp (naive values are UTC here)."""
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return int((t - BASE).total_seconds())


def brute_force(rows, ttl):
    """Admitted rows of (key, seconds, value), sorted by key, time, value (nulls first)."""
    def order(r):
        return (r[1], r[2] is not None, r[2] if r[2] is not None else 0.0)
    admitted = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, group in by_key.items():
        if k is None:
            admitted += group
            continue
        last = None
        for r in sorted(group, key=order):
            if last is None or r[1] - last >= ttl:
                admitted.append(r)
                last = r[1]
    return admitted


def _run(spark, rows, ttl=3600):
    df = spark.createDataFrame([(k, _at(s), v) for k, s, v in rows], DDL)
    out = dedup.dedup_ttl(df, "k", "t", ttl)
    return sorted(((r.k, _secs(r.t), r.v) for r in out.collect()), key=_key)


def _key(r):
    return (r[0] is None, r[0] or "", r[1], r[2] is not None, r[2] or 0.0)


def test_blocked_repeats_do_not_extend_the_period(spark):
    rows = [("a", s, 1.0) for s in (0, 3000, 3599, 4000, 7000, 7600)]
    assert [s for _, s, _ in _run(spark, rows)] == [0, 4000, 7600]


def test_ties_null_keys_and_exact_period(spark):
    rows = [("a", 0, 2.0), ("a", 0, None), ("a", 0, 1.0), ("a", 3600, 5.0),
            (None, 0, 1.0), (None, 0, 1.0)]
    expected = [("a", 0, None), ("a", 3600, 5.0), (None, 0, 1.0), (None, 0, 1.0)]
    assert _run(spark, rows) == sorted(expected, key=_key)


def test_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):  # one key holds about a third of all rows
        k = "hot" if rng.random() < 0.34 else (None if rng.random() < 0.02 else f"k{rng.randint(0, 300)}")
        rows.append((k, rng.randint(0, 40_000), float(rng.randint(0, 3))))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")  # batches split key runs
    try:
        got = _run(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(brute_force(rows, 3600), key=_key)


def test_decisions_name_the_blocking_admission(spark):
    df = spark.createDataFrame([("a", _at(s), 1.0) for s in (0, 100, 3700, 3800)], DDL)
    out = dedup.ttl_decisions(df, "k", "t", 3600 * 1_000_000).orderBy("t").collect()
    assert [r["_admitted"] for r in out] == [True, False, True, False]
    blocked = [r["_blocked_by"] for r in out]
    assert blocked[1] == int(_at(0).timestamp() * 1_000_000)
    assert blocked[3] == int(_at(3700).timestamp() * 1_000_000)


def test_first_per_id_order(spark):
    ddl = "transaction_id string, customer_id int, amount double, currency string, timestamp long"
    rows = [("x", 1, 5.0, "B", None), ("x", 2, float("nan"), "A", 10), ("x", 3, None, "A", 10),
            ("x", 4, 7.0, "A", 10), ("x", 5, 7.0, None, 10), (None, 9, 1.0, "A", 1)]
    got = dedup.first_per_id(spark.createDataFrame(rows, ddl)).collect()
    assert [tuple(r) for r in got] == [("x", 4, 7.0, "A", 10)]


def test_first_delivery_per_value(spark):
    ts = dt.datetime(2026, 1, 1)
    ddl = "topic string, partition int, offset long, value binary, timestamp timestamp"
    rows = [("t", 1, 5, b"a", ts), ("t", 0, 9, b"a", ts), ("t", 0, 1, b"a", ts + dt.timedelta(1)),
            ("t", 2, 1, None, ts), ("t", 2, 2, None, ts), ("t", 3, 1, b"", ts), ("t", 3, 2, b"", ts)]
    got = sorted(tuple(r) for r in dedup.first_delivery_per_value(
        spark.createDataFrame(rows, ddl)).select("partition", "offset").collect())
    assert got == [(0, 9), (2, 1), (2, 2), (3, 1)]


def test_stream_keeps_state_across_a_restart(spark, tmp_path):
    rows = [("a", s, 1.0) for s in (0, 3000)] + [("a", s, 1.0) for s in (3599, 4000, 7000, 7600)]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(part):
        spark.createDataFrame([(k, _at(s), v) for k, s, v in part], DDL) \
            .coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(DDL).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_table(dedup_ttl_stream(stream, "k", "t", 3600, allowed_lateness="2 hours"), out, ckpt)

    land(rows[:2])
    run()
    land(rows[2:])
    run()
    got = sorted(_secs(r.t) for r in spark.read.schema(DDL).parquet(out).collect())
    assert got == [0, 4000, 7600]


def test_exact_repeats(spark):
    rows = [(1, float("nan")), (1, float("nan")), (None, None), (None, None), (1, 2.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    assert dedup.drop_exact_repeats(df).count() == 3


def test_hot_key_chain_path_matches_the_sorted_fold(spark):
    rng = random.Random(19)
    rows = []
    for i in range(2500):
        k = "hot" if i % 3 == 0 else ("warm" if i % 7 == 0 else f"k{rng.randint(0, 200)}")
        rows.append((k, rng.randint(0, 30_000), rng.choice([None, 1.0, 2.0])))
    rows += [("hot", 500, 1.0)] * 4 + [("hot", 20_000, None)] * 3  # exact repeats of one instant
    df = spark.createDataFrame([(k, _at(s), v) for k, s, v in rows], DDL)
    ttl = 3600 * 1_000_000
    fast = dedup.ttl_decisions(df, "k", "t", ttl, hot_rows=300)
    slow = dedup.ttl_decisions(df, "k", "t", ttl, hot_rows=None)

    def summary(d):
        return sorted(((r.k, _secs(r.t), r.v, r["_admitted"], r["_blocked_by"]) for r in d.collect()),
                      key=lambda x: (_key(x[:3]), x[3], x[4] or 0))

    assert summary(fast) == summary(slow)
    admitted = sorted(((r.k, _secs(r.t), r.v) for r in fast.where("_admitted").collect()), key=_key)
    assert admitted == sorted(brute_force(rows, 3600), key=_key)


def test_composite_keys(spark):
    ddl = "a string, b int, t timestamp, v double"
    rows = [("x", 1, _at(0), 1.0), ("x", 1, _at(100), 1.0), ("x", 2, _at(100), 1.0),
            ("x", None, _at(0), 1.0), ("x", None, _at(1), 1.0), ("x", 1, _at(3700), 1.0)]
    out = dedup.dedup_ttl(spark.createDataFrame(rows, ddl), ["a", "b"], "t", 3600)
    got = sorted((r.a, r.b if r.b is not None else -1, _secs(r.t)) for r in out.collect())
    assert got == [("x", -1, 0), ("x", -1, 1), ("x", 1, 0), ("x", 1, 3700), ("x", 2, 100)]


def test_state_store_stream_equals_batch_rule_on_offers(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F
    from ledgerline.schemas import OFFER
    offers = spark.read.parquet(f"{sf_small}/payment_offers.parquet")
    cut = offers.agg(F.percentile_approx("offered_at", 0.5, 100000)).first()[0]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    offers.where(F.col("offered_at") < F.lit(cut)).coalesce(1).write.parquet(src)

    def run():
        stream = spark.readStream.schema(OFFER).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_table(dedup_ttl_stream(stream, "transaction_id", "offered_at", 3600, "1 hour"), out, ckpt)

    run()
    offers.where(F.col("offered_at") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(src)
    run()
    got = spark.read.schema(OFFER).parquet(out)
    want = dedup.dedup_ttl(offers, "transaction_id", "offered_at", 3600)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
