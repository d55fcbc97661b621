"""Running totals, sessions and sketches against brute-force models."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from ledgerline.operators import sequences, sketches

DDL = "customer_id int, event_timestamp timestamp, transaction_id string, amount double, currency string"
BASE = dt.datetime(2026, 1, 1)


def _rows(n=1500, seed=3):
    """Made-up rows: one customer holds a third of them; times cross midnights; some odd amounts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        c = 1 if rng.random() < 0.34 else rng.randint(2, 40)
        t = BASE + dt.timedelta(minutes=rng.randint(0, 6 * 24 * 60))
        if rng.random() < 0.05:
            t = rows[-1][1] if rows else t  # equal times
        a = rng.choice([None, float("nan")]) if rng.random() < 0.03 else float(rng.randint(1, 500))
        rows.append((c, t, f"t{i}", a, rng.choice(["USD", "EUR"])))
    rows.append((None, BASE, "x", 1.0, "USD"))
    rows.append((5, None, "y", 1.0, "USD"))
    return rows


def _nan_equal(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _add(a, b):
    return b if a is None else (a if b is None else a + b)


@pytest.mark.parametrize("hot_rows", [None, 8])
def test_running_total_matches_brute_force(spark, hot_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, DDL)
    got = {r.transaction_id: r.running_total
           for r in sequences.running_total(df, bucket_micros=6 * 3600 * 10 ** 6, hot_rows=hot_rows,
                                            fine_micros=20 * 60 * 10 ** 6).collect()}
    valid = [r for r in rows if r[0] is not None and r[1] is not None]
    assert len(got) == len(valid)
    for c, t, tid, _, _ in valid:
        expected = None
        for c2, t2, _, a2, _ in valid:
            if c2 == c and t2 <= t and a2 is not None:
                expected = _add(expected, a2)
        assert _nan_equal(got[tid], expected), tid


@pytest.mark.parametrize("hot_rows", [None, 5])
def test_sessions_match_brute_force(spark, hot_rows):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, DDL)
    gap = dt.timedelta(minutes=30)
    got = sorted((r.customer_id, r.session_start, r.session_end, r.events)
                 for r in sequences.sessions(df, 30 * 60 * 10 ** 6, bucket_micros=3 * 3600 * 10 ** 6,
                                             hot_rows=hot_rows, fine_micros=10 * 60 * 10 ** 6).collect())
    expected = []
    by_c = {}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            by_c.setdefault(r[0], []).append(r[1])
    for c, times in by_c.items():
        times.sort()
        start, prev, n = times[0], times[0], 1
        for t in times[1:]:
            if t - prev > gap:
                expected.append((c, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((c, start, prev, n))
    assert got == sorted(expected)


def test_hot_buckets_are_split_finer(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(_rows(), DDL).where("customer_id IS NOT NULL AND event_timestamp IS NOT NULL")
    coarse, fine = 6 * 3600 * 10 ** 6, 20 * 60 * 10 ** 6
    out = sequences._with_bucket(df, "customer_id", "event_timestamp", coarse, fine, hot_rows=8)
    split = out.where(F.pmod(F.col("_bucket"), F.lit(coarse)) != 0)
    assert split.count() > 0
    assert split.where(F.col("customer_id") != 1).count() < split.count()


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    keys = [1] * 3000 + [2] * 120 + [3] * 95 + [4] * 80 + [rng.randint(10, 5000) for _ in range(6705)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 100, "customer_id int").repartition(7)
    n = len(keys) + 100
    got = {r.customer_id: r.est_rows for r in
           sketches.heavy_hitters(df, "customer_id", 0.01, counters=50).collect()}
    exact = Counter(keys)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= (0.01 - 1 / 51) * n
        assert exact[k] - n / 51 <= est <= exact[k]


def test_approx_quantiles_and_distincts_within_bounds(spark):
    rng = random.Random(2)
    rows = [(f"t{rng.randint(0, 4000)}", rng.randint(0, 800), float(rng.randint(0, 10 ** 6)) / 100,
             rng.choice(["USD", "EUR"]), BASE + dt.timedelta(days=rng.randint(0, 3)))
            for _ in range(20000)]
    ddl = "transaction_id string, customer_id int, amount double, currency string, event_timestamp timestamp"
    df = spark.createDataFrame(rows, ddl)
    q = {r.currency: r for r in sketches.approx_amount_quantiles(df).collect()}
    for cur, r in q.items():
        amounts = sorted(a for _, _, a, c, _ in rows if c == cur)
        assert r.n == len(amounts)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for a in amounts if a <= v)
            assert abs(rank - p * len(amounts)) <= 0.01 * len(amounts)
    ids = {r.currency: r.distinct_ids for r in sketches.approx_distinct_ids(df).collect()}
    for cur, est in ids.items():
        exact = len({t for t, _, _, c, _ in rows if c == cur})
        assert abs(est - exact) <= 0.05 * exact
    days = {r.event_date: r.distinct_customers
            for r in sketches.approx_distinct_customers_daily(df).collect()}
    for d, est in days.items():
        exact = len({c for _, c, _, _, t in rows if t.date() == d})
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("amounts, expected", [
    ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0], (5.0, 9.0, 10.0)),
    ([3.0], (3.0, 3.0, 3.0)),
    ([2.0, 1.0, 2.0, float("nan"), None], (2.0, 2.0, 2.0)),
])
def test_exact_percentiles_nearest_rank(spark, amounts, expected):
    df = spark.createDataFrame([("X", a) for a in amounts], "currency string, amount double")
    r = sketches.exact_amount_percentiles(df).first()
    assert (r.p50, r.p90, r.p99) == expected


def test_exact_percentiles_match_brute_force_across_range_partitions(spark):
    rng = random.Random(29)
    rows = []
    for _ in range(6000):  # one currency holds most rows; amounts repeat and vary in scale
        cur = "USD" if rng.random() < 0.7 else rng.choice(["EUR", "TRY", " usd"])
        a = rng.choice([round(rng.uniform(-50, 5000), 2), float(rng.randint(1, 30)), rng.uniform(0, 1e9)])
        rows.append((cur, a))
    rows += [("EUR", float("nan")), ("EUR", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "currency string, amount double")
    got = {r.currency: (r.n, r.p50, r.p90, r.p99) for r in sketches.exact_amount_percentiles(df).collect()}
    expected = {}
    for cur in {c for c, _ in rows if c is not None}:
        vals = sorted(a for c, a in rows if c == cur and a is not None and not math.isnan(a))
        n = len(vals)
        expected[cur] = (n,) + tuple(vals[(n * p + 99) // 100 - 1] for p in (50, 90, 99))
    assert got == expected
