"""Corrected silver rows, double charges and the gold tables that follow them."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import charges, signed_totals, summaries
from ledgerline.plans import corrections
from ledgerline.plans.corrections import Correction
from ledgerline.plans.lake import CURRENCY_TABLE, CUSTOMER_TABLE
from ledgerline.schemas import SILVER
from ledgerline.sources.tables import committed_versions, read_table, replace_table

NAN, INF = math.nan, math.inf


def _silver(spark, rows):
    return spark.createDataFrame([(t, c, a, cur, 1, None) for t, c, a, cur in rows], SILVER)


def _same(got, want):
    def table(df):
        return {r[0]: tuple(r[1:]) for r in df.collect()}
    got, want = table(got), table(want)
    assert got.keys() == want.keys()
    for key, values in want.items():
        for x, y in zip(got[key], values):
            assert x == y or (x is not None and y is not None and (
                (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-12))), (key, got[key], values)


def _check(spark, silver, gold):
    now = read_table(spark, silver)
    _same(read_table(spark, f"{gold}/{CUSTOMER_TABLE}"), summaries.spending_by_customer(now))
    _same(read_table(spark, f"{gold}/{CURRENCY_TABLE}"), summaries.stats_by_currency(now))


ROWS = [("a", 1, 0.1, "USD"), ("a", 1, 0.1, "USD"), ("b", 1, NAN, "USD"), ("c", 2, 1e300, "EUR"), ("d", 2, 0.3, "EUR"),
        ("e", None, -5.0, None), (None, 3, None, "TRY"), ("f", 4, INF, "TRY"), ("g", 4, -INF, "TRY"), ("h", 4, 7.0, "USD"),
        ("i", 5, 1e-12, "USD"), ("j", 5, 0.0, "USD"), (None, None, None, None)]


def test_gold_follows_deleted_changed_and_moved_rows(spark, tmp_path):
    silver, gold = f"{tmp_path}/silver", f"{tmp_path}/gold"
    replace_table(_silver(spark, ROWS), silver)
    corrections.refresh_gold(spark, silver, gold)
    _check(spark, silver, gold)
    tid = F.col("transaction_id")
    changes = [Correction(tid.isin("b", "c", "f")),  # a NaN, a huge amount and an infinity go
               Correction(tid.isin("a", "g"), {"amount": F.lit(10)}),
               Correction(F.col("customer_id").isin(1, 3), {"customer_id": F.lit(9)})]
    assert corrections.correct(spark, silver, gold, changes)
    _check(spark, silver, gold)
    got = {r.customer_id: r.total_spent for r in read_table(spark, f"{gold}/{CUSTOMER_TABLE}").collect()}
    assert got == {key: pytest.approx(x, rel=1e-12, abs=0) for key, x in
                   {2: 0.3, 4: 17.0, 5: 1e-12, 9: 20.0, None: -5.0}.items()}
    versions = committed_versions(spark, silver)
    assert not corrections.correct(spark, silver, gold, changes)
    assert committed_versions(spark, silver) == versions
    assert corrections.correct(spark, silver, gold, [Correction(F.lit(True))])
    assert read_table(spark, f"{gold}/{CUSTOMER_TABLE}").count() == 0


def test_upserts_leave_their_old_groups(spark, tmp_path):
    silver, gold = f"{tmp_path}/silver", f"{tmp_path}/gold"
    replace_table(_silver(spark, ROWS), silver)
    new = _silver(spark, [("b", 7, 2.5, "EUR"), ("a", 1, NAN, "USD"), ("new", 8, 1.0, "GBP")])
    for _ in range(2):
        corrections.upsert(spark, silver, gold, new)
        _check(spark, silver, gold)
        assert read_table(spark, silver).count() == len(ROWS) - 3 + 3


def test_a_broken_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    silver, gold = f"{tmp_path}/silver", f"{tmp_path}/gold"
    replace_table(_silver(spark, ROWS), silver)
    corrections.refresh_gold(spark, silver, gold)
    changes = [Correction(F.col("transaction_id") == "b")]
    with monkeypatch.context() as m:
        def stop(state):
            raise RuntimeError("made up for the test")
        m.setattr(signed_totals, "currency_summary", stop)
        with pytest.raises(RuntimeError):
            corrections.correct(spark, silver, gold, changes)
    assert read_table(spark, silver).count() == len(ROWS) - 1
    assert not corrections.correct(spark, silver, gold, changes)  # silver has the change already
    _check(spark, silver, gold)


def test_totals_of_rows_that_came_and_went_are_exact(spark):
    rng = random.Random(3)
    amounts = [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-20, 20) for _ in range(500)]
    rows = _silver(spark, [(str(i), i % 3, a, "USD") for i, a in enumerate(amounts)])
    state = signed_totals.signed_totals(rows.withColumn("sign", F.lit(1)))
    gone = signed_totals.signed_totals(rows.where("transaction_id != '7'").repartition(5).withColumn("sign", F.lit(-1)))
    left = signed_totals.customer_summary(signed_totals.merge_totals(state, gone)).collect()
    assert [(r.customer_id, r.transaction_count) for r in left] == [(1, 1)]
    assert math.isclose(left[0].total_spent, amounts[7], rel_tol=1e-14)


def test_double_charges_equal_a_plain_search(spark):
    rng, midnight = random.Random(5), dt.datetime(2025, 12, 2)
    rows = []
    for _ in range(600):
        at = midnight + dt.timedelta(seconds=rng.choice([rng.randint(-9000, 9000), 900 * rng.randint(-8, 8)]))
        rows.append((rng.choice("abcdé") * rng.randint(1, 2), rng.choice([1, 1, 1, 2, None]), rng.choice([5.0, 5.0, 6.0, 0.0, NAN, INF]),
                     rng.choice(["USD", "usd"]), 1, at))
    got = charges.double_charges(spark.createDataFrame(rows + rows[:50], SILVER)).collect()
    valid = {(t, c, a, cur, at) for t, c, a, cur, _, at in rows if c is not None and 0 < a < INF}
    want = set()
    for row in valid:
        earlier = [(o[4], o[0].encode(), o[0]) for o in valid if o[1:4] == row[1:4] and o[0] != row[0]
                   and (o[4], o[0].encode()) < (row[4], row[0].encode()) and (row[4] - o[4]).total_seconds() < 3600]
        if earlier:
            want.add((*row, max(earlier)[2]))
    assert len(want) > 50
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_conversion_takes_the_rate_of_the_day(spark):
    day = dt.datetime(2025, 11, 1)
    second = dt.timedelta(seconds=1)
    rows = [("a", 1, 1.0, " eur", 1, day - second), ("b", 1, 1.0, "EUR", 1, day), ("c", 1, 1.0, "ЕUR", 1, day),  # Cyrillic letter
            ("d", 1, None, "EUR", 1, day), ("e", 2, 1.0, "EUR", 1, None), ("f", 3, NAN, "EUR", 1, day), ("g", None, 1.0, "EUR", 1, dt.datetime(2020, 1, 1))]
    rates = [("EUR", dt.date(2025, 11, 1), 3.0), ("EUR", dt.date(2025, 10, 1), 2.0)]
    got = {r[0]: tuple(r[1:]) for r in charges.spending_converted(spark.createDataFrame(rows, SILVER), rates).collect()}
    assert math.isnan(got.pop(3)[0])
    assert got == {1: (5.0, 2, 1), 2: (None, 0, 1), None: (None, 0, 1)}
