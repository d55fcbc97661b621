"""Gold summaries on hand-computed inputs."""

from __future__ import annotations

import math

from ledgerline.operators import summaries

SILVER_DDL = ("transaction_id string, customer_id int, amount double, currency string, "
              "timestamp long, event_timestamp timestamp")

ROWS = [
    ("t1", 101, 12.5, "USD", 1, None),
    ("t2", 101, 5.0, "EUR", 2, None),  # currencies are added together per customer
    ("t3", 102, 100.0, "USD", 3, None),
    ("t1", 101, 12.5, "USD", 1, None),  # a repeated row counts again
    (None, None, None, None, None, None),  # an undecodable message
]


def test_customer_summary(spark):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    got = {r.customer_id: tuple(r)[1:] for r in summaries.spending_by_customer(df).collect()}
    assert got == {101: (30.0, 3, 10.0), 102: (100.0, 1, 100.0), None: (None, 0, None)}


def test_currency_summary(spark):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    got = {r.currency: tuple(r)[1:] for r in summaries.stats_by_currency(df).collect()}
    assert got == {"USD": (125.0, 3), "EUR": (5.0, 1), None: (None, 0)}


def test_nan_propagates_and_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([("a", 1, float("nan"), "X", 1, None), ("b", 1, 2.0, "X", 1, None)],
                               SILVER_DDL)
    row = summaries.spending_by_customer(df).first()
    assert math.isnan(row.total_spent) and math.isnan(row.avg_transaction_value)
    assert summaries.spending_by_customer(df.limit(0)).count() == 0


def test_exact_money_does_not_depend_on_partitioning(spark):
    amounts = [0.1, 0.2, 2.675, 1.005, 1e20, float("nan"), -0.125]
    rows = [(str(i), 1, a, "X", 1, None) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, SILVER_DDL)
    one = summaries.spending_by_customer_exact(df.coalesce(1)).first()
    many = summaries.spending_by_customer_exact(df.repartition(5)).first()
    # 0.10 + 0.20 + 2.68 + 1.01 - 0.13; 1e20 and NaN do not fit and count as null.
    assert one.total_spent == many.total_spent == 3.86
    assert one.transaction_count == 7
    assert one.avg_transaction_value == 3.86 / 5


def test_top_customers_excludes_null_and_nan_and_breaks_ties_by_id(spark):
    rows = [("a", 3, 10.0, "X", 1, None), ("b", 2, 10.0, "X", 1, None),
            ("c", None, 99.0, "X", 1, None), ("d", 4, float("nan"), "X", 1, None),
            ("e", 5, 1.0, "X", 1, None)]
    df = spark.createDataFrame(rows, SILVER_DDL)
    got = [tuple(r) for r in summaries.top_customers_by_spend(df, 2).collect()]
    assert got == [(1, 2, 10.0), (2, 3, 10.0)]


def test_hot_customers_share_counts_null_rows(spark):
    rows = [("a", 1, 1.0, "X", 1, None)] * 3 + [("b", None, 1.0, "X", 1, None)]
    df = spark.createDataFrame(rows, SILVER_DDL)
    got = [tuple(r) for r in summaries.hot_customers(df, 10).collect()]
    assert got == [(1, 1, 3, 0.75)]
