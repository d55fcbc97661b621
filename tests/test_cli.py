"""The command line runs stages and jobs in the current session."""

from __future__ import annotations

import os

from ledgerline.__main__ import main
from ledgerline.operators import records
from ledgerline.schemas import TRANSACTION_SCHEMA_JSON
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import Topic, publish


def test_refresh_and_job_commands(spark, tmp_path, sf_small):
    schema = tmp_path / "transaction.avsc"
    schema.write_text(TRANSACTION_SCHEMA_JSON)
    topic = Topic(path=str(tmp_path / "topic"))
    rows = spark.createDataFrame([("t1", 1, 2.5, "USD", 1), ("t2", 1, 1.5, "EUR", 2)],
                                 "transaction_id string, customer_id int, amount double, "
                                 "currency string, timestamp long")
    publish(records.encode_records(rows, TRANSACTION_SCHEMA_JSON, 1).select("value"), topic)
    lake = str(tmp_path / "lake")
    main(["refresh", "--lake", lake, "--topic-path", topic.path, "--schema", str(schema), "--register"])
    gold = read_table(spark, os.path.join(lake, "gold", "customer_spending_summary")).collect()
    assert [(r.customer_id, r.total_spent, r.transaction_count) for r in gold] == [(1, 4.0, 2)]
    out = str(tmp_path / "out")
    main(["job", "silver_jobs.currency_stats", "--tables", sf_small, "--out", out])
    assert read_table(spark, out).count() > 0
