"""Bring topic messages into silver that earlier runs lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import landings, records
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.tables import materialize

IDENTITY = ["topic", "partition", "offset"]


def replay_missing(spark: SparkSession, messages: DataFrame, silver: str, schema_json: str) -> DataFrame:
    """Append each message that ``silver`` lacks to it, decoded; return the appended rows.

    ``silver`` is the path of a Parquet table that keeps the message identity
    (topic, partition, offset) with each row.  What is missing is found in the
    table itself, not in a log, so a replay may be repeated or broken off at any
    point: the next one appends what is still missing.  Only one replay may run
    at a time.  A message that cannot be decoded gives a row without a record.
    """
    missing = landings.missing_messages(messages, spark.read.parquet(silver))
    decoded = records.decode_records(missing, schema_json, keep=IDENTITY)
    rows = records.with_event_time(decoded.select(*IDENTITY, "record.*"))
    rows = materialize(rows.select(*IDENTITY, *SILVER_COLUMNS), "replayed-messages")
    rows.write.mode("append").parquet(silver)
    return rows
