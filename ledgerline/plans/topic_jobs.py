"""Batch jobs over topic messages (``topic_messages``) and the schema registry.

The topic's messages are the bronze layer's content: envelopes whose value is
a 5-byte header and one binary Avro record.  These jobs read, decode, audit
and profile them; decoding runs as an Arrow kernel on the executors.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import strip_header
from ledgerline.operators import dedup, profiles, records
from ledgerline.schemas import DEFAULT_TOPIC, TRANSACTION_SCHEMA_JSON
from ledgerline.sources.tables import read_table, table_file, table_pattern
from ledgerline.sources.topic import Topic, read_topic as read_topic_source

TOPIC_TABLE = "topic_messages"
REGISTRY_TABLE = "schema_versions"
READER_VERSION = 1
LATEST_VERSION = 3


def topic_of(tables: str) -> Topic:
    """The transaction topic stored as the table ``topic_messages``."""
    return Topic(DEFAULT_TOPIC, path=table_pattern(tables, TOPIC_TABLE))


def load_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's messages (the bronze content) of a folder of tables."""
    return read_table(spark, table_file(tables, TOPIC_TABLE))


def load_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The schema registry of a folder of tables."""
    return read_table(spark, table_file(tables, REGISTRY_TABLE))


def reader_schema(spark: SparkSession, tables: str, version: int = READER_VERSION) -> str:
    """The registered schema of one version; fails when it is missing."""
    return records.load_schema(spark, load_registry(spark, tables), version=version)


def load_topic_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows decoded from every topic message with the version-1 reader."""
    return records.refine(load_messages(spark, tables), reader_schema(spark, tables))


# -------------------------------------------------------------------- reads

READ_TOPIC_SQL = "SELECT * FROM topic_messages WHERE topic = 'payments.transactions'"

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_messages GROUP BY topic, partition
"""

REDELIVERY_DEDUP_SQL = """
SELECT topic, partition, "offset", value FROM topic_messages
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") = 1
UNION ALL
SELECT topic, partition, "offset", value FROM topic_messages WHERE value IS NULL
"""


def read_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The transaction topic from its earliest offset, as envelope rows."""
    return read_topic_source(spark, topic_of(tables))


def topic_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: messages, offsets, times and null values."""
    return profiles.partition_summary(load_messages(spark, tables))


def redelivery_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Messages without redelivered copies of an earlier value."""
    return dedup.first_delivery_per_value(load_messages(spark, tables))


# --------------------------------------------------------------- framing

STRIP_HEADER_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN value IS NOT NULL THEN unhex(substr(hex(value), 11)) END AS payload
FROM topic_messages
"""

HEADER_SCHEMA_AUDIT_SQL = """
WITH h AS (
  SELECT CASE WHEN octet_length(value) >= 5
              THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic_byte,
         CASE WHEN octet_length(value) >= 5
              THEN CAST(('0x' || substr(hex(value), 3, 8))::UBIGINT AS BIGINT) END AS schema_id
  FROM topic_messages)
SELECT magic_byte, schema_id, count(*) AS messages,
       coalesce(magic_byte = 0 AND schema_id IN (SELECT schema_id FROM schema_versions), false)
         AS registered
FROM h GROUP BY magic_byte, schema_id
"""


def strip_header_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's payload: its value without the 5-byte header."""
    return load_messages(spark, tables).select(
        "topic", "partition", "offset", strip_header("value").alias("payload"))


def header_schema_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per framing byte and schema id, marking registered ids."""
    return profiles.header_audit(load_messages(spark, tables), load_registry(spark, tables))


# ---------------------------------------------------------------- decoding

def decode_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's version-1 record, null when undecodable."""
    return records.decode_records(load_messages(spark, tables), reader_schema(spark, tables),
                                  keep=["topic", "partition", "offset"])


def flatten_record_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records as five top-level columns, no envelope columns."""
    decoded = records.decode_records(load_messages(spark, tables), reader_schema(spark, tables),
                                     keep=[])
    return records.flatten_record(decoded)


def event_time_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded transaction ids and times with the derived event time."""
    decoded = records.decode_records(load_messages(spark, tables), reader_schema(spark, tables),
                                     keep=[])
    flat = records.flatten_record(decoded)
    return records.with_event_time(flat, "timestamp", "ms").select(
        "transaction_id", "timestamp", "event_timestamp")


def decode_with_writer_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Each message decoded with its header's writer schema, resolved to the latest."""
    registry = load_registry(spark, tables)
    writers = records.load_registry(registry)
    target = records.load_schema(spark, registry, version=LATEST_VERSION)
    return records.decode_with_registry(load_messages(spark, tables), writers, target,
                                        keep=["topic", "partition", "offset"])


def message_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per message date, how far event times lag message times."""
    decoded = records.decode_records(load_messages(spark, tables), reader_schema(spark, tables),
                                     keep=["timestamp"])
    return profiles.lateness_profile(
        decoded.select("timestamp", F.col("record.timestamp").alias("event_millis")))


def encode_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows encoded as framed version-1 values under schema id 1."""
    silver = read_table(spark, table_file(tables, "refined_transactions"))
    return records.encode_records(silver.select("transaction_id", "customer_id", "amount",
                                                "currency", "timestamp"),
                                  TRANSACTION_SCHEMA_JSON, 1)


def stage_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts from bronze to silver to gold for one refresh, in one row.

    The silver counts and both gold summaries come from one grouping-sets
    aggregation over one decoding pass: the customer set, the currency set
    and the grand total.  The gold totals are sums over the summaries' rows,
    so a lost or doubled group would show.
    """
    bronze_rows = load_messages(spark, tables).agg(F.count(F.lit(1))).scalar()
    silver = load_topic_silver(spark, tables)
    all_null = (F.col("transaction_id").isNull() & F.col("customer_id").isNull()
                & F.col("amount").isNull() & F.col("currency").isNull()
                & F.col("timestamp").isNull())
    sets = silver.groupingSets([["customer_id"], ["currency"], []], "customer_id", "currency").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(all_null, 1)).alias("_undecodable"),
        F.count("transaction_id").alias("_ids"),
        F.grouping_id().alias("_set"))

    def total(grouping: int, c: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_set") == grouping, F.col(c))), F.lit(0)).cast("long").alias(name)

    out = sets.agg(total(3, "_rows", "silver_rows"), total(3, "_undecodable", "undecodable_rows"),
                   total(3, "_ids", "counted_ids"), total(1, "_ids", "customer_total"),
                   total(2, "_ids", "currency_total"))
    out = out.select(bronze_rows.alias("bronze_rows"), "*")
    return out.withColumn("balanced", (F.col("bronze_rows") == F.col("silver_rows"))
                          & (F.col("customer_total") == F.col("counted_ids"))
                          & (F.col("currency_total") == F.col("counted_ids")))

