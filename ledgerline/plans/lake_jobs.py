"""Jobs that run the lake's stages and return what they wrote.

Each job works in a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so reruns never reuse a checkpoint by accident, and
returns the written table as read back by a plain reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import utc_date
from ledgerline.operators import landings, merge, records, summaries
from ledgerline.plans import erasure
from ledgerline.plans import lake as stages
from ledgerline.plans.offer_jobs import publish_offers
from ledgerline.plans.silver_jobs import load_silver
from ledgerline.plans.topic_jobs import load_messages, reader_schema, topic_of
from ledgerline.schemas import DEFAULT_TOPIC, SILVER, TRANSACTION_FIELDS, TRANSACTION_SCHEMA_JSON
from ledgerline.session import scratch_dir
from ledgerline.sources import catalog
from ledgerline.sources.tables import current_location, read_table, replace_table, table_file, table_pattern
from ledgerline.sources.topic import Topic, publish, read_topic
from ledgerline.streaming import aggregates


SILVER_BY_EVENT_DATE_SQL = """
SELECT *, (DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000.0) AS INTEGER))
         AS event_date
FROM refined_transactions
"""

HOURLY_CURRENCY_VOLUME_SQL = """
SELECT make_timestamptz(CAST(floor(epoch_us(event_timestamp) / 3600000000.0) AS BIGINT) * 3600000000)
         AS window_start,
       currency, sum(amount) AS total_volume, count(transaction_id) AS total_count
FROM refined_transactions WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

GOLD_CATALOG_REGISTER_SQL = """
SELECT 'customer_spending_summary' AS table_name,
       ['customer_id', 'total_spent', 'transaction_count', 'avg_transaction_value'] AS column_names,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM refined_transactions)) AS row_count
UNION ALL
SELECT 'currency_stats', ['currency', 'total_volume', 'total_count'],
       (SELECT count(*) FROM (SELECT DISTINCT currency FROM refined_transactions))
"""


GOLD_REVISIONS_SQL = """
WITH new AS (
    SELECT make_timestamptz(CAST(ceil((epoch_us(landed_at) - 61200000000) / 86400000000.0) AS BIGINT) * 86400000000
                            + 61200000000) AS refresh_at,
           DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000.0) AS INTEGER) AS event_date,
           currency, count(*) AS added_rows, sum(amount) AS volume, count(transaction_id) AS ids
    FROM landed_transactions GROUP BY 1, 2, 3)
SELECT refresh_at, event_date, currency, added_rows, sum(volume) OVER w AS total_volume,
       CAST(sum(ids) OVER w AS BIGINT) AS total_count
FROM new WINDOW w AS (PARTITION BY event_date, currency ORDER BY refresh_at ROWS UNBOUNDED PRECEDING)
"""


def silver_refine(spark: SparkSession, tables: str) -> DataFrame:
    """Refine the topic's messages into a new lake's silver table, then rerun idle."""
    lake = stages.Lake(scratch_dir(spark, "silver-refine"))
    schema = reader_schema(spark, tables)
    stages.land_bronze(spark, topic_of(tables), lake)
    stages.refine_silver(spark, lake, schema)
    stages.refine_silver(spark, lake, schema)  # nothing new: adds nothing
    return stages.read_silver(spark, lake)


def topic_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The whole lake from the topic: bronze, silver, quarantine, gold; customer summary."""
    lake = stages.Lake(scratch_dir(spark, "topic-refresh"))
    return stages.refresh(spark, topic_of(tables), lake, reader_schema(spark, tables))


def silver_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild silver from all of bronze as a new generation, replacing the old."""
    lake = stages.Lake(scratch_dir(spark, "silver-rebuild"))
    schema = reader_schema(spark, tables)
    stages.land_bronze(spark, topic_of(tables), lake)
    stages.refine_silver(spark, lake, schema)
    stages.rebuild_silver(spark, lake, schema)
    stages.refine_silver(spark, lake, schema)  # continues after the rebuilt input
    return stages.read_silver(spark, lake)


def gold_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute and replace both gold tables over silver; return the customer summary."""
    lake = stages.Lake(scratch_dir(spark, "gold-refresh"))
    silver = load_silver(spark, tables)
    stages.refresh_gold(silver, lake)
    stages.refresh_gold(silver, lake)  # a second run replaces, never appends
    return stages.read_gold_customer(spark, lake)


def gold_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Write the currency statistics, then the customer summary, to one table."""
    path = f"{scratch_dir(spark, 'gold-overwrite')}/gold"
    silver = load_silver(spark, tables)
    replace_table(summaries.stats_by_currency(silver), path)
    replace_table(summaries.spending_by_customer(silver), path)
    return read_table(spark, path)


def portable_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Customer summary written as plain Parquet and read back by a plain reader."""
    path = f"{scratch_dir(spark, 'portable-gold')}/{stages.CUSTOMER_TABLE}"
    silver = load_silver(spark, tables)
    replace_table(summaries.spending_by_customer(silver), path, portable=True)
    replace_table(summaries.spending_by_customer(silver), path, portable=True)
    return spark.read.parquet(current_location(spark, path))


def gold_catalog_register(spark: SparkSession, tables: str) -> DataFrame:
    """Build both gold tables, register them by name twice, and describe them."""
    lake = stages.Lake(scratch_dir(spark, "gold-catalog"))
    silver = load_silver(spark, tables)
    stages.refresh_gold(silver, lake)
    stages.register_gold(spark, lake)
    names = stages.register_gold(spark, lake)  # re-pointing, never a second entry
    return catalog.registered_summary(spark, names)


def _copy_by_event_date(silver: DataFrame, path: str) -> DataFrame:
    """Write silver rows partitioned by ``event_date`` and read them back."""
    # Rebalance (not repartition) so adaptive execution splits a date holding
    # many rows into several files instead of one task.
    silver.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    # A copy whose dates are all null, or that is empty, does not tell the type.
    return silver.sparkSession.read.schema(T.StructType([*SILVER.fields, T.StructField("event_date", T.DateType())])).parquet(path)


def silver_by_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Silver written partitioned by UTC event date, read back."""
    silver = load_silver(spark, tables).withColumn("event_date", utc_date("event_timestamp"))
    return _copy_by_event_date(silver, f"{scratch_dir(spark, 'silver-by-date')}/silver")


def silver_retention(spark: SparkSession, tables: str, days: int = 30,
                     last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Keep the ``days`` up to ``last_day``, and later ones, in a copy by date; count rows per date.

    Rows without an event time are kept, as their age is unknown.
    """
    silver = load_silver(spark, tables).withColumn("event_date", utc_date("event_timestamp"))
    recent = F.col("event_date").isNull() | (F.col("event_date") > F.lit(last_day - dt.timedelta(days=days)))
    copy = _copy_by_event_date(silver.where(recent), f"{scratch_dir(spark, 'silver-retention')}/silver")
    counts = [df.groupBy("event_date").agg(F.count("*").alias("n")).withColumn("copied", F.lit(copied))
              for df, copied in ((silver, False), (copy, True))]
    kept = F.coalesce(F.sum(F.when(F.col("copied"), F.col("n"))), F.lit(0))
    return counts[0].union(counts[1]).groupBy("event_date").agg(
        kept.alias("rows_kept"), (F.sum(F.when(~F.col("copied"), F.col("n"))) - kept).alias("rows_dropped"))


def silver_missing_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Ranges of topic messages that never reached silver, to replay exactly those."""
    return landings.missing_offsets(read_table(spark, table_file(tables, "landed_transactions")))


def late_row_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing date and currency, rows that landed over an hour after their event."""
    return landings.late_rows(read_table(spark, table_file(tables, "landed_transactions")))


def gold_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Figures per event date and currency as each daily gold refresh reported them."""
    return landings.volume_revisions(read_table(spark, table_file(tables, "landed_transactions")))


def undecodable_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Refine the topic's messages into silver and return those sent to quarantine instead."""
    lake = stages.Lake(scratch_dir(spark, "quarantine"))
    schema = reader_schema(spark, tables)
    stages.land_bronze(spark, topic_of(tables), lake)
    stages.refine_silver(spark, lake, schema)
    stages.quarantine_undecodable(spark, lake, schema)
    return stages.read_quarantine(spark, lake)


def customer_erasure(spark: SparkSession, tables: str, customers: tuple[int, ...] = (500,)) -> DataFrame:
    """Erase customers from bronze, silver and gold; count the rows that went per table."""
    lake, topic = stages.Lake(scratch_dir(spark, "customer-erasure")), topic_of(tables)
    schema = reader_schema(spark, tables)
    stages.land_bronze(spark, topic, lake)
    stages.adopt_silver(spark, lake, load_silver(spark, tables), schema)
    requests = spark.createDataFrame([(c,) for c in customers], "customer_id int")
    return erasure.erase_customers(spark, topic, lake, schema, requests)


def offers_to_gold(spark: SparkSession, tables: str, fmt: str = "orc") -> DataFrame:
    """The whole lake from offered records to gold, in one table format; the customer summary by its name."""
    work = scratch_dir(spark, "offers-to-gold")
    lake, topic = stages.Lake(f"{work}/lake", fmt), Topic(DEFAULT_TOPIC, path=f"{work}/topic")
    publish_offers(spark, tables, topic, f"{work}/producer")
    stages.refresh(spark, topic, lake, reader_schema(spark, tables))
    stages.register_gold(spark, lake)
    return spark.sql(f"SELECT * FROM {stages.CUSTOMER_TABLE}")


def publish_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Encode complete silver rows and publish them to a new topic; read it back."""
    topic = Topic(DEFAULT_TOPIC, path=f"{scratch_dir(spark, 'publish-topic')}/topic")
    silver = load_silver(spark, tables)
    complete_row = F.lit(True)
    for c in TRANSACTION_FIELDS:
        complete_row = complete_row & F.col(c).isNotNull()
    complete = silver.where(complete_row)
    encoded = records.encode_records(complete.select(*TRANSACTION_FIELDS), TRANSACTION_SCHEMA_JSON, 1)
    publish(encoded.select("value"), topic)
    return read_topic(spark, topic).select("key", "value", "topic")


def decoded_increment(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages decoded as silver rows, keeping the message identity."""
    decoded = records.decode_records(load_messages(spark, tables), reader_schema(spark, tables),
                                     keep=["timestamp", "partition", "offset"])
    flat = decoded.select(F.col("timestamp").alias("_msg_time"), F.col("partition").alias("_partition"),
                          F.col("offset").alias("_offset"), "record.*")
    return records.with_event_time(flat)


def silver_upsert_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """Merge decoded messages into silver by transaction id; write and read back."""
    path = f"{scratch_dir(spark, 'silver-upsert')}/silver"
    merged = merge.upsert_by_id(load_silver(spark, tables), decoded_increment(spark, tables))
    replace_table(merged, path)
    again = merge.upsert_by_id(read_table(spark, path), decoded_increment(spark, tables))
    replace_table(again, path)  # the same increment again changes nothing
    return read_table(spark, path)


def gold_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Fold decoded topic messages into the customer summary of silver."""
    path = f"{scratch_dir(spark, 'gold-merge')}/{stages.CUSTOMER_TABLE}_state"
    replace_table(merge.customer_state(load_silver(spark, tables)), path)
    increment = records.refine(load_messages(spark, tables), reader_schema(spark, tables))
    replace_table(merge.merge_customer_state(read_table(spark, path), increment), path)
    return merge.finish_customer_state(read_table(spark, path))


def hourly_currency_volume_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly volume per currency maintained by a stream over silver."""
    work = scratch_dir(spark, "hourly-volume")
    stream = spark.readStream.schema(SILVER).parquet(table_pattern(tables, "refined_transactions"))
    aggregates.maintain_table(stream, aggregates.hourly_currency_volume, f"{work}/gold",
                              f"{work}/_checkpoint")
    return read_table(spark, f"{work}/gold")


def watermarked_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly volume per currency, finalized after two hours of lateness."""
    work = scratch_dir(spark, "watermarked-volume")
    stream = spark.readStream.schema(SILVER).parquet(table_pattern(tables, "refined_transactions"))
    aggregates.finalized_hourly_volume(stream, f"{work}/gold", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/gold")


def streaming_summary(spark: SparkSession, silver_folder: str, glob: str, work: str,
                      summary, max_batches: int | None = None) -> None:
    """Run a maintained summary over silver files in a folder (one run)."""
    stream = (spark.readStream.schema(SILVER).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", glob).parquet(silver_folder))
    aggregates.maintain_table(stream, summary, f"{work}/gold", f"{work}/_checkpoint",
                              max_batches=max_batches)

