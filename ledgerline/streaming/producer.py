"""The producer as an incremental job: offers in, framed messages and receipts out.

Each micro-batch of offered records is mapped onto the wire schema; offers
that do not fit go to a quarantine table with their reason and never mark
their id.  Valid offers pass the one-hour rule per exact transaction id
against the admissions of earlier batches (kept under the checkpoint, so they
survive restarts), the admitted ones are encoded as framed Avro and published.
A receipt tells for each of them which topic partition and offset took it, so a
payment can be followed from its offer into the lake, and a report row holds
the batch's counts.  Every output of batch ``n`` is written under batch id ``n``
and replaced if the batch is retried; places in the topic follow from the
messages alone, so a restart neither loses nor repeats a decision, and gives
the same receipts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import conform, records
from ledgerline.schemas import OFFER_COLUMNS, TRANSACTION_FIELDS
from ledgerline.sources.tables import path_exists
from ledgerline.sources.topic import PARTITIONS, Topic, place_messages, publish, topic_ends
from ledgerline.streaming.dedup_batches import AdmissionLog, decide, read_batch, write_batch
from ledgerline.streaming.runner import run_each_batch

TIME = "offer_offered_at"
RECEIPT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("offered_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

COUNTS = ["offered", "invalid", "sent", "duplicates_blocked"]
#: What the log of producer runs counts; a run takes the offers of five minutes.
RUN_SECONDS = 300
RUN = T.StructType([T.StructField("run_start", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])


def _run_start(time_col: str) -> Column:
    seconds = F.floor(F.unix_micros(time_col) / (RUN_SECONDS * 1_000_000)) * RUN_SECONDS
    return F.timestamp_seconds(seconds).alias("run_start")


def _ends_before(spark: SparkSession, topic: Topic, path: str, batch_id: int) -> DataFrame:
    """The next free offset of each topic partition before a batch.

    The first batch finds them in the topic, and notes them before it publishes
    anything, so a retry does not take its own messages for earlier ones.
    """
    if batch_id == 0 and not path_exists(spark, f"{path}/batch_id=-1"):
        write_batch(topic_ends(spark, topic), path, -1)
    return read_batch(spark, path, batch_id - 1)


def run_producer(offers: DataFrame, topic: Topic, work: str, schema_json: str, schema_id: int = 1,
                 ttl_seconds: int = 3600, max_batches: int | None = None) -> None:
    """Run the producer over a stream of offers until the available input is done.

    ``work`` holds the checkpoint, the admissions, the quarantine
    (``quarantine``), the admitted offers (``admitted``), their receipts
    (``receipts``), the messages per topic partition (``deliveries``), and the
    counts of offered, invalid, sent and blocked offers per batch (``report``)
    and per five minutes of offers (``runs``).

    A delivery that fails fails the run and leaves no receipt.  On Kafka the
    broker picks the offsets and Spark's sink does not tell them, so there are
    no receipts and deliveries.
    """
    carry = OFFER_COLUMNS[1:]
    order = [f"offer_{c}" for c in carry if c != "offered_at"]
    log = AdmissionLog(f"{work}/admissions", T.StringType(), ttl_seconds * 1_000_000)
    quarantine, admitted_path, report = f"{work}/quarantine", f"{work}/admitted", f"{work}/report"

    def deliver(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        if topic.bootstrap_servers:
            publish(messages.select("value"), topic)
            return
        ends = _ends_before(spark, topic, f"{work}/topic_ends", batch_id)
        placed = place_messages(messages, ends)
        publish(placed, topic, batch_id=batch_id)
        write_batch(placed.select("transaction_id", "offered_at", F.lit(topic.name).alias("topic"), "partition",
                                  "offset"), f"{work}/receipts", batch_id)
        receipts = read_batch(spark, f"{work}/receipts", batch_id, RECEIPT)
        taken = receipts.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
        write_batch(taken, f"{work}/deliveries", batch_id)
        write_batch(ends.join(taken, "partition", "left").select(
            "partition", (F.col("next_offset") + F.coalesce("messages", F.lit(0))).alias("next_offset")),
            f"{work}/topic_ends", batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mapped = conform.map_offers(batch, carry=carry)
        write_batch(mapped.where(F.col(conform.REASON).isNotNull()), quarantine, batch_id)
        valid = mapped.where(F.col(conform.REASON).isNull()).drop(conform.REASON)
        write_batch(decide(valid, log, "transaction_id", TIME, batch_id, order), admitted_path, batch_id)
        sent = read_batch(spark, admitted_path, batch_id, valid.schema)
        encoded = records.encode_records(sent.select(*TRANSACTION_FIELDS, F.col(TIME).alias("offered_at")),
                                         schema_json, schema_id)
        deliver(encoded.select("transaction_id", "offered_at", "value"), batch_id)
        log.add(sent.select(F.col("transaction_id").alias("key"), F.unix_micros(TIME).alias("at_us")), batch_id)
        # A blocked offer is a valid one that was not sent, so one pass over offers and sent messages counts all.
        offered = mapped.select(_run_start(TIME), F.col(conform.REASON).isNotNull().alias("invalid"), F.lit(0).alias("sent"))
        taken = sent.select(_run_start(TIME), F.lit(None).cast("boolean").alias("invalid"), F.lit(1).alias("sent"))
        runs = offered.unionByName(taken).groupBy("run_start").agg(
            F.count("invalid").alias("offered"), F.count_if("invalid").alias("invalid"), F.sum("sent").alias("sent"))
        write_batch(runs.withColumn("duplicates_blocked", F.col("offered") - F.col("invalid") - F.col("sent")),
                    f"{work}/runs", batch_id)
        written = read_batch(spark, f"{work}/runs", batch_id, RUN)
        write_batch(written.agg(*[F.sum(c).alias(c) for c in COUNTS]), report, batch_id)

    run_each_batch(offers, f"{work}/_checkpoint", handle, max_batches=max_batches)


def read_receipts(spark: SparkSession, work: str) -> DataFrame:
    """The receipts of all runs: one row per delivered message."""
    return spark.read.schema(RECEIPT).parquet(f"{work}/receipts").select(*RECEIPT.fieldNames())


def deliveries(spark: SparkSession, work: str) -> DataFrame:
    """How many messages each topic partition took over all runs."""
    return (spark.read.schema("topic string, partition int, messages bigint").parquet(f"{work}/deliveries")
            .groupBy("topic", "partition").agg(F.sum("messages").alias("messages")))


def run_log(spark: SparkSession, work: str) -> DataFrame:
    """Offers that were offered, invalid, sent and blocked in each five-minute run.

    Offers of one run may have come in several batches.
    """
    return (spark.read.schema(RUN).parquet(f"{work}/runs").groupBy("run_start")
            .agg(*[F.sum(c).alias(c) for c in COUNTS]))
