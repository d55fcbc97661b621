"""The transaction topic as a source and a sink.

A topic is either a Kafka topic (``bootstrap_servers`` set; needs Spark's Kafka
connector) or a folder of Parquet files holding rows with exactly the Kafka
source's envelope columns.  The folder form makes every job runnable on stock
Spark: batch reads scan the files, streaming reads pick up new files
incrementally, and publishing appends new files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schemas import DEFAULT_TOPIC, ENVELOPE, ENVELOPE_COLUMNS

#: Partitions of a folder topic.
PARTITIONS = 12
#: Messages of one partition are numbered in two to this power blocks.
BLOCK_BITS = 8


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` is the folder of envelope files; ``glob`` narrows the files read
    from it (a file stream source needs a folder, so one file is read as its
    folder plus a glob).  ``options`` go to the Kafka source or sink.
    """

    name: str = DEFAULT_TOPIC
    path: str | None = None
    glob: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)


def _kafka_options(topic: Topic) -> dict:
    return {"kafka.bootstrap.servers": topic.bootstrap_servers, **topic.options}


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = False,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows of one topic, from its earliest offset.

    Nothing is decoded, filtered (other than by topic name) or deduplicated;
    null keys and null or malformed values are kept.  As a stream, the
    ``max_*_per_trigger`` limits bound each micro-batch, so a long backlog is
    worked off in batches of a size the executors can hold.
    """
    if topic.bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        opts = {**_kafka_options(topic), "subscribe": topic.name, "startingOffsets": "earliest"}
        if streaming and max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return reader.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.path).where(F.col("topic") == topic.name).select(*ENVELOPE_COLUMNS)


def _envelopes(spark: SparkSession, topic: Topic) -> DataFrame | None:
    """All messages of a folder topic; None while it has no files."""
    try:
        return spark.read.schema(ENVELOPE).parquet(topic.path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None


def topic_ends(spark: SparkSession, topic: Topic, partitions: int = PARTITIONS) -> DataFrame:
    """The ``next_offset`` of each ``partition`` of a folder topic, 0 in unused ones."""
    ends = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    existing = _envelopes(spark, topic)
    if existing is None:
        return ends.withColumn("next_offset", F.lit(0).cast("bigint"))
    last = existing.where(F.col("topic") == topic.name).groupBy("partition").agg(F.max("offset").alias("last"))
    return ends.join(last, "partition", "left").select(
        "partition", (F.coalesce("last", F.lit(-1)) + 1).cast("bigint").alias("next_offset"))


def place_messages(messages: DataFrame, ends: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Give each message a topic ``partition`` and the next free ``offset`` in it, without gaps.

    Places follow from the messages and ``ends`` alone, so publishing the same
    messages again gives each the same place.  Partitions are numbered in
    blocks: a first step counts the messages of each block, so none of the
    tasks orders a whole partition.
    """
    columns = messages.columns
    key = F.xxhash64(*columns)
    dealt = messages.withColumn("partition", F.pmod(key, F.lit(partitions)).cast("int")) \
        .withColumn("_block", F.shiftrightunsigned(key, 64 - BLOCK_BITS))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n") \
        .join(ends, "partition")
    nth = F.row_number().over(Window.partitionBy("partition", "_block").orderBy(*columns))
    # At most one row per partition and block.
    placed = dealt.withColumn("_nth", nth).join(F.broadcast(starts), ["partition", "_block"])
    return placed.select(*columns, "partition", (F.col("next_offset") + F.col("_before") + F.col("_nth") - 1)
                         .alias("offset"))


def publish(values: DataFrame, topic: Topic, partitions: int = PARTITIONS, batch_id: int | None = None,
            base_offset: int | None = None) -> int | None:
    """Append keyless messages (column ``value``) to a topic.

    A failed write fails the call; nothing is only logged.  On Kafka the
    producer runs with ``acks=all`` and idempotence on (Spark's Kafka sink is
    still at-least-once when a task is retried).  In a folder topic each Spark
    partition's rows go to one topic partition and get increasing offsets
    after the topic's current end, so offsets grow with arrival.  With
    ``batch_id`` (a stream's micro-batch) the messages land in that batch's
    own sub-folder, which a retried batch replaces instead of appending twice.
    Messages with columns ``partition`` and ``offset`` (:func:`place_messages`)
    go to just those places.

    Offsets start at ``base_offset`` when given; otherwise the topic's
    current end is read once.  With ``batch_id``, returns the offset after
    the batch's last message, to pass as the next batch's ``base_offset``
    (offsets may have gaps; they only grow).
    """
    if topic.bootstrap_servers:
        opts = {**_kafka_options(topic), "topic": topic.name, "kafka.acks": "all",
                "kafka.enable.idempotence": "true"}
        values.select(F.lit(None).cast("binary").alias("key"), "value") \
            .write.format("kafka").options(**opts).save()
        return
    spark = values.sparkSession
    is_placed = "offset" in values.columns
    base = base_offset or 0
    if base_offset is None and not is_placed:
        existing = _envelopes(spark, topic)
        last = None if existing is None else existing.agg(F.max("offset")).first()[0]
        base = 0 if last is None else last + 1
    out = values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic.name).alias("topic"),
        F.col("partition") if is_placed
        else F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.col("offset") if is_placed else (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(topic.path)
        return None
    (out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(topic.path))
    if is_placed:
        return None
    # Only this batch's folder is read back, for its largest offset.
    last = (spark.read.schema(out.withColumn("batch_id", F.lit(batch_id)).schema).parquet(topic.path).where(F.col("batch_id") == batch_id)
            .agg(F.max("offset")).first()[0])
    return base if last is None else last + 1
