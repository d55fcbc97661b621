"""The lake's stages: bronze landing, silver refinement, gold refresh.

Layout under one root (any Hadoop file system URI)::

    bronze/transactions            raw envelopes, appended by a file-sink stream
    bronze/rewritten/<gen>         bronze since it was rewritten: ``kept`` rows,
                                   where each topic partition had ``ended``, and
                                   ``streamed`` ones that landed since; marked as
                                   ``compacted`` if no rows were erased
    silver/transactions/<gen>      typed rows: ``streamed...`` appended by a file-sink
                                   stream (one part per generation of bronze),
                                   ``kept`` ones refined before a rewrite,
                                   ``adopted`` ones copied once from an existing
                                   table; a rebuild or an erasure starts a new
                                   generation
    quarantine/transactions        undecodable messages with a reason (stream, in parts like silver)
    gold/customer_spending_summary replaced on each refresh (versioned)
    gold/currency_stats            replaced on each refresh (versioned)
    _checkpoints/<stage>           stream progress

Bronze and silver are incremental: each run handles only new input and
commits to its checkpoint; a rerun without new input adds nothing.  Gold is a
recompute over all silver rows, written as new versions so that a failed
write leaves the previous gold whole.

All tables of a lake have one format, Parquet unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import records, summaries
from ledgerline.schemas import ENVELOPE, ENVELOPE_COLUMNS, SILVER, SILVER_COLUMNS, parse_record_schema
from ledgerline.sources import catalog
from ledgerline.sources.tables import (
    COMMITS,
    _fs,
    children,
    committed_versions,
    make_folder,
    materialize,
    next_version,
    path_exists,
    read_table,
    replace_table,
)
from ledgerline.sources.topic import Topic, read_topic
from ledgerline.streaming.runner import run_to_table

CUSTOMER_TABLE = "customer_spending_summary"
STREAMED = "streamed"
ADOPTED = "adopted"
KEPT = "kept"
ENDED = "ended"
COMPACTED = "compacted"
QUARANTINE = T.StructType([*[ENVELOPE[c] for c in ("topic", "partition", "offset", "value")],
                           T.StructField("reason", T.StringType())])
CURRENCY_TABLE = "currency_stats"


@dataclass(frozen=True)
class Lake:
    """Paths of one lake, and the format of its tables."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/transactions"

    @property
    def bronze_rewritten(self) -> str:
        return f"{self.root}/bronze/rewritten"

    @property
    def silver_root(self) -> str:
        return f"{self.root}/silver/transactions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/transactions"

    @property
    def gold_customer(self) -> str:
        return f"{self.root}/gold/{CUSTOMER_TABLE}"

    @property
    def gold_currency(self) -> str:
        return f"{self.root}/gold/{CURRENCY_TABLE}"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"


def read_part(spark: SparkSession, lake: Lake, path: str, schema: T.StructType, streaming: bool = False,
          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream if streaming else spark.read).schema(schema).format(lake.fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def commit_generation(spark: SparkSession, root: str, generation: str) -> None:
    """Make a generation current; creating the marker is atomic."""
    fs, marker = _fs(spark, f"{root}/{COMMITS}/{generation}")
    fs.create(marker, False).close()


# ---------------------------------------------------------------- bronze

def bronze_generation(spark: SparkSession, lake: Lake) -> str | None:
    """The current generation of bronze; None until it is first rewritten."""
    versions = committed_versions(spark, lake.bronze_rewritten)
    return versions[-1] if versions else None


def _landing_folder(lake: Lake, generation: str | None) -> str:
    return f"{lake.bronze_rewritten}/{generation}/{STREAMED}" if generation else lake.bronze


def land_bronze(spark: SparkSession, topic: Topic, lake: Lake, max_batches: int | None = None,
                max_files_per_trigger: int | None = None,
                max_offsets_per_trigger: int | None = None) -> None:
    """Append new topic messages to bronze, unchanged and unpartitioned."""
    stream = read_topic(spark, topic, streaming=True, max_files_per_trigger=max_files_per_trigger,
                        max_offsets_per_trigger=max_offsets_per_trigger)
    generation = bronze_generation(spark, lake)
    if generation:
        # A rewritten table takes what lies behind the messages that it had, erased ones included.
        ended = spark.read.parquet(f"{lake.bronze_rewritten}/{generation}/{ENDED}")  # a row per topic partition
        stream = (stream.join(F.broadcast(ended), ["topic", "partition"], "left")
                  .where(F.col("ended_at").isNull() | (F.col("offset") > F.col("ended_at"))).select(*ENVELOPE_COLUMNS))
    run_to_table(stream, _landing_folder(lake, generation),
                 lake.checkpoint(f"bronze-{generation}" if generation else "bronze"), lake.fmt, max_batches=max_batches)


def read_bronze(spark: SparkSession, lake: Lake, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows; as a stream, only those appended since the reader's checkpoint.

    A stream starts behind the rows that a rewrite has kept.
    """
    generation = bronze_generation(spark, lake)
    landed = _landing_folder(lake, generation)
    if streaming:
        return read_part(spark, lake, landed, ENVELOPE, True, max_files_per_trigger)
    rows = read_part(spark, lake, landed, ENVELOPE)
    return _kept_bronze(spark, lake).unionByName(rows) if generation else rows


def _kept_bronze(spark: SparkSession, lake: Lake) -> DataFrame | None:
    generation = bronze_generation(spark, lake)
    return read_part(spark, lake, f"{lake.bronze_rewritten}/{generation}/{KEPT}", ENVELOPE) if generation else None


def rewrite_bronze(spark: SparkSession, lake: Lake, rows: DataFrame, compacted: bool = False) -> None:
    """Replace what bronze holds by ``rows``; later landings go on behind its last messages.

    Readers see the old table until the new one is complete.
    """
    generation, earlier = next_version(spark, lake.bronze_rewritten, prefix="g"), bronze_generation(spark, lake)
    base = f"{lake.bronze_rewritten}/{generation}"
    rows.select(*ENVELOPE_COLUMNS).write.format(lake.fmt).save(f"{base}/{KEPT}")
    ended = read_bronze(spark, lake).groupBy("topic", "partition").agg(F.max("offset").alias("ended_at"))
    if earlier:  # the last messages of a partition may have been erased before
        ended = (ended.union(spark.read.parquet(f"{lake.bronze_rewritten}/{earlier}/{ENDED}").select(*ended.columns))
                 .groupBy("topic", "partition").agg(F.max("ended_at").alias("ended_at")))
    ended.coalesce(1).write.parquet(f"{base}/{ENDED}")
    for folder in (STREAMED, COMPACTED) if compacted else (STREAMED,):
        make_folder(spark, f"{base}/{folder}")
    commit_generation(spark, lake.bronze_rewritten, generation)


def compact_bronze(spark: SparkSession, topic: Topic, lake: Lake, file_bytes: int = 256 << 20) -> None:
    """Merge the files of bronze into ones of about ``file_bytes``, without a shuffle.

    First lands what is new in the topic.  Stages that read bronze as a stream
    keep their progress: each first finishes the files that it had not read when
    they were merged, then goes on with what lands afterwards.  So the old files
    must stay until all stages have run again.
    """
    land_bronze(spark, topic, lake)
    generation = bronze_generation(spark, lake)
    fs, folder = _fs(spark, f"{lake.bronze_rewritten}/{generation}" if generation else lake.bronze)
    files = -(-fs.getContentSummary(folder).getLength() // file_bytes)
    rewrite_bronze(spark, lake, read_bronze(spark, lake).coalesce(max(1, files)), compacted=True)


def _suffix(generation: str | None) -> str:
    return f"-{generation}" if generation else ""


def _unread_landings(spark: SparkSession, lake: Lake, stage: str) -> list[str | None]:
    """Generations of bronze whose landings a stage still has to read, oldest first.

    These are the one that it read last and all later ones.  Erased rows are never
    read again: an erasure runs the stages itself before it rewrites bronze.
    """
    generations = [None, *committed_versions(spark, lake.bronze_rewritten)]
    first = len(generations) - 1
    while (first and not path_exists(spark, lake.checkpoint(f"{stage}{_suffix(generations[first])}"))
           and COMPACTED in children(spark, f"{lake.bronze_rewritten}/{generations[first]}")):
        first -= 1
    return generations[first:]


# ---------------------------------------------------------------- silver

def new_generation(spark: SparkSession, lake: Lake) -> str:
    return next_version(spark, lake.silver_root, prefix="g")


def silver_generation(spark: SparkSession, lake: Lake) -> str | None:
    """The current (newest committed) silver generation, if any."""
    versions = committed_versions(spark, lake.silver_root)
    return versions[-1] if versions else None


def _silver_part(spark: SparkSession, lake: Lake) -> str:
    """The part of silver that the stream over the current generation of bronze appends to."""
    return f"{STREAMED}{_suffix(bronze_generation(spark, lake))}"


def _run_over_bronze(spark: SparkSession, lake: Lake, stage: str, target: str, refine, landings: list[str | None],
                     max_batches: int | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append what ``refine`` makes of unread landings to a table, a part for each generation of bronze.

    ``max_batches`` bounds the work on the last of them; earlier ones are finished.
    """
    for of_bronze in landings:
        stream = read_part(spark, lake, _landing_folder(lake, of_bronze), ENVELOPE, True, max_files_per_trigger)
        run_to_table(refine(stream), f"{target}/{STREAMED}{_suffix(of_bronze)}", lake.checkpoint(f"{stage}{_suffix(of_bronze)}"),
                     lake.fmt, max_batches=max_batches if of_bronze == landings[-1] else None)


def _refine_into(spark: SparkSession, lake: Lake, schema_json: str, generation: str, landings: list[str | None],
                 **limits: int | None) -> None:
    _run_over_bronze(spark, lake, f"silver/{generation}", f"{lake.silver_root}/{generation}",
                     lambda stream: records.refine(stream, schema_json), landings, **limits)


def mark_refined(spark: SparkSession, lake: Lake, schema_json: str, generation: str) -> None:
    """Note that a silver generation covers what bronze holds by now."""
    _run_over_bronze(spark, lake, f"silver/{generation}", f"{lake.silver_root}/{generation}",
                     lambda stream: records.refine(stream, schema_json).where(F.lit(False)), [bronze_generation(spark, lake)])


def refine_silver(spark: SparkSession, lake: Lake, schema_json: str,
                  max_batches: int | None = None, max_files_per_trigger: int | None = None) -> str:
    """Decode new bronze rows and append them to the current silver generation.

    The reader schema is checked before anything is read; a missing or
    unsupported schema raises.  Returns the generation written.
    """
    parse_record_schema(schema_json)
    generation = silver_generation(spark, lake)
    fresh = generation is None
    if fresh:
        generation = new_generation(spark, lake)
    _refine_into(spark, lake, schema_json, generation, _unread_landings(spark, lake, f"silver/{generation}"),
                 max_batches=max_batches, max_files_per_trigger=max_files_per_trigger)
    if fresh:
        commit_generation(spark, lake.silver_root, generation)
    return generation


def rebuild_silver(spark: SparkSession, lake: Lake, schema_json: str,
                   max_files_per_trigger: int | None = None) -> str:
    """Re-derive silver from all of bronze into a new generation.

    Rows adopted from an existing table have no messages in bronze and are
    carried over.  Readers keep seeing the previous generation until the new
    one is complete and committed; later incremental runs continue from the new
    generation's checkpoint, which already covers all of bronze.
    """
    parse_record_schema(schema_json)
    previous, generation = silver_generation(spark, lake), new_generation(spark, lake)
    if previous and ADOPTED in children(spark, f"{lake.silver_root}/{previous}"):
        adopted = read_part(spark, lake, f"{lake.silver_root}/{previous}/{ADOPTED}", SILVER)
        adopted.write.format(lake.fmt).save(f"{lake.silver_root}/{generation}/{ADOPTED}")
    kept = _kept_bronze(spark, lake)
    if kept is not None:
        records.refine(kept, schema_json).write.format(lake.fmt).save(f"{lake.silver_root}/{generation}/{KEPT}")
    _refine_into(spark, lake, schema_json, generation, [bronze_generation(spark, lake)],
                 max_files_per_trigger=max_files_per_trigger)
    commit_generation(spark, lake.silver_root, generation)
    return generation


def quarantine_undecodable(spark: SparkSession, lake: Lake, schema_json: str,
                           max_batches: int | None = None) -> None:
    """Append new bronze messages that cannot be decoded to the quarantine table.

    A stream of its own over bronze, with its own checkpoint, so it lands
    each undecodable message exactly once alongside the silver stream.
    """
    parse_record_schema(schema_json)
    _run_over_bronze(spark, lake, "quarantine", lake.quarantine, lambda stream: records.quarantine_reasons(stream, schema_json),
                     _unread_landings(spark, lake, "quarantine"), max_batches=max_batches)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """All messages that could not be decoded, with their reason."""
    parts = [read_part(spark, lake, f"{lake.quarantine}/{part}", QUARANTINE) for part in children(spark, lake.quarantine)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], QUARANTINE)


def adopt_silver(spark: SparkSession, lake: Lake, existing: DataFrame, schema_json: str | None = None) -> str:
    """Start a lake's silver table from an existing silver table.

    The existing rows are copied once, in one batch, into the adopted part of
    a new generation; rows refined later are appended to its streamed part.
    Batch readers see both parts.  With a ``schema_json`` the table is taken to
    cover what bronze holds by now, and only later messages are refined.
    """
    generation = new_generation(spark, lake)
    existing.select(*SILVER_COLUMNS).write.mode("errorifexists").format(lake.fmt) \
        .save(f"{lake.silver_root}/{generation}/{ADOPTED}")
    if schema_json:
        mark_refined(spark, lake, schema_json, generation)
    commit_generation(spark, lake.silver_root, generation)
    return generation


def read_silver(spark: SparkSession, lake: Lake, streaming: bool = False) -> DataFrame:
    """The current silver generation, as a batch or as a stream.

    A stream covers the part that is being appended to: adopted and kept rows are fixed.
    """
    generation = silver_generation(spark, lake)
    if generation is None:
        raise FileNotFoundError(f"no silver table under {lake.silver_root}")
    base = f"{lake.silver_root}/{generation}"
    if streaming:
        return read_part(spark, lake, f"{base}/{_silver_part(spark, lake)}", SILVER, True)
    parts = [read_part(spark, lake, f"{base}/{part}", SILVER) for part in children(spark, base)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SILVER)


# ------------------------------------------------------------------ gold

def refresh_gold(silver: DataFrame, lake: Lake) -> tuple[str, str]:
    """Recompute both gold summaries over all silver rows and replace them.

    Silver is scanned once: both summaries come from one grouping-sets
    aggregation, written once to the checkpoint folder (it is small: one row
    per customer and per currency) and then split.  The two tables are committed separately,
    customer summary first.
    """
    both = materialize(summaries.gold_summaries(silver), "gold-summaries")
    customer_df, currency_df = summaries.split_gold_summaries(both)
    customer = replace_table(customer_df, lake.gold_customer, lake.fmt)
    currency = replace_table(currency_df, lake.gold_currency, lake.fmt)
    return customer, currency


def register_gold(spark: SparkSession, lake: Lake) -> list[str]:
    """Register both gold tables in the catalog; returns their names."""
    catalog.register_table(spark, CUSTOMER_TABLE, lake.gold_customer, lake.fmt)
    catalog.register_table(spark, CURRENCY_TABLE, lake.gold_currency, lake.fmt)
    return [CUSTOMER_TABLE, CURRENCY_TABLE]


def read_gold_customer(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current customer summary in gold."""
    return read_table(spark, lake.gold_customer, lake.fmt)


# --------------------------------------------------------------- refresh

def refresh(spark: SparkSession, topic: Topic, lake: Lake, schema_json: str) -> DataFrame:
    """Bronze, then silver, then gold; a failing stage stops the later ones.

    Returns the customer summary as now current in gold.
    """
    land_bronze(spark, topic, lake)
    refine_silver(spark, lake, schema_json)
    quarantine_undecodable(spark, lake, schema_json)
    refresh_gold(read_silver(spark, lake), lake)
    return read_gold_customer(spark, lake)
