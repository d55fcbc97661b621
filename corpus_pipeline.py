"""Prepare a training corpus: filter, deduplicate, decontaminate and pack documents.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame.  All but the
last return documents with their columns; the last one returns where each piece
of each document lies in the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, lines, near_duplicates, packing, quality
from ledgerline.sources.tables import materialize, table_file

#: Documents that share this much of their shingles, in percent, are copies.
COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier document, or line, already has."""
    return lines.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those that are near duplicates of one that stays."""
    return near_duplicates.remove_near_duplicates(docs, COPY_PERCENT)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.find_items(docs, spark.read.parquet(table_file(tables, "benchmark")))
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents in as few training sequences as possible."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = spark.read.parquet(table_file(tables, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
