"""Table sources and sinks.

Three kinds of tables live in a lake:

* **Plain files** (one Parquet file or folder), read as a snapshot.
* **Append tables** (bronze, silver) written by Structured Streaming's file
  sink.  Its ``_spark_metadata`` log commits each micro-batch exactly once, and
  Spark's readers honour it, so a reader never sees a half-written batch.
* **Replaced tables** (gold).  A plain Parquet overwrite deletes the old files
  before writing the new ones, so a failed write would leave an empty table.
  Instead each write goes to a new version folder and is then committed by an
  empty marker file named after the version; readers take the newest committed
  version.  Creating a file is atomic on every Hadoop file system, so readers
  see the old or the new version and never a mix.  Where Delta Lake is
  installed, ``fmt="delta"`` uses its own atomic overwrite instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def table_file(root: str, name: str) -> str:
    """Path of a named Parquet table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """Like :func:`table_file`, for streams: matches one file as well as a folder of part files.

    A file stream takes a single file only through a pattern.
    """
    return f"{table_file(root, name)[:-1]}[t]"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _child(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, so that a stream can watch it before it has files."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed versions of a replaced table, oldest first.

    A version is named ``<prefix><sequence>-<random>``; the sequence is one
    more than the newest committed one when the write starts, so the order
    never depends on clocks.
    """
    fs, p = _fs(spark, f"{path.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def next_version(spark: SparkSession, path: str, prefix: str = "v") -> str:
    """A new version name that sorts after every committed one."""
    versions = committed_versions(spark, path)
    last = int(versions[-1][1:].split("-", 1)[0]) if versions else 0
    return f"{prefix}{last + 1:012d}-{uuid.uuid4().hex[:8]}"


def current_location(spark: SparkSession, path: str) -> str:
    """Folder holding the current content of a table.

    For a replaced table this is its newest committed version; any other path
    is returned unchanged.
    """
    versions = committed_versions(spark, path)
    if versions:
        return f"{path.rstrip('/')}/{versions[-1]}"
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot scan: the whole current content of a table, as one batch."""
    return spark.read.format(fmt).load(path if fmt == "delta" else current_location(spark, path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and lets a result that is read several times be
    computed once.  Unlike ``DataFrame.checkpoint``, which computes its input
    twice, this runs a single write job.
    """
    from ledgerline.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", portable: bool = True) -> str:
    """Replace a table's rows and schema; return the location now current.

    With Parquet the new content is written to a fresh version folder and
    committed only after the write job succeeded, so a failing write leaves
    the previous version current and whole.  Parquet needs no reader features
    beyond the format itself.  With Delta, ``overwriteSchema`` replaces the
    schema and ``portable`` pins the protocol to reader 1 / writer 2 without
    column mapping or deletion vectors, so other engines can read the table.
    """
    spark = df.sparkSession
    if fmt == "delta":
        writer = (df.write.format("delta").mode("overwrite").option("overwriteSchema", "true"))
        if portable:
            writer = (writer.option("delta.minReaderVersion", "1")
                      .option("delta.minWriterVersion", "2")
                      .option("delta.columnMapping.mode", "none")
                      .option("delta.enableDeletionVectors", "false"))
        writer.save(path)
        return path
    version = next_version(spark, path)
    location = f"{path.rstrip('/')}/{version}"
    df.write.format(fmt).mode("errorifexists").save(location)
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return location
