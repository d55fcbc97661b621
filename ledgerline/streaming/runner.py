"""Checkpointed incremental runs of streaming queries.

A run processes what is available, commits and stops; the next run resumes
from the checkpoint.  Progress, file-sink commits and operator state all live
under the checkpoint folder, so a stop at any point (or a lost executor or
driver) is recovered by simply running again: committed batches are never
repeated and uncommitted ones are redone.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


def _finish(query, max_batches: int | None, poll_seconds: float = 0.2) -> None:
    if max_batches is None:
        query.awaitTermination()
    else:
        first = None
        while query.isActive:
            last = query.lastProgress  # only the newest entries are kept, so batches are told by their numbers
            if last is not None:
                first = query.recentProgress[0]["batchId"] if first is None else first
                if last["batchId"] - first + 1 >= max_batches:
                    query.stop()
                    break
            time.sleep(poll_seconds)
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming run failed: {exc}")


def run_to_table(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, max_batches: int | None = None,
                 name: str | None = None) -> None:
    """Append a stream's available input to a table, then stop.

    ``max_batches`` stops the run after that many micro-batches (a bounded
    catch-up); running again continues where it stopped.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    _finish(writer.start(), max_batches)


def run_each_batch(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                   output_mode: str = "append", max_batches: int | None = None) -> None:
    """Run a stream's available input through ``handler(batch_df, batch_id)``."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    _finish(query, max_batches)


def read_increment(spark, path: str, schema, checkpoint: str, out_path: str,
                   fmt: str = "parquet"):
    """Rows appended to a table since the last committed run of ``checkpoint``.

    Each micro-batch lands in its own ``batch_id`` partition of ``out_path``
    through a dynamic partition overwrite, so a retried batch replaces its own
    output instead of adding to it.  Returns this run's rows.
    """
    from pyspark.sql import functions as F

    stream = spark.readStream.schema(schema).format(fmt).load(path)
    seen = []

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.append(batch_id)
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    run_each_batch(stream, checkpoint, write)
    if not seen:
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(out_path).where(F.col("batch_id").isin(seen))
            .select(*schema.fieldNames()))
