"""Expiring deduplication on a stream, with per-key state in the checkpoint.

Per key the state is the time of the last admitted row.  A row is admitted
when its key has no state or the row is at least ``ttl`` after that time;
blocked rows do not touch the state.  The state of a key is dropped once the
watermark passes ``last admission + ttl``: from then on any row of the key is
admitted anyway, so nothing it could block remains.  Rows older than the
watermark (later than ``allowed_lateness``) are dropped by Spark as late;
``allowed_lateness`` must therefore cover the input's disorder.

Rows with a null key are always admitted and never reach the stateful
operator, so they cannot form one hot group.  A key's rows within one
micro-batch are sorted together in memory, so bound the micro-batches
(``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``) when one key can be hot;
:mod:`ledgerline.streaming.dedup_batches` has no such per-key buffer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

_T_US = "_t_us"


def _sort_frame(pdf: pd.DataFrame, tiebreak: list[str]) -> pd.DataFrame:
    """Sort by time then tie-break columns, nulls first and NaN after numbers."""
    keys = [_T_US]
    work = pdf.copy()
    for i, c in enumerate(tiebreak):
        col = work[c]
        if pd.api.types.is_float_dtype(col):
            # nulls first, then numbers, then NaN (flagged, as pandas cannot tell them apart)
            is_nan = pdf[f"_nan_{c}"].fillna(False).astype(bool) if f"_nan_{c}" in pdf else False
            rank = np.where(is_nan, 2, np.where(col.isna(), 0, 1))
            work[f"_r{i}"] = rank
            work[f"_v{i}"] = col.fillna(0.0)
            keys += [f"_r{i}", f"_v{i}"]
        else:
            work[f"_n{i}"] = col.notna().astype(int)
            keys += [f"_n{i}", c]
    return pdf.loc[work.sort_values(keys, kind="mergesort", na_position="first").index]


def dedup_ttl_stream(stream: DataFrame, key: str, time_col: str, ttl_seconds: int = 3600,
                     allowed_lateness: str = "1 hour", tiebreak: list[str] | None = None) -> DataFrame:
    """Streaming form of :func:`ledgerline.operators.dedup.dedup_ttl`."""
    columns = stream.columns
    tiebreak = [c for c in (tiebreak if tiebreak is not None else columns) if c not in (key, time_col)]
    ttl_us = ttl_seconds * 1_000_000
    watermarked = stream.withWatermark(time_col, allowed_lateness)
    keyed = watermarked.where(F.col(key).isNotNull()).withColumn(_T_US, F.unix_micros(time_col))
    # pandas has one missing marker for floats, so NaN is flagged to survive the trip.
    doubles = [f.name for f in stream.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    for c in doubles:
        keyed = keyed.withColumn(f"_nan_{c}", F.isnan(c))
    out_schema = keyed.schema
    state_schema = T.StructType([T.StructField("last_us", T.LongType())])

    def fold(key_values, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        parts = list(frames)
        pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if pdf.empty:
            return
        if len(pdf) > 1:  # most keys arrive once per batch and need no sort
            pdf = _sort_frame(pdf.reset_index(drop=True), tiebreak)
        last = state.get[0] if state.exists else None
        times = pdf[_T_US].to_numpy(dtype=np.int64)
        keep = np.zeros(len(pdf), dtype=bool)
        for i, t in enumerate(times):
            if last is None or t - last >= ttl_us:
                keep[i] = True
                last = int(t)
        state.update((last,))
        expiry_ms = (last + ttl_us) // 1000 + 1
        watermark_ms = state.getCurrentWatermarkMs()
        if expiry_ms <= watermark_ms:
            state.remove()
        else:
            state.setTimeoutTimestamp(expiry_ms)
        admitted = pdf[keep]
        if len(admitted):
            yield admitted

    admitted = keyed.groupBy(key).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    ).drop(_T_US)
    for c in doubles:
        admitted = admitted.withColumn(
            c, F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c))).drop(f"_nan_{c}")
    passthrough = watermarked.where(F.col(key).isNull())
    return admitted.select(*columns).unionByName(passthrough.select(*columns))
