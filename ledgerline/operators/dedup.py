"""Deduplication: exact repeats, one row per id, redeliveries, expiring ids.

``dedup_ttl`` admits a key, then blocks it for ``ttl`` after each admission; a
blocked repeat never extends the period.  None of Spark's built-ins gives that
rule (``dropDuplicates`` never re-admits, ``lag`` measures from the previous
arrival, not the previous admission), so rows are hash-partitioned by key,
sorted by (key, time, tie-break columns) within each partition, and folded in
one streaming pass per partition by an Arrow kernel that keeps O(1) state: the
current key and its last admission.  Rows are never gathered per key; a hot
key streams through its task behind an external (spilling) sort, and its fold
costs one binary search per admission.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def first_per_id(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Keep one row per non-null id: the earliest by ``timestamp``.

    Order: earliest ``timestamp`` (nulls last), then smaller ``amount`` (NaN,
    then null, last), then ``currency``, then ``customer_id`` (nulls last).
    Written as a ``min`` over a struct, which Spark pre-aggregates on every
    partition, so an id repeated millions of times costs one row per partition
    in the shuffle.
    """
    others = [c for c in df.columns if c != id_col]
    order = [
        F.col("timestamp").isNull(), F.col("timestamp"),
        F.col("amount").isNull(), F.col("amount"),
        F.col("currency").isNull(), F.col("currency"),
        F.col("customer_id").isNull(), F.col("customer_id"),
    ]
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(c) for c in others])
    best = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(key).alias("_best"))
    return best.select(id_col, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def first_delivery_per_value(messages: DataFrame) -> DataFrame:
    """Drop messages whose value repeats an earlier message's value.

    Among equal non-null values the earliest message time wins, ties to the
    lower partition, then the lower offset.  Null values are all kept.  The
    choice is a ``min`` over (timestamp, partition, offset), pre-aggregated
    per partition.
    """
    cols = ["topic", "partition", "offset", "value"]
    nulls = messages.where(F.col("value").isNull()).select(*cols)
    key = F.struct(F.col("timestamp").alias("t"), F.col("partition").alias("p"),
                   F.col("offset").alias("o"), F.col("topic").alias("topic"))
    firsts = (messages.where(F.col("value").isNotNull())
              .groupBy("value").agg(F.min(key).alias("_m"))
              .select(F.col("_m.topic").alias("topic"), F.col("_m.p").alias("partition"),
                      F.col("_m.o").alias("offset"), "value"))
    return firsts.unionByName(nulls)


# --------------------------------------------------------------- expiring ids

_ADMITTED = "_admitted"
_BLOCKED_BY = "_blocked_by"


def _fold_kernel(key_idx: int, time_idx: int, ttl: int, names: list[str]):
    """Arrow kernel folding rows sorted by (key, time); state crosses batches.

    Within a key's run of rows the admissions are found by jumping: from the
    last admission ``a``, the next one is the first row at or after
    ``a + ttl``, a binary search in the sorted times.  Python work is one step
    per admission, not per row, so a key with millions of blocked repeats
    costs only its admissions.  Keys seen once (most of them) never leave
    NumPy.
    """

    def kernel(batches):
        carry_key = None
        carry_last = 0
        have_carry = False
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(key_idx).to_numpy(zero_copy_only=False)
            times = batch.column(time_idx).to_numpy(zero_copy_only=False).astype(np.int64)
            new_run = np.ones(n, dtype=bool)
            if n > 1:
                new_run[1:] = keys[1:] != keys[:-1]
            continues = have_carry and keys[0] == carry_key
            new_run[0] = not continues
            starts = np.nonzero(new_run)[0]
            bounds = np.append(starts, n)
            admitted = new_run.copy()  # a key's first row is admitted
            last_of_run = times.copy()
            # Runs with more than one row, plus a run continued from the last batch.
            multi = np.nonzero(np.diff(bounds) > 1)[0]
            runs = [(bounds[r], bounds[r + 1]) for r in multi]
            if continues:
                runs.insert(0, (0, bounds[0]))
            for s, e in runs:
                if s == 0 and continues:
                    last, j = carry_last, 0
                else:
                    last, j = times[s], s + 1
                while j < e:
                    k = j + int(np.searchsorted(times[j:e], last + ttl, side="left"))
                    if k >= e:
                        break
                    admitted[k] = True
                    last = times[k]
                    j = k + 1
                last_of_run[e - 1] = last
            # Each blocked row is blocked by the latest admission before it in its run;
            # before the first admission of a continued run, that is the carried one.
            idx = np.maximum.accumulate(np.where(admitted, np.arange(n), -1))
            blocked_by = np.where(idx >= 0, times[np.maximum(idx, 0)], carry_last)
            carry_key = keys[n - 1]
            carry_last = int(last_of_run[n - 1])
            have_carry = True
            out = [batch.column(i) for i in range(batch.num_columns)]
            out.append(pa.array(admitted))
            out.append(pa.array(blocked_by, type=pa.int64(), mask=admitted))
            yield pa.RecordBatch.from_arrays(out, names=names + [_ADMITTED, _BLOCKED_BY])

    return kernel


def ttl_decisions(df: DataFrame, key: str, time_col: str, ttl_micros: int,
                  tiebreak: list[str] | None = None, hot_rows: int | None = 20_000_000,
                  max_hot_keys: int = 10_000) -> DataFrame:
    """Every row with ``_admitted`` and, when blocked, ``_blocked_by`` (micros).

    Per key in (time, tie-break) order the first row is admitted, and a later
    row only if its time is at least ``ttl_micros`` after the key's last
    admitted row; exactly ``ttl`` admits.  Rows with a null key are always
    admitted.  ``tiebreak`` orders rows with equal key and time (nulls first);
    the first of such a tie wins and the rest are blocked.

    Keys with about ``hot_rows`` rows or more take the parallel chain path of
    :mod:`ledgerline.operators.ttl_chains`; all other keys are folded in one
    sorted pass.  The fold is much cheaper per row (on one machine a key of a
    million rows folds several times faster than it chains), so the default
    sends a key down the parallel path only when it is too large for one
    task to sort comfortably.  Both paths give exact results, so which path a key takes
    only affects speed: hot keys are found from a seeded sample of about 100
    rows per ``hot_rows`` rows (a key at the threshold is expected 100 times
    and is reported from 50), which shuffles a small fraction of the rows
    instead of a count per key.  At most rows / (``hot_rows`` / 2) keys can be
    reported; the list's size is checked.  ``hot_rows=None`` folds every key.
    """
    tiebreak = [c for c in (tiebreak if tiebreak is not None else df.columns)
                if c not in (key, time_col)]
    t_us = "_t_us"
    keyed = df.where(F.col(key).isNotNull()).withColumn(t_us, F.unix_micros(time_col))
    hot_keys = []
    if hot_rows:
        rate = min(1.0, 100.0 / hot_rows)
        sampled = keyed.select(key).sample(fraction=rate, seed=17) if rate < 1.0 else keyed.select(key)
        cut = 50 if rate < 1.0 else hot_rows
        hot_keys = [r[0] for r in sampled.groupBy(key).count().where(F.col("count") >= cut)
                    .select(key).limit(max_hot_keys + 1).collect()]
        if len(hot_keys) > max_hot_keys:
            raise ValueError(f"more than {max_hot_keys} keys hold {hot_rows} rows or more; "
                             "raise hot_rows")
    cold = keyed.where(~F.col(key).isin(hot_keys)) if hot_keys else keyed
    folded = _sorted_fold(cold, key, t_us, ttl_micros, tiebreak)
    if hot_keys:
        from ledgerline.operators.ttl_chains import hot_key_decisions
        hot = hot_key_decisions(keyed.where(F.col(key).isin(hot_keys)), key, ttl_micros, tiebreak)
        folded = folded.unionByName(hot.select(*folded.columns))
    null_keys = (df.where(F.col(key).isNull())
                 .withColumn(_ADMITTED, F.lit(True))
                 .withColumn(_BLOCKED_BY, F.lit(None).cast("long")))
    return folded.drop(t_us).unionByName(null_keys)


def _sorted_fold(keyed: DataFrame, key: str, t_us: str, ttl_micros: int, tiebreak: list[str]) -> DataFrame:
    names = keyed.columns
    out_schema = T.StructType(list(keyed.schema.fields) + [
        T.StructField(_ADMITTED, T.BooleanType()), T.StructField(_BLOCKED_BY, T.LongType())])
    ordered = (keyed.repartition(key)
               .sortWithinPartitions(F.col(key).asc(), F.col(t_us).asc(),
                                     *[F.col(c).asc_nulls_first() for c in tiebreak]))
    return ordered.mapInArrow(
        _fold_kernel(names.index(key), names.index(t_us), ttl_micros, names), out_schema)


_COMPOSITE = "_dedup_key"


def dedup_ttl(df: DataFrame, keys: str | list[str], time_col: str, ttl_seconds: int = 3600,
              tiebreak: list[str] | None = None) -> DataFrame:
    """Rows admitted by the expiring-deduplication rule, columns unchanged.

    ``keys`` is one column or several; a key of several columns is null (and
    its rows always admitted) when any of them is null, and otherwise compares
    all of them exactly.
    """
    columns = df.columns
    if isinstance(keys, str) or len(keys) == 1:
        key = keys if isinstance(keys, str) else keys[0]
        decided = ttl_decisions(df, key, time_col, ttl_seconds * 1_000_000, tiebreak)
        return decided.where(F.col(_ADMITTED)).select(*columns)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # A JSON text of the key's columns compares exactly as the columns do.
    keyed = df.withColumn(_COMPOSITE, F.when(~any_null, F.to_json(F.struct(*keys))))
    order = [c for c in (tiebreak if tiebreak is not None else columns) if c not in keys]
    decided = ttl_decisions(keyed, _COMPOSITE, time_col, ttl_seconds * 1_000_000, order)
    return decided.where(F.col(_ADMITTED)).select(*columns)
