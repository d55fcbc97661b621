"""Record operators: framing, decoding, flattening and event time.

Each operator is a pure ``DataFrame -> DataFrame`` function that works on batch
and streaming input alike.  Decoding and encoding run as Arrow batch kernels
on the executors (see :mod:`ledgerline.operators.codec`); everything else is
built-in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import epoch_to_timestamp, strip_header
from ledgerline.operators import codec
from ledgerline.schemas import (
    SILVER_COLUMNS,
    AvroField,
    parse_record_schema,
    record_struct,
)


def strip_headers(df: DataFrame, value_col: str = "value", out_col: str = "payload") -> DataFrame:
    """Replace the message value by its payload, the bytes after the 5-byte header."""
    return df.withColumn(out_col, strip_header(value_col)).drop(value_col) \
        if out_col != value_col else df.withColumn(value_col, strip_header(value_col))


def decode_records(df: DataFrame, schema_json: str, value_col: str = "value",
                   record_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Decode each framed message value into a struct, permissively.

    The header is skipped unchecked and the body is read with ``schema_json``.
    A payload that cannot be decoded gives a null record; the row count never
    changes and no payload fails the job.  ``keep`` lists the columns carried
    through (all but the value by default); only they and the value are sent to
    the decoding kernel.
    """
    fields = parse_record_schema(schema_json)
    keep = [c for c in df.columns if c != value_col] if keep is None else list(keep)
    source = df.select(*keep, *([] if value_col in keep else [value_col]))
    out_schema = T.StructType([source.schema[c] for c in keep]
                              + [T.StructField(record_col, record_struct(fields))])
    names = [f.name for f in fields]

    def kernel(batches):
        for batch in batches:
            ok, cols = codec.decode_framed(batch.column(value_col), fields)
            record = pa.StructArray.from_arrays(cols, names=names, mask=pa.array(~ok))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [record], names=keep + [record_col])

    return source.mapInArrow(kernel, out_schema)


def flatten_record(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Promote the record's fields to columns and drop every other column."""
    return df.select(f"{record_col}.*")


def with_event_time(df: DataFrame, col: str = "timestamp", unit: str = "ms",
                    out_col: str = "event_timestamp") -> DataFrame:
    """Add the instant ``col`` units after the epoch, keeping the raw field.

    Null or out-of-range values give null instead of failing the job.
    """
    return df.withColumn(out_col, epoch_to_timestamp(col, unit))


def refine(df: DataFrame, schema_json: str, value_col: str = "value", unit: str = "ms") -> DataFrame:
    """Bronze envelopes to silver rows: strip, decode, flatten, add event time.

    One silver row per message; undecodable payloads give all-null rows.
    """
    decoded = decode_records(df, schema_json, value_col=value_col, keep=[])
    return with_event_time(flatten_record(decoded), "timestamp", unit).select(*SILVER_COLUMNS)


def quarantine_reasons(messages: DataFrame, schema_json: str) -> DataFrame:
    """Messages that cannot become silver rows, with the reason.

    'null_value' when the value is null, 'too_short' when it has 5 bytes or
    fewer, 'undecodable' when the payload fails to decode with the reader
    schema.  Every other message decodes; quarantined plus decodable is all.
    """
    decoded = decode_records(messages, schema_json, keep=["topic", "partition", "offset", "value"])
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.length("value") <= 5, "too_short")
              .when(F.col("record").isNull(), "undecodable"))
    return decoded.select("topic", "partition", "offset", "value", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def encode_records(df: DataFrame, schema_json: str, schema_id: int,
                   out_col: str = "value") -> DataFrame:
    """Add the framed binary Avro encoding of each row's record fields.

    The value is byte ``0x00``, the schema id as 4 big-endian bytes and the
    fields in schema order; it is null when a required field is null.
    """
    fields = parse_record_schema(schema_json)
    if not 0 <= schema_id < 2 ** 32:
        raise ValueError("schema id must fit 4 unsigned bytes")
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, T.BinaryType())])
    names = list(df.columns)

    def kernel(batches):
        for batch in batches:
            cols = {f.name: batch.column(f.name) for f in fields}
            value = codec.encode_framed(cols, fields, schema_id, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [value],
                                             names=names + [out_col])

    return df.mapInArrow(kernel, out_schema)


def decode_with_registry(df: DataFrame, writers: dict[int, str], target_json: str,
                         value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode each message with the writer schema its header names.

    ``writers`` maps schema ids to writer schemas (the registry, a small and
    bounded table).  Each record is resolved to ``target_json`` by Avro's rules:
    fields missing from the writer take the target's default.  A message whose
    header byte is not 0, whose id is unknown or whose body is malformed gives
    null fields; ``schema_id`` is null only when the value is shorter than 5
    bytes.
    """
    target = parse_record_schema(target_json)
    parsed = {int(sid): parse_record_schema(js) for sid, js in writers.items()}
    for sid, fields in parsed.items():
        names = {f.name for f in fields}
        for f in target:
            if f.name not in names and not f.has_default:
                raise ValueError(f"writer schema {sid} lacks {f.name!r} and the target has no default")
    keep = [c for c in df.columns if c != value_col] if keep is None else list(keep)
    source = df.select(*keep, *([] if value_col in keep else [value_col]))
    target_struct = record_struct(target)
    out_schema = T.StructType([source.schema[c] for c in keep]
                              + [T.StructField("schema_id", T.LongType())] + list(target_struct.fields))

    def kernel(batches):
        for batch in batches:
            values = batch.column(value_col)
            n = batch.num_rows
            magic, sid, has = codec.header_ids(values)
            out = {f.name: pa.nulls(n, type=_arrow_type(f)) for f in target}
            for writer_id, fields in parsed.items():
                rows = np.nonzero(has & (magic == 0) & (sid == writer_id))[0]
                if len(rows) == 0:
                    continue
                ok, cols = codec.decode_framed(values.take(pa.array(rows)), fields)
                decoded = dict(zip([f.name for f in fields], cols))
                for f in target:
                    if f.name in decoded:
                        piece = decoded[f.name]
                    elif f.default is None:
                        piece = pa.nulls(len(rows), type=_arrow_type(f))
                    else:
                        piece = pa.array([f.default] * len(rows), type=_arrow_type(f), mask=~ok)
                    out[f.name] = _scatter(out[f.name], rows, piece, n)
            sid_arr = pa.array(sid, mask=~has)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [sid_arr] + [out[f.name] for f in target],
                names=keep + ["schema_id"] + [f.name for f in target])

    return source.mapInArrow(kernel, out_schema)


def _arrow_type(f: AvroField) -> pa.DataType:
    return {"string": pa.string(), "nullable_string": pa.string(), "int": pa.int32(),
            "long": pa.int64(), "double": pa.float64()}[f.kind]


def _scatter(base: pa.Array, rows: np.ndarray, piece: pa.Array, n: int) -> pa.Array:
    """Place ``piece`` at ``rows`` of ``base`` (rows are increasing)."""
    idx = np.full(n, -1, dtype=np.int64)
    idx[rows] = np.arange(len(rows))
    prior = np.nonzero(idx < 0)[0]
    combined = pa.concat_arrays([piece, base.take(pa.array(prior))])
    order = np.empty(n, dtype=np.int64)
    order[rows] = np.arange(len(rows))
    order[prior] = len(rows) + np.arange(len(prior))
    return combined.take(pa.array(order))


def load_schema(spark, registry: DataFrame, version: int | None = None, schema_id: int | None = None) -> str:
    """Fetch one schema's JSON from the registry table, failing when absent.

    The registry is a small table of schema versions; only the one matching
    row is brought to the driver.
    """
    cond = F.lit(True)
    if version is not None:
        cond = cond & (F.col("version") == version)
    if schema_id is not None:
        cond = cond & (F.col("schema_id") == schema_id)
    rows = registry.where(cond).select("schema_json").limit(2).collect()
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"schema not found in registry (version={version}, id={schema_id})")
    return rows[0][0]


def load_registry(registry: DataFrame, max_versions: int = 10_000) -> dict[int, str]:
    """All registered writer schemas by id; the registry's size is checked."""
    rows = registry.select("schema_id", "schema_json").limit(max_versions + 1).collect()
    if len(rows) > max_versions:
        raise ValueError("schema registry is larger than expected")
    return {int(r[0]): r[1] for r in rows}
