"""Framed binary Avro for flat records, as Arrow batch kernels.

A message value is a 5-byte header (byte ``0x00`` and a 4-byte big-endian
schema id) followed by one Avro binary record.  Spark's own ``from_avro`` and
``to_avro`` need the spark-avro package, so these kernels decode and encode the
flat records the transaction schemas use (string, int, long, double and a
nullable string) with NumPy over whole Arrow batches.  They run inside
``mapInArrow`` on the executors: no row passes through the driver and no row is
handled one at a time, except that text with non-ASCII bytes is checked for
valid UTF-8 individually.

Decoding is permissive: a record that ends early, has a negative or overlong
string length, an int outside the INT range, a varint longer than 10 bytes, an
unknown union branch or invalid UTF-8 becomes a null record.  Trailing bytes
are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerline.schemas import AvroField

HEADER_LEN = 5
MAX_VARINT_BYTES = 10
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


# ---------------------------------------------------------------- Arrow access

def binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets (int64), data bytes and a validity mask of a binary/string array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    large = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type)
    bufs = arr.buffers()
    off_dtype = np.int64 if large else np.int32
    if bufs[1] is None:
        offsets = np.zeros(n + 1, dtype=np.int64)
    else:
        offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~arr.is_null().to_numpy(zero_copy_only=False) if arr.null_count else np.ones(n, bool)
    return offsets, data, valid


def _validity_buffer(valid: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(valid.astype(np.uint8), bitorder="little"))


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``data[start[i]:start[i]+length[i]]`` for all rows."""
    out_off = np.zeros(len(start) + 1, dtype=np.int64)
    np.cumsum(length, out=out_off[1:])
    total = int(out_off[-1])
    if total == 0:
        return out_off, np.zeros(0, np.uint8)
    idx = np.repeat(start - out_off[:-1], length) + np.arange(total, dtype=np.int64)
    return out_off, data[idx]


def _utf8_ok(buf: np.ndarray, out_off: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per-row UTF-8 validity; only rows holding non-ASCII bytes are decoded."""
    ok = np.ones(len(rows), bool)
    if len(buf) == 0:
        return ok
    high = np.concatenate(([0], np.cumsum(buf >= 0x80)))
    n_high = high[out_off[1:]] - high[out_off[:-1]]
    for i in np.nonzero(rows & (n_high > 0))[0]:
        try:
            bytes(buf[out_off[i]:out_off[i + 1]]).decode("utf-8")
        except UnicodeDecodeError:
            ok[i] = False
    return ok


def _string_array(out_off: np.ndarray, buf: np.ndarray, valid: np.ndarray) -> pa.Array:
    n = len(valid)
    if len(buf) >= 2 ** 31 - 1:
        return pa.Array.from_buffers(pa.large_string(), n, [
            _validity_buffer(valid), pa.py_buffer(out_off), pa.py_buffer(buf)]).cast(pa.string())
    return pa.Array.from_buffers(pa.string(), n, [
        _validity_buffer(valid), pa.py_buffer(out_off.astype(np.int32)), pa.py_buffer(buf)])


# -------------------------------------------------------------------- decoding

def _read_varint(data, pos, end, ok):
    """Read one zigzag varint per row at ``pos``; rows already failed are skipped."""
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    cur = pos.copy()
    done = ~ok
    ok = ok.copy()
    for k in range(MAX_VARINT_BYTES):
        active = ~done
        if not active.any():
            break
        inb = active & (cur < end)
        short = active & ~inb
        ok &= ~short
        done |= short
        rows = np.nonzero(inb)[0]
        b = data[cur[rows]].astype(np.uint64)
        acc[rows] |= (b & np.uint64(0x7F)) << np.uint64(7 * k)
        cur[rows] += 1
        done[rows[b < 0x80]] = True
    ok &= done  # a varint still open after 10 bytes is malformed
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
    return value, cur, ok


def decode_payloads(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray,
                    fields: tuple[AvroField, ...]):
    """Decode one record per row starting at ``pos``.

    Returns the per-row success mask and, per field, the raw pieces needed to
    build its column: (start, length) for text, values for numbers, and a
    presence mask for nullable text.
    """
    pos = pos.astype(np.int64).copy()
    ok = ok.copy()
    parts = []
    for f in fields:
        if f.kind in ("string", "nullable_string"):
            if f.kind == "nullable_string":
                branch, pos_b, ok = _read_varint(data, pos, end, ok)
                ok &= (branch == 0) | (branch == 1)
                pos = np.where(ok, pos_b, pos)
                present = branch == 1
            else:
                present = np.ones(len(pos), bool)
            want = ok & present
            length, pos_l, ok_l = _read_varint(data, pos, end, want)
            ok = np.where(present, ok_l, ok)
            ok &= ~present | ((length >= 0) & (length <= end - pos_l))
            take = ok & present
            start = np.where(take, pos_l, 0)
            length = np.where(take, length, 0)
            pos = np.where(take, pos_l + length, pos)
            parts.append((start, length, present))
        elif f.kind in ("int", "long"):
            value, pos2, ok = _read_varint(data, pos, end, ok)
            if f.kind == "int":
                ok &= (value >= INT_MIN) & (value <= INT_MAX)
            pos = np.where(ok, pos2, pos)
            parts.append(value)
        elif f.kind == "double":
            ok &= (end - pos) >= 8
            rows = np.nonzero(ok)[0]
            value = np.zeros(len(pos), dtype=np.float64)
            if len(rows):
                raw = data[pos[rows][:, None] + np.arange(8)]
                value[rows] = np.ascontiguousarray(raw).view("<f8").ravel()
            pos = np.where(ok, pos + 8, pos)
            parts.append(value)
        else:
            raise ValueError(f"unsupported field kind {f.kind}")
    return ok, parts


def build_columns(data, ok, parts, fields: tuple[AvroField, ...]) -> tuple[np.ndarray, list[pa.Array]]:
    """Turn decoded pieces into Arrow columns; invalid UTF-8 fails the record."""
    gathered = {}
    for f, part in zip(fields, parts):
        if f.kind in ("string", "nullable_string"):
            start, length, present = part
            take = ok & present
            out_off, buf = _gather(data, start, np.where(take, length, 0))
            ok = ok & _utf8_ok(buf, out_off, take)
            gathered[f.name] = (out_off, buf, present)
    cols = []
    for f, part in zip(fields, parts):
        if f.kind in ("string", "nullable_string"):
            out_off, buf, present = gathered[f.name]
            cols.append(_string_array(out_off, buf, ok & present))
        elif f.kind == "int":
            cols.append(pa.array(part.astype(np.int32), mask=~ok))
        elif f.kind == "long":
            cols.append(pa.array(part, mask=~ok))
        else:
            cols.append(pa.array(part, mask=~ok))
    return ok, cols


def decode_framed(values: pa.Array, fields: tuple[AvroField, ...]) -> tuple[np.ndarray, list[pa.Array]]:
    """Decode message values (header + body) with one reader schema."""
    offsets, data, valid = binary_parts(values)
    start = offsets[:-1] + HEADER_LEN
    end = offsets[1:]
    ok = valid & (start <= end)
    ok, parts = decode_payloads(data, start, end, ok, fields)
    return build_columns(data, ok, parts, fields)


def header_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Magic byte, schema id and a has-header mask for each message value."""
    offsets, data, valid = binary_parts(values)
    has = valid & ((offsets[1:] - offsets[:-1]) >= HEADER_LEN)
    rows = np.nonzero(has)[0]
    magic = np.zeros(len(has), dtype=np.int64)
    sid = np.zeros(len(has), dtype=np.int64)
    if len(rows):
        raw = data[offsets[:-1][rows][:, None] + np.arange(HEADER_LEN)].astype(np.int64)
        magic[rows] = raw[:, 0]
        sid[rows] = (raw[:, 1] << 24) | (raw[:, 2] << 16) | (raw[:, 3] << 8) | raw[:, 4]
    return magic, sid, has


# -------------------------------------------------------------------- encoding

def _varint_segment(values: np.ndarray, valid: np.ndarray):
    zz = ((values.astype(np.int64) << 1) ^ (values.astype(np.int64) >> 63)).view(np.uint64)
    nbytes = np.ones(len(zz), dtype=np.int64)
    for k in range(1, MAX_VARINT_BYTES):
        nbytes += zz >= (np.uint64(1) << np.uint64(7 * k))
    shifts = (np.arange(MAX_VARINT_BYTES, dtype=np.uint64) * np.uint64(7))
    groups = ((zz[:, None] >> shifts[None, :]) & np.uint64(0x7F)).astype(np.uint8)
    k = np.arange(MAX_VARINT_BYTES)[None, :]
    groups |= np.where(k < (nbytes[:, None] - 1), np.uint8(0x80), np.uint8(0))
    lens = np.where(valid, nbytes, 0)
    return lens, groups[k < lens[:, None]]


def encode_framed(columns: dict[str, pa.Array], fields: tuple[AvroField, ...],
                  schema_id: int, n: int) -> pa.Array:
    """Encode rows as header + Avro body; a row with any null field gives null."""
    valid = np.ones(n, bool)
    prepared = {}
    for f in fields:
        arr = columns[f.name]
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        field_valid = ~arr.is_null().to_numpy(zero_copy_only=False) if arr.null_count else np.ones(n, bool)
        if f.kind != "nullable_string":
            valid &= field_valid
        prepared[f.name] = (arr, field_valid)

    segments = []
    header = np.array([0, (schema_id >> 24) & 0xFF, (schema_id >> 16) & 0xFF,
                       (schema_id >> 8) & 0xFF, schema_id & 0xFF], dtype=np.uint8)
    segments.append((np.where(valid, HEADER_LEN, 0), np.tile(header, int(valid.sum()))))
    for f in fields:
        arr, field_valid = prepared[f.name]
        if f.kind in ("string", "nullable_string"):
            if pa.types.is_string(arr.type):
                arr = arr.cast(pa.binary())
            elif pa.types.is_large_string(arr.type):
                arr = arr.cast(pa.large_binary())
            offsets, data, _ = binary_parts(arr)
            present = valid & field_valid
            if f.kind == "nullable_string":
                segments.append(_varint_segment(present.astype(np.int64), valid))
            lens = np.where(present, offsets[1:] - offsets[:-1], 0)
            segments.append(_varint_segment(lens, present))
            _, buf = _gather(data, offsets[:-1], lens)
            segments.append((lens, buf))
        elif f.kind in ("int", "long"):
            vals = arr.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            segments.append(_varint_segment(vals, valid))
        else:
            vals = arr.fill_null(0.0).to_numpy(zero_copy_only=False).astype("<f8")
            vals = np.where(np.isnan(vals), np.float64("nan"), vals)  # canonical NaN bits
            raw = vals.view(np.uint8).reshape(n, 8)
            segments.append((np.where(valid, 8, 0), raw[valid].ravel()))

    lens = np.stack([s[0] for s in segments], axis=1).astype(np.int64)
    row_len = lens.sum(axis=1)
    out_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(row_len, out=out_off[1:])
    out = np.zeros(int(out_off[-1]), dtype=np.uint8)
    seg_start = out_off[:-1].copy()
    for j, (seg_lens, seg_data) in enumerate(segments):
        seg_lens = seg_lens.astype(np.int64)
        total = int(seg_lens.sum())
        if total:
            src_off = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(seg_lens, out=src_off[1:])
            target = np.repeat(seg_start - src_off[:-1], seg_lens) + np.arange(total, dtype=np.int64)
            out[target] = seg_data
        seg_start = seg_start + seg_lens
    return pa.Array.from_buffers(pa.binary(), n, [
        _validity_buffer(valid), pa.py_buffer(out_off.astype(np.int32)), pa.py_buffer(out)])
