"""The Arrow Avro kernels: golden bytes, malformed input and round trips."""

from __future__ import annotations

import json
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.codec import decode_framed, encode_framed, header_ids
from ledgerline.schemas import TRANSACTION_SCHEMA_JSON, parse_record_schema

V1 = parse_record_schema(TRANSACTION_SCHEMA_JSON)
HEADER_1 = bytes.fromhex("0000000001")

# Bodies written by the Apache Avro Java encoder for two known records.
GOLDEN = [
    (("t1", 101, 12.5, "USD", 1704067200123), "047431ca01000000000000294006555344f6d18fa59863"),
    (("", -1, 0.0, "TRY", 0), "000100000000000000000654525900"),
]


def _columns(rows):
    names = [f.name for f in V1]
    types = [pa.string(), pa.int32(), pa.float64(), pa.string(), pa.int64()]
    return {n: pa.array([r[i] for r in rows], type=t) for i, (n, t) in enumerate(zip(names, types))}


def _decode(values):
    ok, cols = decode_framed(pa.array(values, type=pa.binary()), V1)
    return [tuple(c[i].as_py() for c in cols) if ok[i] else None for i in range(len(values))]


def test_encode_matches_golden_bytes():
    rows = [r for r, _ in GOLDEN]
    out = encode_framed(_columns(rows), V1, 1, len(rows)).to_pylist()
    assert [v.hex() for v in out] == ["0000000001" + body for _, body in GOLDEN]


def test_decode_golden_bytes():
    values = [HEADER_1 + bytes.fromhex(body) for _, body in GOLDEN]
    assert _decode(values) == [r for r, _ in GOLDEN]


def test_schema_id_goes_big_endian_into_the_header():
    out = encode_framed(_columns([GOLDEN[0][0]]), V1, 263, 1).to_pylist()[0]
    assert out[:5].hex() == "0000000107"


def test_malformed_values_decode_to_null_records():
    body = bytes.fromhex(GOLDEN[0][1])
    # Deliberately corrupted messages, made up for this test.
    values = [
        None,
        bytes.fromhex("0000"),  # shorter than the header
        HEADER_1,  # header only
        bytes.fromhex("0000000001047431ca01"),  # cut before the amount
        bytes.fromhex("000000000101"),  # negative string length
        HEADER_1 + bytes.fromhex("7f"),  # string longer than the payload
        HEADER_1 + bytes.fromhex("04ffff") + body[3:],  # invalid UTF-8
        HEADER_1 + bytes.fromhex("0474318080808080808080808001"),  # varint over 10 bytes
        HEADER_1 + bytes.fromhex("047431feffffff1f"),  # int beyond INT range
    ]
    assert _decode(values) == [None] * len(values)


def test_header_is_not_checked_and_trailing_bytes_are_ignored():
    body = bytes.fromhex(GOLDEN[0][1])
    assert _decode([bytes.fromhex("ffffffffff") + body + b"\x00\x01"]) == [GOLDEN[0][0]]


def test_null_field_gives_null_value_and_nan_is_canonical():
    rows = [("a", 1, None, "USD", 1), ("b", 2, float("nan"), "EUR", 2)]
    out = encode_framed(_columns(rows), V1, 1, 2).to_pylist()
    assert out[0] is None
    assert out[1].hex().endswith("000000000000f87f" + "06455552" + "04")


def test_header_ids():
    magic, sid, has = header_ids(pa.array([bytes.fromhex("0000000107aa"), b"\x00", None]))
    assert has.tolist() == [True, False, False]
    assert (magic[0], sid[0]) == (0, 263)


def test_writer_schema_with_union_and_defaults():
    v3 = parse_record_schema(json.dumps({"type": "record", "name": "T", "fields": [
        {"name": "a", "type": "string"},
        {"name": "s", "type": ["null", "string"], "default": None},
        {"name": "st", "type": "string", "default": "completed"}]}))
    cols = {"a": pa.array(["x", "y"]), "s": pa.array([None, "web"]), "st": pa.array(["c", "d"])}
    values = encode_framed(cols, v3, 3, 2)
    ok, decoded = decode_framed(values, v3)
    assert ok.tolist() == [True, True]
    assert [c.to_pylist() for c in decoded] == [["x", "y"], [None, "web"], ["c", "d"]]
    # A union branch other than 0 or 1 is malformed.
    bad = pa.array([bytes.fromhex("0000000003") + b"\x02x" + b"\x04"], type=pa.binary())
    assert decode_framed(bad, v3)[0].tolist() == [False]


def test_unsupported_schema_is_rejected():
    for t in ["float", "bytes", {"type": "array", "items": "int"}, ["null", "int"]]:
        schema = json.dumps({"type": "record", "name": "T", "fields": [{"name": "f", "type": t}]})
        try:
            parse_record_schema(schema)
        except ValueError:
            continue
        raise AssertionError(f"{t} was accepted")


records_st = st.tuples(
    st.text(max_size=30),
    st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1),
    st.floats(allow_nan=False),
    st.text(max_size=5),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(records_st, min_size=1, max_size=40))
def test_round_trip(rows):
    values = encode_framed(_columns(rows), V1, 7, len(rows)).to_pylist()
    assert _decode(values) == rows


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=30))
def test_arbitrary_bytes_never_raise_and_keep_row_count(values):
    ok, cols = decode_framed(pa.array(values, type=pa.binary()), V1)
    assert len(ok) == len(values)
    assert all(len(c) == len(values) for c in cols)


def test_double_bytes_are_little_endian():
    rows = [("x", 0, 1.0, "", 0)]
    out = encode_framed(_columns(rows), V1, 1, 1).to_pylist()[0]
    assert struct.pack("<d", 1.0) in out


def test_empty_and_sliced_batches():
    ok, cols = decode_framed(pa.array([], pa.binary()), V1)
    assert len(ok) == 0 and all(len(c) == 0 for c in cols)
    rows = [("a", 1, 1.0, "X", 1), ("b", 2, 2.0, "Y", 2), ("c", 3, 3.0, "Z", 3)]
    values = encode_framed(_columns(rows), V1, 1, 3)
    ok, cols = decode_framed(values.slice(1), V1)
    assert [tuple(c[i].as_py() for c in cols) for i in range(2)] == rows[1:]
    sliced = {k: a.slice(1) for k, a in _columns(rows).items()}
    assert encode_framed(sliced, V1, 1, 2).to_pylist() == values.slice(1).to_pylist()
