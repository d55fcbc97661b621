"""Schemas of every layer of the lake, and parsing of flat Avro record schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T

# The version-1 wire schema of a transaction, as registered for the topic.
TRANSACTION_SCHEMA_JSON = json.dumps({
    "type": "record",
    "name": "Transaction",
    "fields": [
        {"name": "transaction_id", "type": "string"},
        {"name": "customer_id", "type": "int"},
        {"name": "amount", "type": "double"},
        {"name": "currency", "type": "string"},
        {"name": "timestamp", "type": "long"},
    ],
})

TRANSACTION_FIELDS = ["transaction_id", "customer_id", "amount", "currency", "timestamp"]

TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

SILVER = T.StructType(TRANSACTION.fields + [T.StructField("event_timestamp", T.TimestampType())])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Columns of a topic source (Kafka's envelope), stored unchanged in bronze.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Records offered to the producer, before they are mapped to the wire schema.
OFFER = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("offered_at", T.TimestampType()),
])
OFFER_COLUMNS = [f.name for f in OFFER.fields]

DEFAULT_TOPIC = "payments.transactions"

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "nullable_string": T.StringType(),
}


@dataclass(frozen=True)
class AvroField:
    """One field of a flat record: its name, wire kind and default."""

    name: str
    kind: str  # string | int | long | double | nullable_string
    has_default: bool = False
    default: Any = None


def parse_record_schema(schema_json: str) -> tuple[AvroField, ...]:
    """Parse a flat Avro record schema.

    Only the types the transaction schemas use are accepted: ``string``,
    ``int``, ``long``, ``double`` and the union ``["null", "string"]``.  Any
    other schema is rejected before a job starts.
    """
    if schema_json is None:
        raise ValueError("schema is missing")
    doc = json.loads(schema_json)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("only Avro record schemas are supported")
    fields = []
    for f in doc.get("fields", []):
        t = f["type"]
        if isinstance(t, str) and t in ("string", "int", "long", "double"):
            kind = t
        elif isinstance(t, list) and t == ["null", "string"]:
            kind = "nullable_string"
        else:
            raise ValueError(f"unsupported type for field {f['name']!r}: {t!r}")
        fields.append(AvroField(f["name"], kind, "default" in f, f.get("default")))
    if not fields:
        raise ValueError("record schema has no fields")
    return tuple(fields)


def record_struct(fields: tuple[AvroField, ...]) -> T.StructType:
    """The Spark struct that a record with these fields decodes to."""
    return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind]) for f in fields])
