"""Error paths: missing schemas, unresolvable writers, credentials in locations."""

from __future__ import annotations

import json

import pytest

from ledgerline.operators import records
from ledgerline.schemas import TRANSACTION_SCHEMA_JSON
from ledgerline.sources import catalog


def _registry(spark):
    rows = [(1, "payments.transactions-value", 1, TRANSACTION_SCHEMA_JSON)]
    return spark.createDataFrame(rows, "schema_id long, subject string, version int, schema_json string")


def test_missing_schema_version_raises(spark):
    with pytest.raises(ValueError):
        records.load_schema(spark, _registry(spark), version=7)
    assert records.load_schema(spark, _registry(spark), version=1) == TRANSACTION_SCHEMA_JSON


def test_writer_without_a_field_the_target_cannot_default(spark):
    target = json.dumps({"type": "record", "name": "T", "fields": [
        {"name": "transaction_id", "type": "string"}, {"name": "extra", "type": "string"}]})
    df = spark.createDataFrame([(b"\x00",)], "value binary")
    with pytest.raises(ValueError):
        records.decode_with_registry(df, {1: TRANSACTION_SCHEMA_JSON}, target)


def test_locations_with_credentials_are_refused(spark):
    # Made-up credentials, for this test only.
    with pytest.raises(ValueError):
        catalog.register_table(spark, "never_registered", "s3a://key:secret@bucket/gold/table")
    assert not spark.catalog.tableExists("never_registered")
