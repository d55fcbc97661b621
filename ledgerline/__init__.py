"""ledgerline: a Spark-native payment-transaction lake.

Offered payment records are validated, deduplicated within an expiry period and
framed as binary Avro messages; topic messages land unchanged in a bronze table,
are decoded into typed silver rows, and summarised into gold tables that Spark
SQL can query by name.  Every step is a DataFrame or Structured Streaming
operator that runs on stock PySpark with Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
