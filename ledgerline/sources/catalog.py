"""Catalog registration: make gold tables queryable by name with Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import current_location


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_of(spark: SparkSession, quoted: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").where("col_name = 'Provider'").select("data_type").collect()
    return rows[0][0].lower() if rows else ""


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Point catalog table ``name`` at the current files of ``path``.

    The entry is created once and re-pointed on later calls, never duplicated;
    it takes the columns of the current files.
    The location is a plain path: credentials come from the Hadoop
    configuration, never from the path.
    """
    authority = path.split("://", 1)[1].split("/", 1)[0] if "://" in path else ""
    if "@" in authority:
        raise ValueError("table locations must not carry credentials")
    location = path if fmt == "delta" else current_location(spark, path)
    q = _quote(name)
    exists = spark.catalog.tableExists(name)
    if exists and (_format_of(spark, q) != fmt.lower()
                   or spark.table(name).schema != spark.read.format(fmt).load(location).schema):
        # New columns or another format need a new entry; dropping an external one removes no files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table, which this does not replace")
        spark.sql(f"DROP TABLE {q}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {q}")
    else:
        spark.sql(f"CREATE TABLE {q} USING {fmt} LOCATION '{location}'")
    return location


def registered_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: its name, its columns in order and its row count."""
    parts = []
    for name in names:
        table = spark.table(name)
        parts.append(table.agg(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(c) for c in table.columns]).alias("column_names"),
            F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)
