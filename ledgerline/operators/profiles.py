"""Data-quality and monitoring profiles of silver rows and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import header_byte, header_schema_id, utc_date
from ledgerline.schemas import TRANSACTION_FIELDS


def validate_silver(silver: DataFrame) -> DataFrame:
    """Each row's transaction id and the first rule it breaks, or null.

    'undecodable' when all five wire fields are null, else 'missing_field'
    when some are, else 'amount_not_finite' for NaN or infinite amounts.
    """
    nulls = [F.col(c).isNull() for c in TRANSACTION_FIELDS]
    all_null = nulls[0]
    any_null = nulls[0]
    for c in nulls[1:]:
        all_null = all_null & c
        any_null = any_null | c
    amount = F.col("amount")
    not_finite = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    reason = (F.when(all_null, "undecodable").when(any_null, "missing_field")
              .when(not_finite, "amount_not_finite"))
    return silver.select("transaction_id", reason.alias("reason"))


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values for every column.

    Text compares exactly; all NaN values count as one value and 0.0 equals
    -0.0 (Spark normalises both in grouping keys).  One aggregation pass with
    a distinct count per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(c).alias(f"_nn_{c}"))
        aggs.append(F.count_distinct(c).alias(f"_d_{c}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _rows - _nn_{c}, _d_{c}" for c in df.columns)
    return wide.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column_name, null_count, distinct_count)", "_rows"
    ).select("column_name", F.col("_rows").alias("row_count"),
             F.col("null_count").cast("long"), F.col("distinct_count").cast("long"))


def duplicate_report(silver: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """How many silver rows repeat: one row of counts.

    Per-id counts come from one partial aggregation; the distinct-row count
    from a second, and both are one-row results.
    """
    per_id = silver.groupBy(id_col).agg(F.count(F.lit(1)).alias("c"))
    has_id = F.col(id_col).isNotNull()
    distinct_rows = silver.dropDuplicates().agg(F.count(F.lit(1))).scalar()
    return per_id.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("c"))), F.lit(0)).cast("long").alias("null_id_rows"),
        F.count(F.when(has_id, 1)).alias("distinct_ids"),
        F.count(F.when(has_id & (F.col("c") > 1), 1)).alias("repeated_ids"),
        (F.coalesce(F.sum(F.when(has_id, F.col("c"))), F.lit(0))
         - F.count(F.when(has_id, 1))).cast("long").alias("extra_rows"),
    ).withColumn("exact_repeats", (F.col("total_rows") - distinct_rows).cast("long"))


def conflicting_ids(silver: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Ids whose rows differ in (customer_id, amount, currency, timestamp).

    A version is a distinct such tuple, nulls equal and NaN equal.
    """
    version = F.struct("customer_id", "amount", "currency", "timestamp")
    finite = F.when(~F.isnan("amount"), F.col("amount"))
    return (silver.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
                F.count_distinct(version).alias("versions"),
                F.count(F.lit(1)).alias("row_count"),
                F.min(finite).alias("min_amount"),
                F.max(finite).alias("max_amount"))
            .where(F.col("versions") > 1))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and time range, null values."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )


def header_audit(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages per (framing byte, schema id) and whether the registry knows the id.

    Messages are counted before the join, so it is small on both sides.
    """
    counts = messages.groupBy(header_byte("value").alias("magic_byte"),
                              header_schema_id("value").alias("schema_id")) \
        .agg(F.count(F.lit(1)).alias("messages"))
    known = registry.select(F.col("schema_id").alias("_known")).distinct()
    joined = counts.join(known, counts["schema_id"] == known["_known"], "left")
    return joined.select("magic_byte", "schema_id", "messages",
                         (F.coalesce(F.col("magic_byte") == 0, F.lit(False))
                          & F.col("_known").isNotNull()).alias("registered"))


def lateness_profile(decoded: DataFrame, message_time: str = "timestamp",
                     event_millis: str = "event_millis") -> DataFrame:
    """Per UTC date of message time, how far event times lag message times.

    Buckets of lag (message time minus event time): future (< 0), under a
    minute, a minute to an hour, an hour to a day, over a day.  The lag is
    exact: it is taken in microseconds as a wide decimal, so no event time,
    however far off, overflows or falls between buckets.
    """
    lag = F.col("_lag")
    wide = "decimal(38,0)"
    rows = (decoded.where(F.col(event_millis).isNotNull())
            .withColumn("_lag", F.unix_micros(message_time).cast(wide)
                        - F.col(event_millis).cast(wide) * F.lit(1000).cast(wide)))

    def bucket(cond):
        return F.count(F.when(cond, 1))

    return rows.groupBy(utc_date(message_time).alias("message_date")).agg(
        F.count(F.lit(1)).alias("decoded"),
        bucket(lag < 0).alias("future"),
        bucket((lag >= 0) & (lag < 60_000_000)).alias("lag_under_1m"),
        bucket((lag >= 60_000_000) & (lag < 3_600_000_000)).alias("lag_1m_1h"),
        bucket((lag >= 3_600_000_000) & (lag < 86_400_000_000)).alias("lag_1h_1d"),
        bucket(lag >= 86_400_000_000).alias("lag_over_1d"),
    )


def currency_variants(silver: DataFrame) -> DataFrame:
    """Raw currency texts grouped under their trimmed, upper-cased code.

    Shows how one code is spelled in the data ('USD', 'usd', ' USD') and flags
    texts with non-ASCII characters, such as look-alike letters, which no
    normalisation maps back.  Null currencies are left out.
    """
    code = F.upper(F.trim(F.col("currency")))
    return (silver.where(F.col("currency").isNotNull())
            .groupBy(code.alias("normalized"), F.col("currency").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("non_ascii", F.col("raw").rlike("[^\\x00-\\x7F]")))


def amount_anomalies(silver: DataFrame) -> DataFrame:
    """Per currency text: rows and counts of suspicious amounts.

    Missing, NaN, negative, zero, more than two decimals, and at least
    1,000,000 in magnitude.  Every count is a conditional count in one pass.
    """
    a = F.col("amount")
    finite = a.isNotNull() & ~F.isnan(a)

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return silver.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(a.isNull()).alias("missing"),
        count_if(F.isnan(a)).alias("nan"),
        count_if(finite & (a < 0)).alias("negative"),
        count_if(finite & (a == 0)).alias("zero"),
        count_if(finite & (F.abs(a) < 1e15) & (F.round(a, 2) != a)).alias("over_two_decimals"),
        count_if(finite & (F.abs(a) >= 1_000_000)).alias("huge"),
    )


def ingest_counts(mapped_offers: DataFrame, decisions: DataFrame,
                  silver: DataFrame | None = None, reason_col: str = "reason") -> DataFrame:
    """One row accounting for the producer: offered, invalid, sent, blocked.

    ``mapped_offers`` are all offers with their validation ``reason`` (null
    when valid); ``decisions`` are the valid offers with ``_admitted``.  With
    ``silver``, ``undecodable`` counts rows whose five wire fields are all
    null.  ``offered == invalid + sent + duplicates_blocked`` always holds.
    """
    sent = decisions.where(F.col("_admitted")).agg(F.count(F.lit(1))).scalar()
    counts = mapped_offers.agg(
        F.count(F.lit(1)).alias("offered"),
        F.count(F.col(reason_col)).alias("invalid"),
        F.count(F.when(F.col(reason_col).isNull(), 1)).alias("_valid"))
    out = counts.select("offered", "invalid", sent.alias("sent"),
                        (F.col("_valid") - sent).alias("duplicates_blocked"))
    if silver is not None:
        all_null = F.lit(True)
        for c in TRANSACTION_FIELDS:
            all_null = all_null & F.col(c).isNull()
        undecodable = silver.where(all_null).agg(F.count(F.lit(1))).scalar()
        out = out.withColumn("undecodable", undecodable)
    return out
