"""Batch jobs over the silver table (``refined_transactions``).

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Where the result can be stated in SQL, the SQL is kept beside the
job as a constant (DuckDB dialect, tables as views of the same names); the
test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import MICROS_PER_DAY
from ledgerline.operators import charges, dedup, profiles, sequences, sketches, summaries
from ledgerline.sources.tables import read_table, table_file

SILVER_TABLE = "refined_transactions"


def load_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The silver table of a folder of tables, as a snapshot."""
    return read_table(spark, table_file(tables, SILVER_TABLE))


# ------------------------------------------------------------------ snapshot

SNAPSHOT_SQL = "SELECT * FROM refined_transactions"


def snapshot_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every silver row with its six columns, as one batch."""
    return load_silver(spark, tables)


# ----------------------------------------------------------------- summaries

CUSTOMER_SPENDING_SQL = """
SELECT customer_id, sum(amount) AS total_spent, count(transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM refined_transactions GROUP BY customer_id
"""

CURRENCY_STATS_SQL = """
SELECT currency, sum(amount) AS total_volume, count(transaction_id) AS total_count
FROM refined_transactions GROUP BY currency
"""

_MONEY = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))"

CUSTOMER_SPENDING_DECIMAL_SQL = f"""
SELECT customer_id, CAST(sum(m) AS DOUBLE) AS total_spent,
       count(transaction_id) AS transaction_count,
       CAST(sum(m) AS DOUBLE) / count(m) AS avg_transaction_value
FROM (SELECT *, {_MONEY} AS m FROM refined_transactions) GROUP BY customer_id
"""

CURRENCY_STATS_DECIMAL_SQL = f"""
SELECT currency, CAST(sum(m) AS DOUBLE) AS total_volume, count(transaction_id) AS total_count
FROM (SELECT *, {_MONEY} AS m FROM refined_transactions) GROUP BY currency
"""

CUSTOMER_CURRENCY_SPENDING_SQL = """
SELECT customer_id, currency, sum(amount) AS total_spent, count(transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM refined_transactions GROUP BY customer_id, currency
"""

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000.0) AS INTEGER))"

DAILY_CURRENCY_VOLUME_SQL = f"""
SELECT {_UTC_DATE.format(c='event_timestamp')} AS event_date, currency,
       sum(amount) AS total_volume, count(transaction_id) AS total_count
FROM refined_transactions GROUP BY 1, 2
"""

CUSTOMER_DAILY_SPEND_SQL = f"""
SELECT customer_id, {_UTC_DATE.format(c='event_timestamp')} AS event_date,
       sum(amount) AS total_spent, count(transaction_id) AS transaction_count
FROM refined_transactions GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spent
FROM (SELECT customer_id, sum(amount) AS total_spent FROM refined_transactions
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE total_spent IS NOT NULL AND NOT isnan(total_spent)
ORDER BY rank LIMIT 100
"""

CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT customer_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(DISTINCT floor(epoch_us(event_timestamp) / 86400000000.0)) AS active_days,
       count(*) AS row_count
FROM refined_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DISTINCT_CUSTOMERS_BY_CURRENCY_SQL = """
SELECT currency, count(DISTINCT customer_id) AS customers FROM refined_transactions GROUP BY currency
"""

HOT_CUSTOMER_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id) AS INTEGER) AS rank,
       customer_id, row_count,
       CAST(row_count AS DOUBLE) / (SELECT count(*) FROM refined_transactions) AS share
FROM (SELECT customer_id, count(*) AS row_count FROM refined_transactions
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""


def customer_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Total, count and mean amount per customer over all silver rows."""
    return summaries.spending_by_customer(load_silver(spark, tables))


def currency_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Total volume and transaction count per currency over all silver rows."""
    return summaries.stats_by_currency(load_silver(spark, tables))


def customer_spending_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """Customer summary summed as exact two-decimal money."""
    return summaries.spending_by_customer_exact(load_silver(spark, tables))


def currency_stats_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """Currency statistics summed as exact two-decimal money."""
    return summaries.stats_by_currency_exact(load_silver(spark, tables))


def customer_currency_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per customer and currency."""
    return summaries.spending_by_customer_currency(load_silver(spark, tables))


def daily_currency_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Volume and count per UTC event date and currency."""
    return summaries.daily_currency_volume(load_silver(spark, tables))


def customer_daily_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Spend and count per customer and UTC event date."""
    return summaries.customer_daily_spend(load_silver(spark, tables))


def top_customers_by_spend(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 customers with the highest total spend."""
    return summaries.top_customers_by_spend(load_silver(spark, tables), 100)


def customer_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """First and last event, active days and rows per customer."""
    return summaries.customer_activity_span(load_silver(spark, tables))


def distinct_customers_by_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct customers per currency."""
    return summaries.distinct_customers_by_currency(load_silver(spark, tables))


def hot_customer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the most rows and their share of all rows."""
    return summaries.hot_customers(load_silver(spark, tables), 10)


# -------------------------------------------------------------- duplicates

SILVER_DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM refined_transactions"

_FIRST_PER_ID = """
SELECT transaction_id, customer_id, amount, currency, timestamp, event_timestamp
FROM refined_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY timestamp ASC NULLS LAST, amount ASC NULLS LAST,
             currency ASC NULLS LAST, customer_id ASC NULLS LAST) = 1
"""

SILVER_DEDUP_BY_TRANSACTION_SQL = _FIRST_PER_ID

CUSTOMER_SPENDING_DEDUPED_SQL = f"""
SELECT customer_id, sum(amount) AS total_spent, count(*) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM ({_FIRST_PER_ID}) GROUP BY customer_id
"""

CURRENCY_STATS_DEDUPED_SQL = f"""
SELECT currency, sum(amount) AS total_volume, count(*) AS total_count
FROM ({_FIRST_PER_ID}) GROUP BY currency
"""

CONFLICTING_DUPLICATES_SQL = """
WITH v AS (SELECT DISTINCT transaction_id, customer_id, amount, currency, timestamp
           FROM refined_transactions WHERE transaction_id IS NOT NULL),
     vc AS (SELECT transaction_id, count(*) AS versions FROM v GROUP BY transaction_id),
     r AS (SELECT transaction_id, count(*) AS row_count,
                  min(CASE WHEN NOT isnan(amount) THEN amount END) AS min_amount,
                  max(CASE WHEN NOT isnan(amount) THEN amount END) AS max_amount
           FROM refined_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT r.transaction_id, vc.versions, r.row_count, r.min_amount, r.max_amount
FROM r JOIN vc ON r.transaction_id = vc.transaction_id WHERE vc.versions > 1
"""

DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT (SELECT count(*) FROM refined_transactions) AS total_rows,
       (SELECT count(*) FROM refined_transactions WHERE transaction_id IS NULL) AS null_id_rows,
       (SELECT count(DISTINCT transaction_id) FROM refined_transactions) AS distinct_ids,
       (SELECT count(*) FROM (SELECT transaction_id FROM refined_transactions
                              WHERE transaction_id IS NOT NULL
                              GROUP BY transaction_id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(transaction_id) - count(DISTINCT transaction_id) FROM refined_transactions) AS extra_rows,
       (SELECT count(*) FROM refined_transactions)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM refined_transactions)) AS exact_repeats
"""


def silver_dedup_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct silver row once."""
    return dedup.drop_exact_repeats(load_silver(spark, tables))


def silver_dedup_by_transaction(spark: SparkSession, tables: str) -> DataFrame:
    """One silver row per transaction id, the earliest by event time."""
    return dedup.first_per_id(load_silver(spark, tables))


def customer_spending_deduped(spark: SparkSession, tables: str) -> DataFrame:
    """Customer summary counting each transaction id once."""
    kept = dedup.first_per_id(load_silver(spark, tables))
    return summaries.spending_by_customer(kept)


def currency_stats_deduped(spark: SparkSession, tables: str) -> DataFrame:
    """Currency statistics counting each transaction id once."""
    kept = dedup.first_per_id(load_silver(spark, tables))
    return summaries.stats_by_currency(kept)


def conflicting_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Transaction ids whose silver rows disagree."""
    return profiles.conflicting_ids(load_silver(spark, tables))


def duplicate_transaction_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many silver rows are repeats, in one row."""
    return profiles.duplicate_report(load_silver(spark, tables))


# ----------------------------------------------------------------- quality

SILVER_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM refined_transactions"
    for c in ["transaction_id", "customer_id", "amount", "currency", "timestamp", "event_timestamp"])

SILVER_VALIDATE_RECORDS_SQL = """
SELECT transaction_id,
  CASE WHEN transaction_id IS NULL AND customer_id IS NULL AND amount IS NULL
            AND currency IS NULL AND timestamp IS NULL THEN 'undecodable'
       WHEN transaction_id IS NULL OR customer_id IS NULL OR amount IS NULL
            OR currency IS NULL OR timestamp IS NULL THEN 'missing_field'
       WHEN isnan(amount) OR isinf(amount) THEN 'amount_not_finite' END AS reason
FROM refined_transactions
"""


def silver_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Null and distinct counts for every silver column."""
    return profiles.column_profile(load_silver(spark, tables))


def silver_validate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each silver row's id and the rule it breaks, if any."""
    return profiles.validate_silver(load_silver(spark, tables))


CURRENCY_CODE_VARIANTS_SQL = """
SELECT upper(trim(currency)) AS normalized, currency AS raw, count(*) AS rows,
       regexp_matches(currency, '[^\\x00-\\x7F]') AS non_ascii
FROM refined_transactions WHERE currency IS NOT NULL GROUP BY currency
"""

AMOUNT_ANOMALY_REPORT_SQL = """
SELECT currency, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NULL) AS missing,
       count(*) FILTER (WHERE isnan(amount)) AS nan,
       count(*) FILTER (WHERE NOT isnan(amount) AND amount < 0) AS negative,
       count(*) FILTER (WHERE NOT isnan(amount) AND amount = 0) AS zero,
       count(*) FILTER (WHERE NOT isnan(amount) AND abs(amount) < 1e15
                        AND round(amount, 2) <> amount) AS over_two_decimals,
       count(*) FILTER (WHERE NOT isnan(amount) AND abs(amount) >= 1000000) AS huge
FROM refined_transactions GROUP BY currency
"""


CURRENCY_NORMALIZED_SPENDING_SQL = """
SELECT customer_id, upper(trim(currency)) AS currency_code, sum(amount) AS total_spent,
       count(transaction_id) AS transaction_count, count(DISTINCT currency) AS raw_variants
FROM refined_transactions GROUP BY 1, 2
"""


def currency_normalized_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per customer and trimmed, upper-cased currency code, with raw variants."""
    return summaries.spending_by_customer_code(load_silver(spark, tables))


def currency_code_variants(spark: SparkSession, tables: str) -> DataFrame:
    """How each currency code is spelled across silver rows."""
    return profiles.currency_variants(load_silver(spark, tables))


def amount_anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Suspicious amounts per currency: missing, NaN, negative, zero, odd scale, huge."""
    return profiles.amount_anomalies(load_silver(spark, tables))


# ------------------------------------------------------ sketches and ranks

AMOUNT_PERCENTILES_EXACT_SQL = """
WITH v AS (SELECT currency, amount FROM refined_transactions
           WHERE currency IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
     r AS (SELECT currency, amount,
                  row_number() OVER (PARTITION BY currency ORDER BY amount) AS rn,
                  count(*) OVER (PARTITION BY currency) AS n FROM v)
SELECT currency, any_value(n) AS n,
       min(CASE WHEN rn >= (n * 50 + 99) // 100 THEN amount END) AS p50,
       min(CASE WHEN rn >= (n * 90 + 99) // 100 THEN amount END) AS p90,
       min(CASE WHEN rn >= (n * 99 + 99) // 100 THEN amount END) AS p99
FROM r GROUP BY currency
"""


def approx_distinct_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and estimated distinct customers per UTC event date."""
    return sketches.approx_distinct_customers_daily(load_silver(spark, tables))


def approx_distinct_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and estimated distinct transaction ids per currency."""
    return sketches.approx_distinct_ids(load_silver(spark, tables))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per currency."""
    return sketches.approx_amount_quantiles(load_silver(spark, tables))


def amount_percentiles_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile per currency."""
    return sketches.exact_amount_percentiles(load_silver(spark, tables))


def approx_top_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers holding at least 1% of silver rows, with estimated counts."""
    return sketches.heavy_hitters(load_silver(spark, tables), "customer_id", 0.01)


# --------------------------------------------------------------- sequences

CUSTOMER_RUNNING_TOTAL_SQL = """
SELECT customer_id, event_timestamp, transaction_id, amount,
       sum(amount) OVER (PARTITION BY customer_id ORDER BY event_timestamp
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM refined_transactions WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

CUSTOMER_SESSIONS_SQL = """
WITH r AS (SELECT customer_id, event_timestamp, amount,
                  lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS prev
           FROM refined_transactions WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE
                              THEN 1 ELSE 0 END)
                     OVER (PARTITION BY customer_id ORDER BY event_timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, sum(amount) AS total_amount
FROM s GROUP BY customer_id, sid
"""

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def customer_running_total(spark: SparkSession, tables: str) -> DataFrame:
    """Running total of each customer's spend in event-time order."""
    silver = load_silver(spark, tables)
    return sequences.running_total(silver, bucket_micros=MICROS_PER_DAY).select(
        "customer_id", "event_timestamp", "transaction_id", "amount", "running_total")


def customer_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Activity sessions per customer, split at gaps over 30 minutes."""
    return sequences.sessions(load_silver(spark, tables), SESSION_GAP_MICROS)


# -------------------------------------------------------------- conversion

#: Rates into US dollars, each valid from its date until the currency's next one.
USD_RATES: tuple[charges.Rate, ...] = (
    ("USD", dt.date(2025, 10, 1), 1.0),
    ("EUR", dt.date(2025, 10, 1), 1.17),
    ("EUR", dt.date(2025, 11, 1), 1.16),
    ("EUR", dt.date(2025, 12, 1), 1.18),
    ("TRY", dt.date(2025, 10, 1), 0.024),
    ("TRY", dt.date(2025, 11, 15), 0.0235),
)

CUSTOMER_SPENDING_CONVERTED_SQL = """
WITH rates(code, valid_from, rate) AS (VALUES
        ('USD', DATE '2025-10-01', 1.0::DOUBLE), ('EUR', DATE '2025-10-01', 1.17), ('EUR', DATE '2025-11-01', 1.16),
        ('EUR', DATE '2025-12-01', 1.18), ('TRY', DATE '2025-10-01', 0.024), ('TRY', DATE '2025-11-15', 0.0235)),
     paid AS (SELECT customer_id, amount, trim(translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS code,
                     DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000.0) AS INTEGER) AS paid_on
              FROM refined_transactions)
SELECT customer_id, sum(amount * rate) AS total_usd, count(amount * rate) AS converted_count,
       count(amount) - count(amount * rate) AS unconverted_count
FROM paid ASOF LEFT JOIN rates ON paid.code = rates.code AND paid.paid_on >= rates.valid_from
GROUP BY customer_id
"""


def customer_spending_converted(spark: SparkSession, tables: str,
                                rates: tuple[charges.Rate, ...] = USD_RATES) -> DataFrame:
    """Spending per customer in US dollars, at the rate of each payment's day."""
    return charges.spending_converted(load_silver(spark, tables), rates, "total_usd")
