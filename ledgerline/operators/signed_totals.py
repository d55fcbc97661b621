"""Gold totals that rows can be taken out of again.

A summary alone can't be corrected: a sum that was NaN stays NaN, and adding and
subtracting doubles leaves rounding errors behind.  The state here holds, per
customer and per currency, counts and exact decimal sums of signed rows, where a
row with ``sign`` 1 arrives and one with -1 goes.  So rows that come and go leave
no trace, in whatever order they are added up.

Amounts are summed per magnitude (steps of nine digits), as one decimal type
can't hold both very large and very small ones.  A group has one state row per
magnitude that its amounts have, mostly one or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = 9
# Amounts that are not finite are only counted, under magnitudes that no number has.
_NAN, _PLUS, _MINUS = 1001, 1002, 1003
_KEYS = ("summary", "customer_id", "currency", "magnitude")
_COUNTS = ("rows", "ids", "amounts")


def _magnitude(amount: Column) -> Column:
    size = F.abs(amount)
    return (F.when(F.isnan(amount), _NAN).when(amount == float("inf"), _PLUS).when(amount == float("-inf"), _MINUS)
            .when(size > 0, F.greatest(F.floor(F.log10(size) / _DIGITS), F.lit(-33))).otherwise(0).cast("int"))


def _unit(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), magnitude * _DIGITS)


def signed_totals(rows: DataFrame) -> DataFrame:
    """The state of silver rows that have a ``sign``.

    Each row counts in a group of both summaries; groups are reduced on every
    input partition first, so a customer with very many rows is no one task's work.
    """
    scaled = F.when(F.col("magnitude") < _NAN, (F.col("amount") / _unit(F.col("magnitude"))).try_cast("decimal(28,16)"))
    either = F.explode(F.array(*(F.struct(F.lit(name).alias("summary"),
                                          (F.col("customer_id") if name == "customer" else F.lit(None).cast("int")).alias("customer_id"),
                                          (F.col("currency") if name == "currency" else F.lit(None).cast("string")).alias("currency"))
                                 for name in ("customer", "currency"))))
    sign = F.col("sign").cast("long")
    parts = rows.withColumn("magnitude", _magnitude(F.col("amount"))).select(
        "magnitude", sign.alias("rows"), F.when(F.col("transaction_id").isNotNull(), sign).otherwise(0).alias("ids"),
        F.when(F.col("amount").isNotNull(), sign).otherwise(0).alias("amounts"),
        F.when(sign > 0, scaled).otherwise(-scaled).alias("total"), either.alias("of"))
    return _added(parts.select("of.*", "magnitude", *_COUNTS, "total"))


def _added(parts: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,16)")
    return parts.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _COUNTS), total.alias("total"))


def merge_totals(state: DataFrame, change: DataFrame) -> DataFrame:
    """The state after a change; what has lost its last row disappears."""
    return _added(state.unionByName(change)).where("rows != 0 OR ids != 0 OR amounts != 0")


def _summary(state: DataFrame, key: str) -> DataFrame:
    def count_of(magnitude: int) -> Column:
        return F.sum(F.when(F.col("magnitude") == magnitude, F.col("amounts")).otherwise(0))

    finite = F.sum(F.when(F.col("magnitude") < _NAN, F.col("total").cast("double") * _unit(F.col("magnitude"))))
    groups = state.where(F.col("summary") == key.removesuffix("_id")).groupBy(key).agg(
        F.sum("rows").alias("rows"), F.sum("ids").alias("ids"), F.sum("amounts").alias("amounts"), finite.alias("finite"),
        *(count_of(m).alias(name) for m, name in ((_NAN, "nan"), (_PLUS, "plus"), (_MINUS, "minus"))))
    total = (F.when(F.col("amounts") == 0, None)
             .when((F.col("nan") > 0) | ((F.col("plus") > 0) & (F.col("minus") > 0)), float("nan"))
             .when(F.col("plus") > 0, float("inf")).when(F.col("minus") > 0, float("-inf")).otherwise(F.col("finite")))
    return groups.where("rows > 0").select(key, total.cast("double").alias("total"), "ids", "amounts")


def customer_summary(state: DataFrame) -> DataFrame:
    """The customer summary of gold, from the state."""
    mean = F.when(F.col("amounts") > 0, F.col("total") / F.col("amounts"))
    return _summary(state, "customer_id").select(
        "customer_id", F.col("total").alias("total_spent"), F.col("ids").alias("transaction_count"),
        mean.alias("avg_transaction_value"))


def currency_summary(state: DataFrame) -> DataFrame:
    """The currency statistics of gold, from the state."""
    return _summary(state, "currency").select(
        "currency", F.col("total").alias("total_volume"), F.col("ids").alias("total_count"))
