"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Dates and hours are computed from epoch microseconds, which makes
them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Largest magnitudes whose instant fits Spark's microsecond timestamps.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775
MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division of a BIGINT by a positive constant.

    The numerator is first made an exact multiple of ``d``, so rounding the
    quotient recovers the integer even where doubles lose precision.
    """
    return F.round((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def epoch_to_timestamp(c, unit: str = "ms") -> Column:
    """The instant ``c`` units after the epoch; null when out of range.

    The unit is given, never guessed from the magnitude: a value sent in
    seconds but read as milliseconds lands in January 1970.
    """
    v = _col(c)
    if unit in ("ms", "millis", "milliseconds"):
        return F.when(v.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(v))
    if unit in ("s", "seconds"):
        return F.when(v.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(v))
    raise ValueError(f"unknown time unit {unit!r}")


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(c)), MICROS_PER_DAY).cast("int"))


def utc_hour_start(c) -> Column:
    """Start of the UTC hour containing a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def money(c, scale: int = 2) -> Column:
    """An amount as exact DECIMAL(18, scale), rounded half away from zero.

    The rounding is judged on the shortest decimal text of the double, as a
    person reading the amount would; NaN, infinities and values that do not
    fit become null.
    """
    return _col(c).try_cast(f"decimal(18,{scale})")


def add_nullable(a: Column, b: Column) -> Column:
    """Sum of two partial sums where null means "no value yet"."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def strip_header(c, header_len: int = 5) -> Column:
    """Message value without its framing header; the header is not checked.

    Null stays null; a value of ``header_len`` bytes or fewer gives empty bytes.
    """
    return F.substring(_col(c), header_len + 1, 2 ** 31 - 1)


def header_byte(c) -> Column:
    """First byte of a value as 0-255; null when the value is shorter than 5 bytes."""
    v = _col(c)
    return F.when(F.length(v) >= 5, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def header_schema_id(c) -> Column:
    """Bytes 2-5 of a value as an unsigned big-endian id; null below 5 bytes."""
    v = _col(c)
    return F.when(F.length(v) >= 5, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))
