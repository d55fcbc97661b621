"""Joins that ship only the rows which may have a partner.

Many steps look for a few documents or lines, by their ids, in a table of all
texts.  A plain join would shuffle every text to find them.  Here the wanted ids
are first thrown into a bitmap of fixed size, which is broadcast; rows whose bit
is not set cannot be wanted and never leave their task.  The exact join follows
for the others, so a full bitmap costs time but changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has two to this power bits (8 MB), in pieces as long as Spark's bitmap functions make them.
BITS = 26
PIECE = 1 << 15


def _cell(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)


def _marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``_maybe``: false where ``key`` is surely not among the column ``key`` of ``keys``."""
    cells = keys.select(F.floor(_cell(key) / PIECE).alias("_piece"), (_cell(key) % PIECE).alias("_bit"))
    bits = cells.repartition("_piece").groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(_at % 8 AS int)) & 1") == 1
    return (rows.withColumns({"_piece": F.floor(_cell(key) / PIECE), "_at": _cell(key) % PIECE})
            .join(F.broadcast(bits), "_piece", "left").withColumn("_byte", byte)
            .withColumn("_maybe", F.coalesce(is_set, F.lit(False))).drop("_piece", "_at", "_bits", "_byte"))


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``keys``; a null never is."""
    return _marked(rows, key, keys).where("_maybe").select(*_names(rows)).join(keys.select(key), key, "left_semi") \
        .select(*_names(rows))


def split(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among those of ``keys``, and all others."""
    marked = _marked(rows, key, keys)
    return marked.where("_maybe").select(*_names(rows)), marked.where("NOT _maybe").select(*_names(rows))


def anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among those of ``keys``, nulls included."""
    maybe, others = split(rows, keys, key)
    return others.union(maybe.join(keys.select(key), key, "left_anti").select(*_names(rows)))


def _names(rows: DataFrame) -> list[str]:
    return [f"`{c}`" for c in rows.columns]
