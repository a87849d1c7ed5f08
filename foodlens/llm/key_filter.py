"""Pick the rows of some keys before a join, so that the other rows are not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BLOCK = 1 << 15  # bits of one of Spark's bitmaps
MOST_BLOCKS = 1 << 12  # 16 MB
BITS_A_KEY = 16


def rows_among(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose ``key`` is in the column ``name`` of ``keys``, and few others."""
    return split_rows(rows, key, keys, name)[0]


def split_rows(rows: DataFrame, key: str, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is in the column ``name`` of ``keys``, with few others; and
    all rows that are left.

    Each key sets one bit by its hash.  The bits go to all tasks, so rows stay where they
    are read.  Null counts as a key.  With more than some ten million keys more other
    rows are in the first part.  Both columns must have the same type.  ``keys`` is read
    once to count it and once for each part.
    """
    blocks = min(MOST_BLOCKS, BITS_A_KEY * keys.count() // BLOCK + 1)
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks * BLOCK))
    block = lambda at: F.floor(at / BLOCK).cast("int")
    bits = keys.select(place(F.col(name)).alias("_at")).groupBy(block(F.col("_at")).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_at") % BLOCK).alias("_bits"))
    at = place(rows[key])
    found = (block(at) == F.col("_block")) & _is_set("_bits", at % BLOCK)
    return rows.join(F.broadcast(bits), found, "left_semi"), rows.join(F.broadcast(bits), found, "left_anti")


def _is_set(bits: str, at: Column) -> Column:
    byte = F.substring(F.col(bits), F.floor(at / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
