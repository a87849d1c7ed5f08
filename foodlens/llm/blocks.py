"""Compare the rows that share a key without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MOST = 1000  # size of a key's rows that one block holds, on average
BIN = 20_000  # size of the rows that one call compares, over many keys


def compare_blocks(rows: DataFrame, key: str, member: str, kernel: Callable, schema: str,
                   size: str = "1", most: int = MOST, bin_size: int = BIN) -> DataFrame:
    """Call ``kernel(table, left, right)`` so that any two rows of a key meet once.

    ``size`` is what a row counts, in SQL: 1, or more where rows differ in length.
    A key with a size over ``most`` is split by a hash of ``member`` into parts, and
    every two parts meet in a block of their own, so a key that holds a third of all
    rows is shared by many tasks.  Blocks are binned, as most are tiny.  ``left`` and
    ``right`` are row numbers to compare each with each (the same array for rows of
    one part); the kernel yields record batches of ``schema``.
    """
    counts = (rows.groupBy(key).agg(F.count("*").alias("_n"), F.sum(F.expr(size)).alias("_size")).where("_n > 1")
              .select(key, "_size", F.ceil(F.col("_size") / most).alias("_parts")))
    own = F.pmod(F.xxhash64(member, F.lit(11)), F.col("_parts")).cast("int")
    rows = (rows.join(counts, key)
            .withColumn("_part", own).withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_parts") - 1).cast("int"))))
            .withColumn("_block", F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .withColumn("_side", F.when(F.col("_part") <= F.col("_other"), 0).otherwise(1))
            .withColumn("_single", F.col("_part") == F.col("_other"))
            .drop("_size", "_parts", "_other", "_part"))
    total = counts.agg(F.sum(F.col("_size") * F.col("_parts"))).first()[0] or 0  # with the repeated rows
    rows = rows.withColumn("_bin", F.pmod("_block", F.lit(int(total) // bin_size + 1)))

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, side = table["_block"].to_numpy(), table["_side"].to_numpy()
        single = table["_single"].to_numpy(zero_copy_only=False)
        order = np.lexsort((side, block))
        cuts = np.flatnonzero(np.diff(block[order])) + 1
        out: list[pa.RecordBatch] = []
        state = kernel(table)
        for group in np.split(order, cuts):
            if len(group) < 2:
                continue
            if single[group[0]]:
                out += state(group, group)
            else:
                left = group[side[group] == 0]
                right = group[side[group] == 1]
                if len(left) and len(right):
                    out += state(left, right)
        return pa.Table.from_batches(out) if out else _empty

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    _empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return rows.groupBy("_bin").applyInArrow(compared, schema)
