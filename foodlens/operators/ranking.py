"""Selection within groups: latest values, one winner per key, top-k lists.

Every operator here is safe for a hot key.  Single-winner selection is a
grouped ``max`` over a struct whose leading fields encode the ranking, so each
task reduces its rows to one candidate per key before the shuffle.  Rank and
row-number filters compile to a partial ``WindowGroupLimit`` below the
exchange, which likewise trims each group map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.functions.names import quoted


def nulls_high(col: Column) -> list[Column]:
    """Two rank fields under which a null ranks above every value."""
    return [col.isNull(), col]


def pick_greatest(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``rank`` fields are greatest.

    ``rank`` is compared field by field in order (booleans order false <
    true).  Rank fields must break every tie that matters; rows that tie on
    all of them are identical copies or interchangeable.  Output: ``keys``
    followed by ``payload``.
    """
    rank_cols = [c.alias(f"_r{i}") for i, c in enumerate(rank)]
    best = F.max(F.struct(*rank_cols, *[quoted(p) for p in payload])).alias("_best")
    out = df.groupBy(*[quoted(k) for k in keys]).agg(best)
    return out.select(*[quoted(k) for k in keys],
                      *[F.col("_best").getField(p).alias(p) for p in payload])


def latest_per_group(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     value_col: str | None = None) -> DataFrame:
    """All rows at each group's greatest ``order_col`` (ties kept).

    Rows with a null group key, order value or (when given) ``value_col`` are
    dropped first, so "latest" means latest reported.
    """
    cond = F.col(order_col).isNotNull()
    for name in group_cols:
        cond = cond & F.col(name).isNotNull()
    if value_col:
        cond = cond & F.col(value_col).isNotNull()
    window = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    return (df.where(cond).withColumn("_rank", F.rank().over(window))
            .where(F.col("_rank") == 1).drop("_rank"))


def keep_first_per_key(df: DataFrame, key: str, pos: str,
                       payload: Sequence[str]) -> DataFrame:
    """The first row per key in file order (smallest ``pos``); a null key is
    one group."""
    best = F.min(F.struct(F.col(pos).alias("_pos"), *[quoted(p) for p in payload]))
    return (df.groupBy(key).agg(best.alias("_first"))
            .select(key, *[F.col("_first").getField(p).alias(p) for p in payload]))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          partition_by: Sequence[str] = (), rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition in ``order``, numbered 1..k."""
    window = Window.orderBy(*order)
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(window))
            .where(F.col(rank_name) <= k))


def measures_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                  measure_name: str = "measure",
                  value_name: str = "value") -> DataFrame:
    """One row per input row and measure: ``(*ids, measure, value)``."""
    return df.unpivot([quoted(c) for c in ids], [quoted(m) for m in measures],
                      measure_name, value_name)


def top_k_per_measure(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                      k: int, tie_break: Sequence[Column],
                      positive_only: bool = False,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """A top-``k`` list per measure from one scan.

    Rows are ordered by the measure descending with nulls last, then by
    ``tie_break``; the first ``k`` are numbered; then rows with a null (or,
    with ``positive_only``, a non-positive) value are dropped, keeping the
    numbers they had.  Output: ``(*partition_by, measure, rank, *ids, value)``.
    """
    long = measures_long(df, [*partition_by, *ids], measures)
    ranked = top_k(long, [F.col("value").desc_nulls_last(), *tie_break], k,
                   partition_by=[*partition_by, "measure"])
    keep = F.col("value").isNotNull()
    if positive_only:
        keep = keep & (F.col("value") > 0)
    return ranked.where(keep).select(*partition_by, "measure", "rank", *ids, "value")
