"""Aggregates and derived measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.functions.names import quoted


def pooled_share(df: DataFrame, keys: Sequence[str], part: str = "food_exp",
                 whole: str = "total_cons_exp", share: str = "avg_share") -> DataFrame:
    """Sum both amounts per key; ``share`` = 100 * part / whole (a ratio of
    sums), null when the whole is zero.  Rows with a null key are dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    out = df.where(cond).groupBy(*keys).agg(F.sum(part).alias(part),
                                            F.sum(whole).alias(whole))
    return out.withColumn(share, F.try_divide(F.col(part), F.col(whole)) * 100)


def phase_totals(df: DataFrame, phases: Sequence[str],
                 group_by: Sequence[str] = (), name: str = "phase") -> DataFrame:
    """People and areas affected per phase column: ``people`` sums the
    column (null when all are null) and ``countries`` counts rows above 0."""
    long = df.unpivot([quoted(c) for c in group_by], [quoted(p) for p in phases],
                      name, "_people")
    return (long.groupBy(*group_by, name)
            .agg(F.sum("_people").cast("bigint").alias("people"),
                 F.count_if(F.col("_people") > 0).cast("bigint").alias("countries")))


def zero_if_missing(col: Column) -> Column:
    """Null, NaN and infinite values become 0."""
    return (F.when(col.isNull() | F.isnan(col)
                   | (col == float("inf")) | (col == float("-inf")), F.lit(0.0))
            .otherwise(col))


def import_dependence(df: DataFrame, cap: float = 100.0) -> DataFrame:
    """Net imports and the share of agricultural use they cover.

    ``net_import_quantity`` = imports - exports; ``net_import_quantity_adj``
    floors it at 0; ``dependence`` = 100 * adj / ``ag_use``.  Afterwards every
    null or infinite value in the measure columns becomes 0 and dependence
    above ``cap`` becomes ``cap``, so zero or missing use gives 0.
    """
    measures = ["ag_use", "export_quantity", "import_quantity", "export_value",
                "import_value", "production"]
    net = F.col("import_quantity") - F.col("export_quantity")
    adj = F.when(net < 0, F.lit(0.0)).otherwise(net)
    ratio = F.try_divide(adj, F.col("ag_use")) * 100
    out = (df.withColumn("net_import_quantity", net)
           .withColumn("net_import_quantity_adj", adj)
           .withColumn("dependence", ratio))
    for name in measures + ["net_import_quantity", "net_import_quantity_adj", "dependence"]:
        out = out.withColumn(name, zero_if_missing(F.col(name)))
    return out.withColumn("dependence", F.least(F.col("dependence"), F.lit(cap)))


def gdp_in_units(indicator: Column, value: Column) -> Column:
    """GDP in US dollars from the billions published as ``NGDPD``; other
    indicators (``NGDPDPC``) as published."""
    return F.when(indicator == "NGDPD", value * F.lit(1e9)).otherwise(value)
