"""Unpivot, pivot, union and nested-record flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.functions.names import quoted


def unpivot_years(df: DataFrame, ids: Sequence[str],
                  year_columns: Mapping[str, int],
                  value_name: str = "value",
                  value_expr=None) -> DataFrame:
    """Wide year columns to long rows ``(*ids, year, value)``.

    ``year_columns`` maps each wide column to its integer year.  Null cells are
    kept as null values.  ``value_expr`` optionally converts the cell (for
    example text to number); it is applied once to the long value column, so
    the generated code stays small however many year columns there are.  The
    wide columns are named by their year for the unpivot, so the year is read
    back from the name.
    """
    wide = df.select(*[quoted(c) for c in ids],
                     *[quoted(c).alias(str(year)) for c, year in year_columns.items()])
    long = wide.unpivot([quoted(c) for c in ids],
                        [quoted(str(y)) for y in year_columns.values()],
                        "_year", "_cell")
    value = value_expr(F.col("_cell")) if value_expr else F.col("_cell")
    return long.select(*[quoted(c) for c in ids],
                       F.col("_year").cast("int").alias("year"), value.alias(value_name))


def year_columns(columns: Sequence[str], prefix: str = "y") -> dict[str, int]:
    """``{'y2000': 2000, ...}`` for columns named prefix + four digits."""
    out = {}
    for name in columns:
        tail = name[len(prefix):]
        if name.startswith(prefix) and len(tail) == 4 and tail.isdigit():
            out[name] = int(tail)
    return out


def pivot_elements(df: DataFrame, index: Sequence[str], column: str,
                   value: str, names: Mapping[str, str],
                   agg=F.avg) -> DataFrame:
    """Spread ``column`` values to one column each, aggregating ``value``.

    ``names`` maps each value of ``column`` to an output column name.  The
    pivot is one grouped aggregation with a conditional per output column, so
    the values need no discovery pass and partial aggregation applies.
    """
    aggs = [agg(F.when(F.col(column) == F.lit(src), F.col(value))).alias(dst)
            for src, dst in names.items()]
    return df.groupBy(*index).agg(*aggs)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def phase_columns(phases: Column, count: int = 5, field: str = "population",
                  prefix: str = "phase_") -> list[Column]:
    """``phases[i].population`` as ``phase_1..phase_n``; null past the end."""
    return [F.get(phases, i).getField(field).alias(f"{prefix}{i + 1}")
            for i in range(count)]


def record_to_indicator_rows(df: DataFrame, record_col: str,
                             indicators: Sequence[str], keep: Sequence[str],
                             country_key: str = "country") -> DataFrame:
    """Turn chosen fields of a ``map<string,string>`` record into rows
    ``(*keep, country, indicator, value)``; a missing field gives null."""
    record = F.col(record_col)
    names = F.array(*[F.lit(n) for n in indicators])
    return (df.select(*[F.col(c) for c in keep],
                      F.try_element_at(record, F.lit(country_key)).alias("country"),
                      F.explode(names).alias("indicator"), record.alias("_record"))
            .select(*keep, "country", "indicator",
                    F.try_element_at(F.col("_record"), F.col("indicator")).alias("value")))
