"""Projections, renames, filters and whole-cell recodes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.functions.names import quoted


def conform_columns(df: DataFrame, rename: Mapping[str, str] | None = None,
                    keep: Sequence[str] | None = None,
                    strict: bool = True) -> DataFrame:
    """Rename columns by map, then keep ``keep`` in that order.

    With ``strict=False`` names in ``keep`` that the table lacks are skipped;
    with ``strict=True`` they raise ``KeyError``.
    """
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if keep is None:
        return df
    missing = [name for name in keep if name not in df.columns]
    if missing and strict:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[quoted(name) for name in keep if name in df.columns])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose header was blank (``Unnamed: n`` or Spark's ``_cN``)."""
    keep = [c for c in df.columns
            if "Unnamed" not in c and not (c.startswith("_c") and c[2:].isdigit())
            and c != ""]
    return df.select(*[quoted(c) for c in keep])


def drop_missing(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows that are null in any of ``subset``."""
    cond = F.lit(True)
    for name in subset:
        cond = cond & quoted(name).isNotNull()
    return df.where(cond)


def filter_slice(df: DataFrame, equals: Mapping[str, object] | None = None,
                 isin: Mapping[str, Sequence[object]] | None = None,
                 between: Mapping[str, tuple[object, object]] | None = None,
                 positive: Sequence[str] = ()) -> DataFrame:
    """Equality, membership, inclusive range and positive-value predicates."""
    cond = F.lit(True)
    for name, value in (equals or {}).items():
        cond = cond & (quoted(name) == F.lit(value))
    for name, values in (isin or {}).items():
        cond = cond & quoted(name).isin(list(values))
    for name, (low, high) in (between or {}).items():
        cond = cond & quoted(name).between(low, high)
    for name in positive:
        cond = cond & (quoted(name) > 0)
    return df.where(cond)


def series_since(df: DataFrame, date_col: str, start: str | date,
                 popup: bool = True) -> DataFrame:
    """Rows on or after ``start``; optionally copy the date to ``date_popup``."""
    out = df.where(quoted(date_col) >= F.lit(start).cast("date"))
    if popup:
        out = out.withColumn("date_popup", quoted(date_col))
    return out


def recode_values(df: DataFrame, mapping: Mapping[str, str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Replace whole cells equal to a key of ``mapping`` by its value.

    Matching is exact and case-sensitive; only string columns (or the listed
    ``columns``) are touched.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if f.dataType.simpleString() == "string"]
    out = df
    for name in columns:
        col = quoted(name)
        expr: Column = col
        for old, new in mapping.items():
            expr = F.when(col == F.lit(old), F.lit(new)).otherwise(expr)
        out = out.withColumn(name, expr)
    return out


def validity_cutoff(as_of: Column, source: Column,
                    ch_months: int = 5, other_months: int = 3) -> Column:
    """First day of ``as_of``'s month moved back 5 months for CH analyses and
    3 months for others."""
    month_start = F.trunc(as_of, "month")
    return F.add_months(month_start, F.when(source == "CH", -ch_months)
                        .otherwise(-other_months))


def filter_valid_analyses(df: DataFrame, as_of: Column | str | date,
                          to_col: str = "to_date",
                          source_col: str = "source") -> DataFrame:
    """Keep analyses whose end month is not older than the validity window.

    The bound is inclusive and a missing end date fails it.  ``as_of`` may be
    a literal date or a column (for example the time of each fetch).
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    cutoff = validity_cutoff(as_of_col, F.col(source_col))
    return df.where(F.col(to_col).isNotNull() & (F.col(to_col) >= cutoff))


LOW_BUCKET = "Low/lower middle income"
HIGH_BUCKET = "High/higher middle income"


def bucket_income_levels(df: DataFrame, col: str = "income_level",
                         out: str = "income_level_agg") -> DataFrame:
    """Two-way income bucket; other values (and null) pass through."""
    level = F.col(col)
    return df.withColumn(
        out,
        F.when(level.isin("Low income", "Lower middle income"), F.lit(LOW_BUCKET))
        .when(level.isin("High income", "Upper middle income"), F.lit(HIGH_BUCKET))
        .otherwise(level))
