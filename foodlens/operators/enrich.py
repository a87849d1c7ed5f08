"""Joins with dimensions: countries, income groups, GDP and map shapes.

Every lookup joins on a dimension made unique on its key first, so it never
adds rows; Spark sizes the dimensions and picks how to join them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.operators.ranking import pick_greatest

NOT_FOUND = "not found"


def pair_measures(df: DataFrame, item_col: str, item_a: str, item_b: str,
                  on: Sequence[str], fields: Sequence[str],
                  suffixes: tuple[str, str] = ("_pct", "_mil")) -> DataFrame:
    """Inner join of two item slices on ``on``; every pair of matching rows
    is kept, and the ``fields`` of each side get a suffix."""
    def side(item, suffix):
        return df.where(F.col(item_col) == F.lit(item)).select(
            *on, *[F.col(f).alias(f + suffix) for f in fields])
    return side(item_a, suffixes[0]).join(side(item_b, suffixes[1]), list(on), "inner")


def attach_geometries(shapes: DataFrame, df: DataFrame,
                      key: str = "iso_code") -> DataFrame:
    """Left join from the shapes: every shape stays (once per matching data
    row), data without a shape goes, a null code matches nothing."""
    data = df.withColumnRenamed(key, "_data_key")
    joined = shapes.join(data, shapes[key] == data["_data_key"], "left")
    return joined.drop("_data_key")


def income_lookup(income_levels: DataFrame) -> DataFrame:
    """One income group per code: the listing with the greatest ``row_no``."""
    return pick_greatest(income_levels.where(F.col("code").isNotNull()),
                         ["code"], [F.col("row_no")], ["income_group"])


def add_income_levels(df: DataFrame, income_levels: DataFrame,
                      iso_col: str = "iso_code") -> DataFrame:
    """Add ``income_level`` by code; null when the code has no group."""
    lookup = (income_lookup(income_levels)
                        .select(F.col("code").alias("_income_code"),
                                F.col("income_group").alias("income_level")))
    return (df.join(lookup, df[iso_col] == lookup["_income_code"], "left")
            .drop("_income_code"))


def add_lookup(df: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str],
               iso_col: str = "iso_code") -> DataFrame:
    """Left join of a lookup that is unique on ``key``."""
    side = (lookup.select(F.col(key).alias("_lookup_key"), *columns))
    return df.join(side, df[iso_col] == side["_lookup_key"], "left").drop("_lookup_key")


def keep_countries(df: DataFrame, countries: DataFrame,
                   iso_col: str = "iso_code") -> DataFrame:
    """Keep rows whose code is a country's ISO3 (regional aggregates go)."""
    codes = (countries.select(F.col("iso3").alias("_iso3")).distinct())
    return df.join(codes, df[iso_col] == codes["_iso3"], "left_semi")


COUNTRY_ATTRIBUTES = ("continent", "un_region")


def filter_countries(df: DataFrame, countries: DataFrame, by: str = "continent",
                     values: Sequence[str] = ("Africa",),
                     iso_col: str = "iso_code") -> DataFrame:
    """Keep rows whose country has attribute ``by`` among ``values``.

    Raises ``ValueError`` for an attribute the country dimension lacks, before
    any data is read.  The caller's columns are kept as they are.
    """
    if by not in COUNTRY_ATTRIBUTES:
        raise ValueError(
            f"unknown country attribute {by!r}; use one of {COUNTRY_ATTRIBUTES}")
    chosen = (countries.where(F.col(by).isin(list(values)))
                        .select(F.col("iso3").alias("_iso3")).distinct())
    return df.join(chosen, df[iso_col] == chosen["_iso3"], "left_semi")


def normalised_name(col: Column) -> Column:
    """The form names are matched in: surrounding spaces trimmed, lower case."""
    return F.lower(F.trim(col))


def resolve_country_names(names: DataFrame, countries: DataFrame,
                          name_col: str = "name") -> DataFrame:
    """Resolve free-text names to ``iso3``, ``name_short`` and ``continent``.

    A country matches a name when its regular-expression ``pattern`` occurs in
    the trimmed, lower-cased name; the highest ``priority`` wins, then the
    smallest ISO3.  ``matched`` tells whether any pattern matched.

    Only distinct names are matched: they are few (one per spelling of a
    country) however large the tables they come from, and the pattern table
    is bounded by the number of countries.  The match is a broadcast
    nested-loop join over that small product; the result is joined back by
    equality.
    """
    distinct_names = names.select(F.col(name_col).alias("name")).where(
        F.col("name").isNotNull()).distinct()
    # As many rows as there are countries, so always small enough to send along.
    patterns = F.broadcast(countries.select(
        "pattern", "priority", "iso3", "name_short", "continent"))
    keyed = distinct_names.withColumn("_norm", normalised_name(F.col("name")))
    matches = keyed.join(patterns, F.expr("regexp_like(_norm, pattern)"), "left")
    match = F.struct((-F.col("priority")).alias("_neg_priority"), "iso3", "name_short", "continent")
    best = matches.groupBy("name").agg(F.min(F.when(F.col("iso3").isNotNull(), match)).alias("_m"))
    return best.select("name", "_m.iso3", "_m.name_short", "_m.continent",
                       F.col("_m").isNotNull().alias("matched"))


def add_resolved_country(df: DataFrame, countries: DataFrame, name_col: str,
                         not_found: str | None = NOT_FOUND) -> DataFrame:
    """Attach ``iso_code``, ``continent`` and ``country_short`` resolved from
    ``name_col``, with ``not_found`` for names no pattern matches.

    Only the distinct names of ``df`` are resolved and joined back.
    """
    resolved = resolve_country_names(df.select(F.col(name_col).alias("name")), countries)
    # One row per distinct spelling: far smaller than the rows it labels.
    side = (resolved.select(F.col("name").alias("_res_name"),
                                      F.col("iso3").alias("_iso3"),
                                      F.col("continent").alias("_continent"),
                                      F.col("name_short").alias("_short")))
    fill = (lambda c: F.coalesce(c, F.lit(not_found))) if not_found is not None else (lambda c: c)
    return (df.join(side, df[name_col] == side["_res_name"], "left")
            .withColumn("iso_code", fill(F.col("_iso3")))
            .withColumn("continent", fill(F.col("_continent")))
            .withColumn("country_short", fill(F.col("_short")))
            .drop("_res_name", "_iso3", "_continent", "_short"))


def normalised_code(col: Column) -> Column:
    """Codes are matched trimmed and upper-cased."""
    return F.upper(F.trim(col))


def convert_country_codes(df: DataFrame, countries: DataFrame, code_col: str,
                          pass_through: bool = True,
                          source: str = "iso2") -> DataFrame:
    """Map ``code_col`` (ISO2 by default) to ``iso3``, ``name_short`` and
    ``continent``, adding ``matched``.

    An unknown code passes through as its own ISO3 and short name (``LAC``
    stays ``LAC``) when ``pass_through`` is set, and gives null otherwise;
    its continent is null.  Namibia's ``NA`` is a code like any other.
    """
    dim = (countries.select(
        F.col(source).alias("_code"), F.col("iso3").alias("_iso3"),
        F.col("name_short").alias("_short"), F.col("continent").alias("_cont")))
    code = normalised_code(F.col(code_col))
    keyed = df.withColumn("_norm_code", code)
    joined = keyed.join(dim, keyed["_norm_code"] == dim["_code"], "left")
    fallback = F.col("_norm_code") if pass_through else F.lit(None).cast("string")
    return (joined
            .withColumn("iso3", F.coalesce(F.col("_iso3"), fallback))
            .withColumn("name_short", F.coalesce(F.col("_short"), fallback))
            .withColumn("continent", F.col("_cont"))
            .withColumn("matched", F.col("_code").isNotNull())
            .drop("_code", "_iso3", "_short", "_cont", "_norm_code"))
