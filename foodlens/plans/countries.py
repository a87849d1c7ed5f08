"""Country dimension, name resolution, income groups and map shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.operators.clean import bucket_income_levels
from foodlens.operators.enrich import (
    add_income_levels, add_lookup, keep_countries, resolve_country_names)
from foodlens.operators.ranking import keep_first_per_key
from foodlens.operators.reshape import union_all_by_name
from foodlens.sources.workbook import sheet_rows

FOOD_SPENDING_WORKBOOK = "landing/usda/food-spending-2015-2020.xlsx"
FOOD_SPENDING_SHEETS = ("2018", "2019", "2020")
FOOD_SPENDING_HEADER_ROW = 3


def map_shapes(shapes: DataFrame) -> DataFrame:
    """Map geometry without its header row (row 0), keeping the first shape
    per code in file order; null codes keep their first row too."""
    body = shapes.where(F.col("row_no") != 0)
    first = keep_first_per_key(body, "code", "row_no", ["shape"])
    return first.select(F.col("shape").alias("flourish_geom"),
                        F.col("code").alias("iso_code"))


def income_levels(income_groups: DataFrame) -> DataFrame:
    """Classified economies: ``(row_no, code, income_group)``; a code listed
    twice keeps both rows (lookups take the greatest ``row_no``)."""
    return (income_groups.where(F.col("income_group").isNotNull())
            .select("row_no", "code", "income_group"))


def spending_names(cells: DataFrame) -> DataFrame:
    """Country names in column 1 of the food-spending sheets' data rows."""
    rows = sheet_rows(cells, FOOD_SPENDING_WORKBOOK, FOOD_SPENDING_SHEETS)
    return (rows.where(F.col("row_no") > FOOD_SPENDING_HEADER_ROW)
            .select(F.get(F.col("cells"), 0).alias("name")))


def free_text_names(fertilizer: DataFrame, food_security: DataFrame,
                    cells: DataFrame) -> DataFrame:
    """Every free-text country name used by the landed sources."""
    return union_all_by_name([
        fertilizer.select(F.col("area").alias("name")),
        food_security.select(F.col("area").alias("name")),
        spending_names(cells),
    ]).where(F.col("name").isNotNull())


def name_resolution(fertilizer: DataFrame, food_security: DataFrame,
                    cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct name resolved to ISO3, short name and continent."""
    names = free_text_names(fertilizer, food_security, cells)
    return resolve_country_names(names, countries).select(
        "name", "iso3", "name_short", "continent", "matched")


def income_profile(df: DataFrame, income_groups: DataFrame,
                   iso_col: str = "iso_code") -> DataFrame:
    """Add ``income_level`` and the two-way ``income_level_agg``."""
    return bucket_income_levels(add_income_levels(df, income_levels(income_groups),
                                                  iso_col))


def indicator_profile(latest: DataFrame, countries: DataFrame,
                      income_groups: DataFrame, gdp: DataFrame) -> DataFrame:
    """Latest value of every series per country with continent, income level,
    income bucket and GDP per capita."""
    only_countries = keep_countries(latest, countries)
    with_continent = add_lookup(only_countries, countries.select("iso3", "continent"),
                                "iso3", ["continent"])
    with_income = income_profile(with_continent, income_groups)
    with_gdp = add_lookup(with_income, gdp, "iso_code", ["gdp_per_capita"])
    return with_gdp.select("series", "iso_code", "country_name", "year", "value",
                           "continent", "income_level", "income_level_agg",
                           "gdp_per_capita")
