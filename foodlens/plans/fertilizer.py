"""Fertilizer use and trade balance and import dependence per country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.operators.clean import conform_columns, recode_values
from foodlens.operators.enrich import (
    NOT_FOUND, add_lookup, add_resolved_country, attach_geometries)
from foodlens.operators.metrics import import_dependence
from foodlens.operators.reshape import pivot_elements
from foodlens.plans.food_security import CHINA_RECODES
from foodlens.schemas import FAO_FERTILIZER
from foodlens.sources.csv_files import headed_csv

POTASH = "Nutrient potash K2O (total)"
MEAN_YEARS = (2017, 2018, 2019)
ELEMENTS = {
    "Agricultural Use": "ag_use",
    "Export Quantity": "export_quantity",
    "Import Quantity": "import_quantity",
    "Export Value": "export_value",
    "Import Value": "import_value",
    "Production": "production",
}
BALANCE_COLUMNS = ["area", "fertiliser", "country", "iso_code", "continent",
                   *ELEMENTS.values(), "net_import_quantity",
                   "net_import_quantity_adj", "dependence"]

# The columns of the downloaded extract; ours are named alike, in lower case.
EXTRACT_HEADER = ["Area Code", "Area", "Element Code", "Element", "Item Code", "Item",
                  "Year", "Unit", "Value", "Flag"]


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The downloaded fertilizer extract, a headed CSV file or a folder of them, as typed
    rows.

    Columns are found by header name; an absent one raises ``KeyError`` with its name.
    An empty field is null, and a number that cannot be read fails the job.
    """
    found = conform_columns(headed_csv(spark, path), keep=EXTRACT_HEADER)
    types = {field.name: field.dataType for field in FAO_FERTILIZER}
    ours = {name: name.lower().replace(" ", "_") for name in EXTRACT_HEADER}
    return found.select(*[F.nullif(F.col(name), F.lit("")).cast(types[to]).alias(to)
                          for name, to in ours.items()])


def element_means(fertilizer: DataFrame, items: Sequence[str] | None = (POTASH,),
                  years: Sequence[int] = MEAN_YEARS) -> DataFrame:
    """Mean of each element per ``(area, item)`` over ``years``.

    Exact repeats (a region republished with every revision) count once.
    Filters run first so they reach the scan; the de-duplication is a
    partial aggregate that collapses local copies before the shuffle.
    """
    rows = fertilizer.where(F.col("year").isin(list(years)))
    if items is not None:
        rows = rows.where(F.col("item").isin(list(items)))
    distinct = rows.distinct()
    return pivot_elements(distinct, ["area", "item"], "element", "value", ELEMENTS)


def balance(fertilizer: DataFrame, countries: DataFrame,
            items: Sequence[str] | None = (POTASH,)) -> DataFrame:
    """Per area and fertiliser: mean use and trade, net imports and
    dependence (0..100), with ISO3, continent and short name resolved from
    the recoded area name (``not found`` when unmatched)."""
    means = element_means(fertilizer, items)
    recoded = recode_values(means, CHINA_RECODES, ["area"])
    with_country = add_resolved_country(recoded, countries, "area", NOT_FOUND)
    out = import_dependence(with_country.withColumnRenamed("item", "fertiliser")
                            .withColumnRenamed("country_short", "country"))
    return out.select(*BALANCE_COLUMNS)


def dependence_on_shapes(balance_rows: DataFrame, shapes: DataFrame,
                         countries: DataFrame) -> DataFrame:
    """Every map shape with the dependence of each balance row of its code
    (null when none) and the code's short name, looked up after pairing."""
    paired = attach_geometries(shapes, balance_rows.select("iso_code", "dependence"))
    named = add_lookup(paired, countries.select("iso3", "name_short"), "iso3",
                       ["name_short"])
    return named.select("flourish_geom", "iso_code",
                        F.coalesce(F.col("name_short"), F.lit(NOT_FOUND)).alias("country"),
                        "dependence")
