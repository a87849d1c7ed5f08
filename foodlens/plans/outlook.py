"""The outlook extract: a long numeric panel, as-of values and GDP.

Every cell of the extract is text.  Values are read by removing thousands
commas and every hyphen (so ``-3.2`` reads 3.2, the way the published charts
have always read them; only level series such as GDP are used) and then
parsing a plain decimal numeral; ``n/a``, ``--`` and blanks give null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from foodlens.functions.numbers import lenient_number
from foodlens.operators.metrics import gdp_in_units
from foodlens.operators.reshape import unpivot_years, year_columns

NOTE_COLUMNS = ["weo_country_code", "country", "subject_notes",
                "country_series_notes", "estimates_start_after"]
GDP = "NGDPD"
GDP_PER_CAPITA = "NGDPDPC"
PANEL_COLUMNS = ["iso_code", "indicator", "indicator_name", "units", "scale",
                 "year", "value"]


def long_panel(weo: DataFrame, strip_sign: bool = True) -> DataFrame:
    """One row per extract row and year column, values parsed to doubles."""
    renamed = (weo.drop(*NOTE_COLUMNS)
               .withColumnsRenamed({"iso": "iso_code", "weo_subject_code": "indicator",
                                    "subject_descriptor": "indicator_name"}))
    years = year_columns(renamed.columns)
    return unpivot_years(
        renamed, ["iso_code", "indicator", "indicator_name", "units", "scale"], years,
        value_expr=lambda c: lenient_number(c, strip_sign=strip_sign)
    ).select(*PANEL_COLUMNS)


def indicator_as_of(weo: DataFrame, target_year: int = 2022, min_year: int = 2018,
                    indicators=None) -> DataFrame:
    """Per ``(indicator, iso_code)``, the reported values at the greatest year
    within ``min_year..target_year`` (ties all kept)."""
    if indicators is not None:
        weo = weo.where(F.col("weo_subject_code").isin(list(indicators)))
    other = [c for c in year_columns(weo.columns) if not min_year <= int(c[1:]) <= target_year]
    panel = (long_panel(weo.drop(*other)).where(F.col("value").isNotNull())
             .where(F.col("year").between(min_year, target_year)))
    window = Window.partitionBy("indicator", "iso_code").orderBy(F.col("year").desc())
    return (panel.withColumn("_rank", F.rank().over(window)).where("_rank = 1")
            .select("indicator", "iso_code", "year", "value"))


def gdp_per_capita_by_year(weo: DataFrame, min_year: int = 2018) -> DataFrame:
    """``(iso_code, year, gdp_per_capita)`` of every year from ``min_year`` with a value."""
    panel = long_panel(weo.where(F.col("weo_subject_code") == GDP_PER_CAPITA))
    reported = panel.where(F.col("value").isNotNull() & (F.col("year") >= min_year))
    return reported.groupBy("iso_code", "year").agg(
        F.max(gdp_in_units(F.col("indicator"), F.col("value"))).alias("gdp_per_capita"))


def gdp_latest(weo: DataFrame, year: int = 2022, min_year: int = 2018) -> DataFrame:
    """GDP in US dollars and GDP per capita per country as of ``year``."""
    as_of = indicator_as_of(weo, year, min_year, [GDP, GDP_PER_CAPITA])
    dollars = gdp_in_units(F.col("indicator"), F.col("value"))
    return as_of.groupBy("iso_code").agg(
        F.max(F.when(F.col("indicator") == GDP, dollars)).alias("gdp"),
        F.max(F.when(F.col("indicator") == GDP_PER_CAPITA, dollars)).alias("gdp_per_capita"))
