"""People in crisis seen over time, in context and by group of countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.operators.asof import newest_up_to
from foodlens.operators.enrich import add_income_levels, add_lookup
from foodlens.operators.ranking import measures_long, pick_greatest
from foodlens.plans.countries import income_levels
from foodlens.plans.indicators import series_panel
from foodlens.plans.outlook import gdp_per_capita_by_year
from foodlens.plans.phases import PHASE_MEASURES, flatten_analyses, latest_rank

RANK_FIELDS = ["year", "fetched_at", "fetch_id", "pos"]


def people_by_month(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code and month, the people in crisis of the analysis in force that
    ranks latest.

    Records of one period are reduced to their latest first.  What is spread over
    months is then one row per country and period, however many records there are.
    """
    shown = ["country_name", "phase_3plus", "phase_5", "source"]
    in_force = flatten_analyses(records, countries).where(F.col("from_date") <= F.col("to_date"))
    periods = pick_greatest(in_force, ["iso_code", "from_date", "to_date"], latest_rank(), [*shown, *RANK_FIELDS])
    months = periods.withColumn("month", F.explode(F.sequence("from_date", "to_date", F.expr("INTERVAL 1 MONTH"))))
    latest = pick_greatest(months, ["iso_code", "month"], latest_rank(), [*shown, "from_date", "to_date"])
    return latest.select("iso_code", "month", "country_name", "phase_3plus", "phase_5", "from_date", "to_date", "source")


def indicators_as_of(records: DataFrame, countries: DataFrame, wdi: DataFrame, weo: DataFrame) -> DataFrame:
    """Each analysis, as last fetched, beside the stunting and GDP per capita that were
    known for its own year.

    Both are looked up once per country and year, so a country with many analyses
    makes no large group.
    """
    newest = pick_greatest(flatten_analyses(records, countries), ["analysis_id"],
                           [F.col(c) for c in ("fetched_at", "fetch_id", "pos")], ["iso_code", "year", "phase_3plus"])
    asked = newest.select("iso_code", "year").dropna().distinct()
    stunting = series_panel(wdi).select("iso_code", "year", F.col("value").alias("stunting"), F.col("year").alias("stunting_year"))
    known = newest_up_to(asked, stunting, "iso_code", "year", ["stunting", "stunting_year"]).join(
        newest_up_to(asked, gdp_per_capita_by_year(weo), "iso_code", "year", ["gdp_per_capita"]), ["iso_code", "year"])
    return newest.join(known, ["iso_code", "year"], "left").select(
        "analysis_id", "iso_code", "year", "phase_3plus", "stunting", "stunting_year", "gdp_per_capita")


def totals_by_group(latest: DataFrame, countries: DataFrame, income_groups: DataFrame) -> DataFrame:
    """People and countries in every phase by continent, by income level, by both and
    overall, from one aggregation."""
    placed = add_income_levels(add_lookup(latest, countries, "iso3", ["continent"]), income_levels(income_groups))
    long = measures_long(placed, ["continent", "income_level"], PHASE_MEASURES, "phase", "value")
    phase, continent, income = F.col("phase"), F.col("continent"), F.col("income_level")
    sets = [[phase, continent, income], [phase, continent], [phase, income], [phase]]
    totals = long.groupingSets(sets, phase, continent, income).agg(
        (F.grouping("continent") == 0).alias("by_continent"), (F.grouping("income_level") == 0).alias("by_income"),
        F.sum("value").cast("bigint").alias("people"), F.count_if(F.col("value") > 0).alias("countries"))
    return totals.select("phase", "by_continent", "by_income", "continent", "income_level", "people", "countries")
