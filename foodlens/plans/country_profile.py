"""The headline figures of the page side by side, one row per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.operators.clean import drop_missing, filter_slice
from foodlens.operators.enrich import add_lookup, add_resolved_country
from foodlens.operators.ranking import top_k
from foodlens.plans.countries import income_profile
from foodlens.plans.food_security import PREVALENCE

PROFILE_COLUMNS = ["iso2", "iso_code", "country_name", "continent", "phase_3plus", "to_date",
                   "source", "stunting", "stunting_year", "undernourishment",
                   "undernourishment_year", "food_share", "potash_dependence",
                   "gdp_per_capita", "income_level"]


def one_per_code(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The first row per ``iso_code`` in ``order``: sources may name a country twice."""
    return top_k(drop_missing(rows, ["iso_code"]), order, 1, ["iso_code"])


def newest_undernourishment(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code, the prevalence of the latest year that has one."""
    reported = drop_missing(filter_slice(clean, equals={"item": PREVALENCE}), ["value"])
    coded = add_resolved_country(reported, countries, "area", not_found=None)
    return one_per_code(coded, [F.col("year").desc(), F.col("area").asc(), F.col("value").asc()])


def food_security_profile(countries: DataFrame, latest: DataFrame, stunting: DataFrame,
                          undernourishment: DataFrame, food_share: DataFrame,
                          balance: DataFrame, gdp: DataFrame,
                          income_groups: DataFrame) -> DataFrame:
    """Every country with people in crisis, stunting, undernourishment, food share,
    potash dependence, GDP per capita and income level; null where a source has none.

    When several names of a source stand for one country, the alphabetically first
    counts, then the smallest value.
    """
    first = lambda rows, name, value: one_per_code(
        rows, [F.col(name).asc(), F.col(value).asc_nulls_last()])
    figures = [
        latest.select("iso_code", "phase_3plus", "to_date", "source"),
        stunting.select("iso_code", F.col("value").alias("stunting"), F.col("year").alias("stunting_year")),
        newest_undernourishment(undernourishment, countries).select(
            "iso_code", F.col("value").alias("undernourishment"),
            F.col("year").alias("undernourishment_year")),
        first(food_share, "country", "avg_share").select("iso_code", F.col("avg_share").alias("food_share")),
        first(balance, "area", "dependence").select("iso_code", F.col("dependence").alias("potash_dependence")),
        gdp.select("iso_code", "gdp_per_capita"),
    ]
    profile = countries.select("iso2", F.col("iso3").alias("iso_code"),
                               F.col("name_short").alias("country_name"), "continent")
    for figure in figures:
        profile = add_lookup(profile, figure, "iso_code", figure.columns[1:])
    return income_profile(profile, income_groups).select(*PROFILE_COLUMNS)
