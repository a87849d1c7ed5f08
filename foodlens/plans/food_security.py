"""Undernourishment from the food-security indicator extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.numbers import censored_number
from foodlens.operators.clean import recode_values
from foodlens.operators.enrich import pair_measures

# Area names shortened for charts (whole-cell, case-sensitive).
CHINA_RECODES = {
    "China, Taiwan Province of": "Taiwan",
    "China, mainland": "China",
}
PREVALENCE = "Prevalence of undernourishment (percent) (annual value)"
NUMBER = "Number of people undernourished (million) (annual value)"


def undernourishment(food_security: DataFrame) -> DataFrame:
    """``(area, item, year, value, value_text)`` for every extract row.

    ``value_text`` keeps the published text (blank -> null); ``value`` reads
    it with ``<`` removed, so ``<2.5`` is 2.5 and ``n.r.`` is null.
    """
    base = food_security.select(
        "area", "item", "year",
        F.nullif(F.col("value"), F.lit("")).alias("value_text"))
    recoded = recode_values(base, CHINA_RECODES, ["area", "item", "year"])
    return recoded.select("area", "item", "year",
                          censored_number(F.col("value_text")).alias("value"),
                          "value_text")


def prevalence_and_number(clean: DataFrame, area: str | None = "World") -> DataFrame:
    """Prevalence beside the number undernourished per area and year; every
    pair of matching rows is kept and unmatched years give nothing."""
    if area is not None:
        clean = clean.where(F.col("area") == F.lit(area))
    return pair_measures(clean, "item", PREVALENCE, NUMBER, on=["area", "year"],
                         fields=["value", "value_text"]).select(
        "area", "year", "value_pct", "value_text_pct", "value_mil", "value_text_mil")
