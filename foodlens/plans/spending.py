"""Food spending: pooled shares and the food-share scatter chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.numbers import decimal_text
from foodlens.operators.enrich import NOT_FOUND, add_lookup, add_resolved_country
from foodlens.operators.metrics import pooled_share
from foodlens.plans.countries import (
    FOOD_SPENDING_HEADER_ROW, FOOD_SPENDING_SHEETS, FOOD_SPENDING_WORKBOOK, income_profile)
from foodlens.sources.workbook import header_field, sheet_table

TOTAL_HEADER = "Consumer expenditures3"
FOOD_HEADER = "Expenditure on food2"
POOLED_COLUMNS = ["country", "iso_code", "continent", "food_exp", "total_cons_exp",
                  "avg_share"]
CHART_COLUMNS = [*POOLED_COLUMNS, "gdp_per_capita", "income_level", "income_level_agg"]


def spending_rows(cells: DataFrame) -> DataFrame:
    """``(sheet, row_no, country, total_cons_exp, food_exp)`` of complete
    data rows of the yearly sheets; amounts are decimals."""
    table = sheet_table(cells, FOOD_SPENDING_WORKBOOK, FOOD_SPENDING_SHEETS,
                        FOOD_SPENDING_HEADER_ROW)
    rows = table.select(
        "sheet", "row_no",
        F.nullif(F.get(F.col("cells"), 0), F.lit("")).alias("country"),
        decimal_text(header_field(TOTAL_HEADER)).alias("total_cons_exp"),
        decimal_text(header_field(FOOD_HEADER)).alias("food_exp"))
    return rows.where(F.col("country").isNotNull() & F.col("total_cons_exp").isNotNull()
                      & F.col("food_exp").isNotNull())


def pooled_food_share(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: spending summed over the sheets and the food share."""
    rows = add_resolved_country(spending_rows(cells), countries, "country", NOT_FOUND)
    return pooled_share(rows, ["country", "iso_code", "continent"]).select(*POOLED_COLUMNS)


def food_share_chart(pooled: DataFrame, gdp: DataFrame,
                     income_groups: DataFrame) -> DataFrame:
    """Pooled shares with GDP per capita, income level and income bucket."""
    with_gdp = add_lookup(pooled, gdp, "iso_code", ["gdp_per_capita"])
    return income_profile(with_gdp, income_groups).select(*CHART_COLUMNS)
