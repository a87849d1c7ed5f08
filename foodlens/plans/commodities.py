"""Monthly price series: commodity prices and indices from the commodity
workbook, the food price index and weekly export restrictions from landed
CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.dates import parse_period
from foodlens.functions.numbers import decimal_text
from foodlens.operators.clean import series_since
from foodlens.sources.csv_lines import csv_records, field
from foodlens.sources.workbook import sheet_rows

COMMODITY_WORKBOOK = "landing/wb/commodity-monthly.xlsx"
PRICES_SHEET = "Monthly Prices"
INDICES_SHEET = "Monthly Indices"
PRICES_HEADER_ROW = 5
PRICES_FIRST_ROW = 8
INDICES_FIRST_ROW = 11
MISSING = ".."
# Published price columns renamed for charts.
PRICE_RENAMES = {"Rice, Thai 5%": "Rice ", "Wheat, US HRW": "Wheat"}
CHART_COMMODITIES = ["Palm oil", "Sunflower oil", "Maize", "Wheat"]
# The index sheet's columns, by position.
INDEX_NAMES = ["period", "Energy", "Non-energy", "Agriculture", "Beverages", "Food",
               "Oils & Meals", "Grains", "Other Food", "Raw Materials", "Timber",
               "Other Raw Mat.", "Fertilizers", "Metals & Minerals",
               "Base Metals (ex. iron ore)", "Precious Metals"]
CHART_INDICES = ["Agriculture", "Food", "Oils & Meals", "Grains", "Other Food",
                 "Fertilizers"]
CHART_START = "2010-01-01"

FOOD_PRICE_INDEX_PATH = "landing/fao/food_price_indices.csv"
FOOD_PRICE_INDEX_HEADER_LINE = 3
FOOD_PRICE_INDEX_RENAMES = {"Date": "date", "Oils": "Vegetable Oil"}

RESTRICTIONS_PATH = "landing/ifpri/restrictions_data.csv"
RESTRICTION_RENAMES = {"Ukraine Crisis [2022]": "Russia's war in Ukraine [2022]"}
RESTRICTION_NULL = "NA"


def _amount(cell) -> F.Column:
    return decimal_text(F.when(cell != F.lit(MISSING), F.trim(cell)))


def _header_cells(rows: DataFrame, row_no: int) -> list[str | None]:
    """The header row of a sheet: one bounded row, read to plan the columns."""
    found = rows.where(F.col("row_no") == row_no).select("cells").limit(1).collect()
    return list(found[0]["cells"]) if found else []


def commodity_prices(cells: DataFrame, commodities: Sequence[str]) -> DataFrame:
    """``period`` plus the requested price columns that the sheet has
    (unknown names are skipped); ``..`` is null, periods are month starts."""
    rows = sheet_rows(cells, COMMODITY_WORKBOOK, [PRICES_SHEET])
    header = [PRICE_RENAMES.get(h, h) if h is not None else None
              for h in _header_cells(rows, PRICES_HEADER_ROW)]
    wanted = [(name, header.index(name)) for name in commodities if name in header]
    data = rows.where(F.col("row_no") >= PRICES_FIRST_ROW)
    return data.select(
        parse_period(F.get(F.col("cells"), 0)).alias("period"),
        *[_amount(F.get(F.col("cells"), pos)).alias(name) for name, pos in wanted])


def commodity_chart(cells: DataFrame, commodities: Sequence[str] | None = None,
                    start: str = CHART_START) -> DataFrame:
    """Chart table of commodity prices from ``start`` with ``date_popup``."""
    prices = commodity_prices(cells, commodities or CHART_COMMODITIES)
    return series_since(prices, "period", start, popup=True)


def commodity_indices(cells: DataFrame, indices: Sequence[str] | None = None) -> DataFrame:
    """``period`` plus the named index columns; unknown names raise."""
    chosen = list(INDEX_NAMES[1:]) if indices is None else list(indices)
    unknown = [name for name in chosen if name not in INDEX_NAMES[1:]]
    if unknown:
        raise KeyError(f"unknown indices: {unknown}")
    rows = (sheet_rows(cells, COMMODITY_WORKBOOK, [INDICES_SHEET])
            .where(F.col("row_no") >= INDICES_FIRST_ROW))
    return rows.select(
        parse_period(F.get(F.col("cells"), 0)).alias("period"),
        *[_amount(F.get(F.col("cells"), INDEX_NAMES.index(name))).alias(name)
          for name in chosen])


def index_chart(cells: DataFrame, indices: Sequence[str] | None = None,
                start: str = CHART_START) -> DataFrame:
    """Chart table of commodity indices from ``start`` (no popup column)."""
    return series_since(commodity_indices(cells, indices or CHART_INDICES), "period",
                        start, popup=False)


def _line_header(lines: DataFrame, path: str, header_line: int) -> list[str | None]:
    records = csv_records(lines, path, header_line=header_line,
                          first_line=header_line)
    found = records.where(F.col("line_no") == header_line).select("header") \
        .limit(1).collect()
    return list(found[0]["header"]) if found else []


def food_price_index(lines: DataFrame, path: str = FOOD_PRICE_INDEX_PATH) -> DataFrame:
    """The monthly food price index: ``date`` plus one column per series.

    Columns with a blank header are dropped, ``Oils`` is named ``Vegetable
    Oil``, and rows without a parsable date (titles, footer) go.
    """
    header = [h for h in _line_header(lines, path, FOOD_PRICE_INDEX_HEADER_LINE)
              if h not in (None, "")]
    records = csv_records(lines, path, header_line=FOOD_PRICE_INDEX_HEADER_LINE)
    series = [h for h in header if h != "Date"]
    out = records.select(
        parse_period(field("Date")).alias("date"),
        *[decimal_text(F.trim(field(name))).alias(FOOD_PRICE_INDEX_RENAMES.get(name, name))
          for name in series])
    return out.where(F.col("date").isNotNull())


def food_price_index_chart(lines: DataFrame, start: str = "2000-01-01") -> DataFrame:
    """The food price index from ``start`` with ``date_popup``."""
    return series_since(food_price_index(lines), "date", start, popup=True)


def export_restrictions(lines: DataFrame, path: str = RESTRICTIONS_PATH) -> DataFrame:
    """Weekly share of restricted trade per crisis, one column relabelled and
    ``NA`` read as null."""
    header = [h for h in _line_header(lines, path, 1) if h not in (None, "")]
    records = csv_records(lines, path, header_line=1)

    def value(name):
        cell = field(name)
        return decimal_text(F.when(cell != F.lit(RESTRICTION_NULL), F.trim(cell)))

    week, crises = header[0], header[1:]
    return records.select(
        F.when(field(week).rlike("^[0-9]+$"), field(week).cast("int")).alias(week),
        *[value(name).alias(RESTRICTION_RENAMES.get(name, name)) for name in crises])
