"""How published price series change from one landed file to the next.

Every refresh lands the whole series again, with its newest months still
provisional.  Reports of all files are brought together per series and month, so
the latest value, the first one and the number of revisions come from one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from foodlens.functions.dates import parse_period
from foodlens.functions.numbers import decimal_text
from foodlens.operators.clean import drop_missing, recode_values
from foodlens.plans.commodities import (
    FOOD_PRICE_INDEX_HEADER_LINE, FOOD_PRICE_INDEX_RENAMES, PRICES_FIRST_ROW,
    PRICES_HEADER_ROW, PRICES_SHEET)
from foodlens.sources.csv_lines import BYTE_ORDER_MARK, parse_csv_line
from foodlens.sources.pages import labelled_href


def reported_prices(rows: DataFrame, headers: DataFrame, name: str) -> DataFrame:
    """``(order, row_no, period, column, <name>, price)`` for every number that a file
    reports for a month under a column name.

    ``rows`` hold ``path``, ``row_no``, ``period`` and ``cells``; ``headers`` hold one
    ``path``, its ``order`` among the files and its column ``names``.
    """
    cells = rows.join(headers, "path").select(
        "order", "row_no", "period",
        F.posexplode(F.arrays_zip("names", "cells")).alias("column", "_cell"))
    named = cells.select("order", "row_no", "period", "column",
                         F.nullif(F.col("_cell.names"), F.lit("")).alias(name),
                         decimal_text(F.trim("_cell.cells")).alias("price"))
    return drop_missing(named, ["period", name, "price"])


def report_history(reports: DataFrame, name: str) -> DataFrame:
    """Per ``name`` and ``period``: the last and first reported price, the number of
    files that report one and how many of them changed it.

    Files follow each other by their ``order``.  If a file reports a month twice, its lowest
    row counts, then its leftmost column.  A month's group holds one row per file.
    """
    keys = [name, "period"]
    # Dealt by series and month once; both groupings and the window keep that layout.
    once = (reports.repartition(*keys).groupBy(*keys, "order")
            .agg(F.min(F.struct("row_no", "column", "price"))["price"].alias("price")))
    before = F.lag("price").over(Window.partitionBy(*keys).orderBy("order"))
    return (once.withColumn("_revised", before != F.col("price")).groupBy(*keys)
            .agg(F.max_by("price", "order").alias("price"),
                 F.min_by("price", "order").alias("first_price"),
                 F.count(F.lit(1)).alias("reports"),
                 F.count_if("_revised").alias("revisions")))


def commodity_price_history(cells: DataFrame) -> DataFrame:
    """Every commodity's month over all landed price workbooks, in order of their paths.

    Columns are found by each workbook's own header row, as their order varies.
    """
    sheet = cells.where(F.col("sheet") == PRICES_SHEET)
    headers = (sheet.where(F.col("row_no") == PRICES_HEADER_ROW)
               .select("path", F.col("path").alias("order"), F.col("cells").alias("names")))
    month = F.get("cells", F.lit(0))
    rows = sheet.where((F.col("row_no") >= PRICES_FIRST_ROW) & month.rlike("^[0-9]{4}M[0-9]{2}$"))
    prices = reported_prices(rows.withColumn("period", parse_period(month)), headers, "commodity")
    return (report_history(prices.where(F.col("column") > 0), "commodity")
            .withColumnRenamed("reports", "workbooks"))


def monthly_changes(history: DataFrame) -> DataFrame:
    """``(commodity, period, price, filled, ratio_12m)`` for every month between a
    commodity's first and last price.

    A month without a price lies on the straight line between its neighbours.  Each
    price brings forth the months up to the next one, so gaps need no calendar table.
    """
    by_month = Window.partitionBy("commodity").orderBy("period")
    following = history.select("commodity", "period", "price", F.lead("period").over(by_month).alias("_next"),
                               F.lead("price").over(by_month).alias("_next_price"))
    steps = F.coalesce(F.months_between("_next", "period").cast("int"), F.lit(1))
    months = following.withColumn("_steps", steps).withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
    line = F.col("price") + (F.col("_next_price") - F.col("price")) * F.col("_step") / F.col("_steps")
    filled = months.select("commodity", F.add_months("period", F.col("_step")).alias("period"),
                           F.when(F.col("_step") == 0, F.col("price")).otherwise(line).alias("price"),
                           (F.col("_step") > 0).alias("filled"))
    return filled.withColumn("ratio_12m", F.try_divide("price", F.lag("price", 12).over(by_month)))


def linked_files(pages: DataFrame, label: str = "CSV") -> DataFrame:
    """``(path, first_linked)`` of every file that a fetched page links under ``label``;
    successive fetches mostly link the same one."""
    links = pages.select("fetched_at", labelled_href(F.col("html"), label).alias("path"))
    return (links.where("path is not null").groupBy("path")
            .agg(F.min("fetched_at").alias("first_linked")))


def food_price_index_history(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Every month of every food price index over the files that the download page has
    linked, in the order in which the page first linked them.

    Links to files that never landed, and files that no page links, report nothing.
    """
    cells = lines.select("path", F.col("line_no").alias("row_no"), parse_csv_line(
        F.regexp_replace("line", "^" + BYTE_ORDER_MARK, "")).alias("cells"))
    headers = (cells.where(F.col("row_no") == FOOD_PRICE_INDEX_HEADER_LINE)
               .join(linked_files(pages), "path")
               .select("path", F.struct("first_linked", "path").alias("order"),
                       F.col("cells").alias("names")))
    # The date stands first in every file; the order of the other columns varies.
    rows = (cells.where(F.col("row_no") > FOOD_PRICE_INDEX_HEADER_LINE)
            .withColumn("period", F.trunc(parse_period(F.get("cells", F.lit(0))), "month")))
    values = reported_prices(rows, headers, "series").where(F.col("column") > 0)
    history = report_history(recode_values(values, FOOD_PRICE_INDEX_RENAMES, ["series"]), "series")
    return history.withColumnsRenamed({"price": "value", "first_price": "first_value",
                                       "reports": "files"})
