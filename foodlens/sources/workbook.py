"""Spreadsheet workbooks as a grid of sheet rows.

A grid row is ``(path, sheet, row_no, cells)`` with a 1-based sheet row and
the cell texts by column position (missing cells are null).  Header rows are looked
up per sheet and joined back, so columns can be chosen by header text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.sources.csv_lines import under_header


def sheet_rows(grid: DataFrame, path: str, sheets: Sequence[str]) -> DataFrame:
    """Rows of the named sheets of one workbook."""
    return grid.where((F.col("path") == F.lit(path))
                      & F.col("sheet").isin(list(sheets)))


def sheet_table(grid: DataFrame, path: str, sheets: Sequence[str],
                header_row: int, first_row: int | None = None) -> DataFrame:
    """Data rows of the named sheets with their sheet's header row attached
    as ``header``; data starts after the header unless ``first_row`` says
    otherwise."""
    first_row = header_row + 1 if first_row is None else first_row
    rows = sheet_rows(grid, path, sheets)
    # One header row per sheet: a bounded broadcast.
    headers = (rows.where(F.col("row_no") == header_row)
               .select("sheet", F.col("cells").alias("header")))
    body = rows.where(F.col("row_no") >= first_row)
    return body.join(F.broadcast(headers), "sheet", "left")


def header_field(name: str) -> Column:
    """The cell under header text ``name`` (exact); an absent header fails the job."""
    return under_header(name, F.col("header"), F.col("cells"))
