"""The price, index and restriction charts against a plain-Python reading of
the same landed cells and lines (csv module, regular expressions, dicts)."""

import csv
import os
import re
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest

from foodlens import jobs

WORKBOOK = "landing/wb/commodity-monthly.xlsx"
NUMERAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def number(text):
    if text is None:
        return None
    text = text.strip()
    return float(text) if NUMERAL.match(text) else None


def period(text):
    if text is None:
        return None
    if m := re.fullmatch(r"([0-9]{4})M([0-9]{2})", text):
        year, month, day = int(m[1]), int(m[2]), 1
    elif m := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text):
        year, month, day = int(m[1]), int(m[2]), int(m[3])
    elif m := re.fullmatch(r"([0-9]{4})-([0-9]{2})", text):
        year, month, day = int(m[1]), int(m[2]), 1
    elif (m := re.fullmatch(r"([A-Za-z]{3}) ([0-9]{4})", text)) and m[1] in MONTHS:
        year, month, day = int(m[2]), MONTHS.index(m[1]) + 1, 1
    else:
        return None
    try:
        return date(year, month, day)
    except ValueError:
        return None


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row)
                  for row in rows)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


def sheet(tables, name):
    rows = {}
    for r in pq.read_table(os.path.join(tables, "workbook_cells.parquet")).to_pylist():
        if r["path"] == WORKBOOK and r["sheet"] == name:
            rows[r["row_no"]] = r["cells"]
    return rows


def cell(cells, i):
    return cells[i] if i < len(cells) else None


def amount(text):
    return None if text is None or text == ".." else number(text)


def test_commodity_price_chart(spark, tables):
    rows = sheet(tables, "Monthly Prices")
    renames = {"Rice, Thai 5%": "Rice ", "Wheat, US HRW": "Wheat"}
    header = [renames.get(h, h) for h in rows.get(5, [])]
    wanted = [(n, header.index(n)) for n in ["Palm oil", "Sunflower oil", "Maize", "Wheat"]
              if n in header]
    want = []
    for row_no, cells in rows.items():
        p = period(cell(cells, 0))
        if row_no >= 8 and p is not None and p >= date(2010, 1, 1):
            want.append((p, *[amount(cell(cells, i)) for _, i in wanted], p))
    out = jobs.commodity_price_chart(spark, tables,
                                     out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert out.columns == ["period", *[n for n, _ in wanted], "date_popup"]
    assert rounded(out.collect()) == rounded(want)


def test_commodity_index_chart(spark, tables):
    names = ["period", "Energy", "Non-energy", "Agriculture", "Beverages", "Food",
             "Oils & Meals", "Grains", "Other Food", "Raw Materials", "Timber",
             "Other Raw Mat.", "Fertilizers", "Metals & Minerals",
             "Base Metals (ex. iron ore)", "Precious Metals"]
    chosen = ["Agriculture", "Food", "Oils & Meals", "Grains", "Other Food", "Fertilizers"]
    want = []
    for row_no, cells in sheet(tables, "Monthly Indices").items():
        p = period(cell(cells, 0))
        if row_no >= 11 and p is not None and p >= date(2010, 1, 1):
            want.append((p, *[amount(cell(cells, names.index(n))) for n in chosen]))
    out = jobs.commodity_index_chart(spark, tables,
                                     out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert out.columns == ["period", *chosen]
    assert rounded(out.collect()) == rounded(want)


def landed_file(tables, path):
    lines = sorted((r["line_no"], r["line"]) for r in pq.read_table(
        os.path.join(tables, "landed_lines.parquet")).to_pylist() if r["path"] == path)
    return dict(lines)


def fields(line):
    return next(csv.reader([line]), [])


def test_food_price_index_chart(spark, tables):
    lines = landed_file(tables, "landing/fao/food_price_indices.csv")
    header = fields(lines[3])
    named = [(h, i) for i, h in enumerate(header) if h != ""]
    series = [(h, i) for h, i in named if h != "Date"]
    date_at = header.index("Date")
    want = []
    for line_no, line in lines.items():
        if line_no < 4:
            continue
        values = fields(line)
        get = lambda i: values[i] if i < len(values) and values[i] != "" else None
        p = period(get(date_at))
        if p is not None and p >= date(2000, 1, 1):
            want.append((p, *[number(get(i)) for _, i in series], p))
    out = jobs.food_price_index_chart(spark, tables,
                                      out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    renames = {"Date": "date", "Oils": "Vegetable Oil"}
    assert out.columns == ["date", *[renames.get(h, h) for h, _ in series], "date_popup"]
    assert rounded(out.collect()) == rounded(want)


def test_export_restriction_chart(spark, tables):
    lines = landed_file(tables, "landing/ifpri/restrictions_data.csv")
    header = fields(lines[1].lstrip("\ufeff"))
    named = [(h, i) for i, h in enumerate(header) if h != ""]
    week, crises = named[0], named[1:]
    want = []
    for line_no, line in lines.items():
        if line_no < 2:
            continue
        values = fields(line)
        get = lambda i: values[i] if i < len(values) and values[i] != "" else None
        w = get(week[1])
        want.append((int(w) if w is not None and w.isdigit() else None,
                     *[None if get(i) == "NA" else number(get(i)) for _, i in crises]))
    out = jobs.export_restriction_chart(spark, tables,
                                        out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    renames = {"Ukraine Crisis [2022]": "Russia's war in Ukraine [2022]"}
    assert out.columns == [week[0], *[renames.get(h, h) for h, _ in crises]]
    assert rounded(out.collect()) == rounded(want)
