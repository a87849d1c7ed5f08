"""Declared schemas of the landed tables.

Landed timestamps are wall-clock values without a zone; they are read as
``timestamp`` in a UTC session so that they print as landed.
"""

from pyspark.sql import types as T

PHASE_SCHEMA = T.StructType([
    T.StructField("population", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])

ANALYSIS_RECORDS = T.StructType([
    T.StructField("analysis_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("phases", T.ArrayType(PHASE_SCHEMA)),
])

PROJECTION_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_country", T.StringType()),
    T.StructField("request_year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COUNTRY_CODES = T.StructType([
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("name_short", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("un_region", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

INCOME_GROUPS = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("economy", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("income_group", T.StringType()),
    T.StructField("lending_category", T.StringType()),
])

MAP_SHAPES = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("shape", T.StringType()),
    T.StructField("code", T.StringType()),
])

WORKBOOK_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

LANDED_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FAO_FERTILIZER = T.StructType([
    T.StructField("area_code", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("element_code", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("item_code", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("flag", T.StringType()),
])

FAO_FOOD_SECURITY = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "domain_code", "domain", "area_code_m49", "area", "element_code",
        "element", "item_code", "item", "year_code", "year", "unit", "value",
        "flag", "flag_description", "note")
])

WDI_YEARS = list(range(2000, 2023))
WDI_EXTRACT = T.StructType(
    [T.StructField("series", T.StringType()),
     T.StructField("economy", T.StringType()),
     T.StructField("country_name", T.StringType())]
    + [T.StructField(f"y{y}", T.DoubleType()) for y in WDI_YEARS])

WEO_YEARS = list(range(1980, 2028))
WEO_EXTRACT = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "weo_country_code", "iso", "weo_subject_code", "country",
        "subject_descriptor", "subject_notes", "units", "scale",
        "country_series_notes")]
    + [T.StructField(f"y{y}", T.StringType()) for y in WEO_YEARS]
    + [T.StructField("estimates_start_after", T.StringType())])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LANDED = {
    "analysis_records": ANALYSIS_RECORDS,
    "projection_payloads": PROJECTION_PAYLOADS,
    "country_codes": COUNTRY_CODES,
    "income_groups": INCOME_GROUPS,
    "map_shapes": MAP_SHAPES,
    "workbook_cells": WORKBOOK_CELLS,
    "landed_lines": LANDED_LINES,
    "fao_fertilizer": FAO_FERTILIZER,
    "fao_food_security": FAO_FOOD_SECURITY,
    "wdi_extract": WDI_EXTRACT,
    "weo_extract": WEO_EXTRACT,
    "pages": PAGES,
    "price_workbooks": WORKBOOK_CELLS,
    "index_pages": INDEX_PAGES,
    "index_files": LANDED_LINES,
}
