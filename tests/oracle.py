"""Helpers comparing a job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from foodlens.plans.sql import reference_sql

# Job name -> reference SQL file that states its result.
REFERENCE = {
    "phase_analyses_latest": "latest_analysis_by_country",
    "live_phase_table": "live_phase_table_rows",
    "live_phase_rankings": "live_phase_rankings_top16",
    "phase_analysis_table": "valid_latest_analyses",
    "analysis_records_ingest": "valid_typed_records",
    "analysis_latest_upsert": "latest_analysis_by_country",
    "latest_analysis_per_fetch": "latest_analysis_each_fetch",
    "phase3plus_by_fetch": "headline_figures_each_fetch",
    "valid_phase_table_by_fetch": "valid_analyses_each_fetch",
    "phase_rankings_by_fetch": "phase_rankings_per_fetch",
    "live_phase_totals": "people_and_countries_per_phase",
    "phase_totals_by_continent": "phase_people_by_continent",
    "country_code_conversion": "sent_code_conversion",
    "wdi_long_panel": "wdi_panel_long",
    "stunting_panel": "stunting_reported_values",
    "latest_per_series": "latest_value_per_series",
    "top_countries_per_series": "top31_per_series",
    "stunting_top_countries": "stunting_top31_with_ssf",
    "map_shapes_read": "first_shape_per_code",
    "stunting_map": "stunting_on_shapes",
    "africa_stunting_latest": "africa_latest_stunting",
    "weo_long_panel": "weo_panel_long",
    "weo_indicator_as_of": "weo_values_as_of_2022",
    "gdp_latest": "gdp_as_of_2022",
    "stunting_vs_gdp": "stunting_beside_gdp_per_capita",
    "country_indicator_profile": "series_profile_per_country",
    "income_levels_clean": "classified_economies",
    "country_name_resolution": "resolved_country_names",
    "food_expenditure_pooled": "pooled_food_spending",
    "food_share_chart": "food_share_with_income_and_gdp",
    "fertilizer_balance": "potash_balance",
    "fertilizer_balance_all_items": "balance_every_item",
    "potash_dependence_map": "potash_dependence_on_shapes",
    "undernourishment_clean": "undernourishment_values",
    "undernourishment_pairs_all_areas": "undernourishment_pairs",
    "undernourishment_world": "world_undernourishment_pairs",
    "projection_payloads_parse": "parsed_projection_records",
    "projected_population_rows": "projected_indicator_rows_2022",
    "projected_crisis_change": "newest_projection_beside_latest",
    "analysis_revision_history": "analysis_versions",
    "commodity_price_history": "price_per_month_over_workbooks",
    "crisis_people_by_month": "crisis_people_each_month",
    "crisis_totals_by_group": "crisis_totals_each_group",
    "analysis_indicators_as_of": "analyses_beside_known_indicators",
    "commodity_price_changes": "prices_without_gaps",
    "stunting_correlates": "stunting_correlation_per_series",
    "projection_accuracy": "projections_beside_outcomes",
}

TABLES = ["analysis_records", "projection_payloads", "wdi_extract", "weo_extract",
          "fao_fertilizer", "fao_food_security", "workbook_cells", "landed_lines",
          "country_codes", "income_groups", "map_shapes", "pages", "price_workbooks"]


def duckdb_rows(tables_dir: str, sql_name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{tables_dir}/{table}.parquet')")
    rel = con.sql(reference_sql(sql_name))
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.9e}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(expected, actual, limit: int = 5) -> str:
    exp, act = normalise(expected), normalise(actual)
    missing = list((exp - act).elements())[:limit]
    extra = list((act - exp).elements())[:limit]
    return f"missing {sum((exp - act).values())}: {missing}\nextra {sum((act - exp).values())}: {extra}"


def same_rows(expected, actual) -> bool:
    return normalise(expected) == normalise(actual)
