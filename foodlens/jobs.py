"""Job entry points: ``(spark, tables_dir, **parameters) -> DataFrame``.

Each job reads the landed tables it needs from ``tables_dir`` (one Parquet
file per table), runs its pipeline and returns the result.  Jobs that publish
a chart or save a table write below ``out_dir`` (default: ``foodlens`` under
``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.plans import (
    commodities, countries as country_plans, country_profile, crisis, fertilizer, food_security,
    indicators, outlook, phases, price_history, projections, snapshot, spending)
from foodlens.publish import (
    chart_path, output_root, publish_chart, save_table, table_path)
from foodlens.sources import store
from foodlens.sources.fingerprint import fingerprints
from foodlens.sources.pages import download_link
from foodlens.sources.sinks import read_file_lines, write_chart_csv, write_charts
from foodlens.sources.tables import read_landed

DEFAULT_AS_OF = date(2025, 1, 8)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed(spark, tables_dir, name)


# ------------------------------------------------------ phase analyses --

def _latest(spark, tables_dir):
    return phases.phase_analyses_latest(_t(spark, tables_dir, "analysis_records"),
                                        _t(spark, tables_dir, "country_codes"))


def _per_fetch(spark, tables_dir):
    return phases.latest_analysis_per_fetch(_t(spark, tables_dir, "analysis_records"),
                                            _t(spark, tables_dir, "country_codes"))


def phase_analyses_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest analysis per country code over every landed record."""
    return _latest(spark, tables_dir)


def live_phase_table(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Publish the live phase table (``ipc_data``) with month-text periods."""
    table = phases.live_phase_table(_latest(spark, tables_dir))
    return publish_chart(table, chart_path(spark, "ipc_data", out_dir),
                         [F.col("iso_code").asc_nulls_first()])


def _ranking_charts(ranking: DataFrame) -> dict:
    """One chart per measure (``ipc_<measure>``) in rank order, with the
    measure's count under its own name."""
    charts = {}
    for measure in phases.RANKED_MEASURES:
        rows = (ranking.where(F.col("measure") == measure)
                .select("rank", "country", F.col("value").alias(measure),
                        "period_start", "period_end", "source"))
        charts[f"ipc_{measure}"] = (rows, [F.col("rank")], rows.columns[1:])
    return charts


def _publish_rankings(spark, ranking: DataFrame, out_dir, folder: str = "") -> DataFrame:
    """Write the five ranking files in one job and return the ranking."""
    ranking = ranking.checkpoint()
    charts = _ranking_charts(ranking)
    write_charts(charts, {key: chart_path(spark, folder + key, out_dir) for key in charts})
    return ranking


def live_phase_rankings(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Top-16 areas per phase from the latest analyses; one file per measure."""
    table = phases.live_phase_table(_latest(spark, tables_dir))
    return _publish_rankings(spark, phases.phase_rankings(table), out_dir)


def phase_analysis_table(spark: SparkSession, tables_dir: str,
                         as_of: date = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Latest analyses still valid at ``as_of``, saved as the raw phase table."""
    valid = phases.valid_analyses(_latest(spark, tables_dir), as_of)
    target = f"{output_root(spark, out_dir)}/raw_data/IPC_table.csv"
    return publish_chart(valid, target, [F.col("iso_code").asc_nulls_first()])


def analysis_records_ingest(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Validate landed records: typed rows are published, the rest are
    quarantined with a reason.  Both land in one partitioned table."""
    checked = phases.check_records(_t(spark, tables_dir, "analysis_records"),
                                   _t(spark, tables_dir, "country_codes"))
    columns = sorted(set(phases.RECORD_COLUMNS) | set(phases.QUARANTINE_COLUMNS))
    saved = save_table(checked.select(*columns, "status"),
                       table_path(spark, "analysis_records_checked", out_dir),
                       partition_by=["status"])
    return phases.typed_records(saved)


def analysis_records_quarantine(spark: SparkSession,
                                out_dir: str | None = None) -> DataFrame:
    """Records rejected by the last ingest, with their reasons."""
    saved = store.read_latest(spark, table_path(spark, "analysis_records_checked", out_dir))
    return phases.quarantined_records(saved)


def analysis_records_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed records that fail validation, each with its reasons;
    together with the ingested rows they hold every distinct record once."""
    checked = phases.check_records(_t(spark, tables_dir, "analysis_records"),
                                   _t(spark, tables_dir, "country_codes"))
    return phases.quarantined_records(checked)


def latest_analysis_per_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest analysis per country as each fetch would have published it."""
    return _per_fetch(spark, tables_dir)


def phase3plus_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and people in phase 3+ and 5 at each fetch."""
    return phases.headline_by_fetch(_per_fetch(spark, tables_dir))


def valid_phase_table_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, the latest analyses still valid on the fetch's day."""
    per_fetch = _per_fetch(spark, tables_dir)
    return phases.valid_analyses(per_fetch, F.col("fetched_at").cast("date")) \
        .select(*phases.PER_FETCH_COLUMNS)


def phase_rankings_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-16 phase rankings each fetch would have published."""
    per_fetch = phases.display_months(_per_fetch(spark, tables_dir))
    return phases.phase_rankings(per_fetch, partition_by=("fetch_id",))


def analysis_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each analysis, as successive fetches have shown it."""
    return phases.revision_history(_t(spark, tables_dir, "analysis_records"))


def crisis_people_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People in crisis per country and month, from the latest analysis in force."""
    return crisis.people_by_month(_t(spark, tables_dir, "analysis_records"),
                                  _t(spark, tables_dir, "country_codes"))


def crisis_totals_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and countries per phase by continent, income level, both and overall."""
    return crisis.totals_by_group(_latest(spark, tables_dir), _t(spark, tables_dir, "country_codes"),
                                  _t(spark, tables_dir, "income_groups"))


def analysis_indicators_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analysis beside the stunting and GDP per capita known for its own year."""
    return crisis.indicators_as_of(*(_t(spark, tables_dir, name) for name in (
        "analysis_records", "country_codes", "wdi_extract", "weo_extract")))


def live_phase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and countries per phase over the latest analyses."""
    return phases.totals_by_phase(_latest(spark, tables_dir))


def phase_totals_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People in phase 3+ and 5 per continent over the latest analyses."""
    return phases.totals_by_continent(_latest(spark, tables_dir),
                                      _t(spark, tables_dir, "country_codes"))


def country_code_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sent country code mapped to ISO3, short name and continent."""
    return phases.code_conversion(_t(spark, tables_dir, "analysis_records"),
                                  _t(spark, tables_dir, "country_codes"))


def chart_csv_sink(spark: SparkSession, tables_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Write the live phase table as one CSV file and return its lines."""
    table = phases.live_phase_table(_latest(spark, tables_dir))
    target = chart_path(spark, "ipc_data", out_dir)
    write_chart_csv(table, target, [F.col("iso_code").asc_nulls_first()])
    return read_file_lines(spark, target)


def analysis_latest_upsert(spark: SparkSession, tables_dir: str,
                           cutoff: datetime = datetime(2024, 1, 1),
                           out_dir: str | None = None) -> DataFrame:
    """Build the stored latest table from records landed before ``cutoff``,
    then merge the later records into it; returns the merged table."""
    from foodlens.streaming.latest_table import LatestAnalysisTable
    records = _t(spark, tables_dir, "analysis_records")
    codes = _t(spark, tables_dir, "country_codes")
    table = LatestAnalysisTable(spark, table_path(spark, "latest_analysis", out_dir))
    table.rebuild(records.where(F.col("landed_at") < F.lit(cutoff)), codes)
    table.merge(records.where(F.col("landed_at") >= F.lit(cutoff)), codes)
    return table.read()


# -------------------------------------------------------- food security --

def undernourishment_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The food-security extract as area, item, year, value and its text."""
    return food_security.undernourishment(_t(spark, tables_dir, "fao_food_security"))


def undernourishment_world(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """World prevalence beside people undernourished; publishes the chart."""
    clean = food_security.undernourishment(_t(spark, tables_dir, "fao_food_security"))
    table = food_security.prevalence_and_number(clean, area="World")
    return publish_chart(table, chart_path(spark, "undernourishment_world", out_dir),
                         [F.col("year"), F.col("value_pct"), F.col("value_mil")])


def undernourishment_pairs_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prevalence beside people undernourished for every area and year."""
    clean = food_security.undernourishment(_t(spark, tables_dir, "fao_food_security"))
    return food_security.prevalence_and_number(clean, area=None)


# ------------------------------------------------------------ countries --

def _resolved_names(spark, tables_dir):
    return country_plans.name_resolution(
        _t(spark, tables_dir, "fao_fertilizer"), _t(spark, tables_dir, "fao_food_security"),
        _t(spark, tables_dir, "workbook_cells"), _t(spark, tables_dir, "country_codes"))


def country_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every free-text country name resolved to one country."""
    return _resolved_names(spark, tables_dir)


def map_shapes_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map geometry: header row dropped, first shape per code."""
    return country_plans.map_shapes(_t(spark, tables_dir, "map_shapes"))


def income_levels_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economies with an income group."""
    return country_plans.income_levels(_t(spark, tables_dir, "income_groups"))


# ----------------------------------------------------------- fertilizer --

def _balance(spark, tables_dir, items):
    return fertilizer.balance(_t(spark, tables_dir, "fao_fertilizer"),
                              _t(spark, tables_dir, "country_codes"), items)


def fertilizer_balance(spark: SparkSession, tables_dir: str,
                       items: Sequence[str] = (fertilizer.POTASH,)) -> DataFrame:
    """Three-year mean use and trade, net imports and import dependence."""
    return _balance(spark, tables_dir, items)


def fertilizer_balance_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fertilizer balance for every item at once."""
    return _balance(spark, tables_dir, None)


def potash_dependence_map(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Potash import dependence on every map shape; publishes ``potash_map``."""
    table = fertilizer.dependence_on_shapes(
        _balance(spark, tables_dir, (fertilizer.POTASH,)),
        country_plans.map_shapes(_t(spark, tables_dir, "map_shapes")),
        _t(spark, tables_dir, "country_codes"))
    return publish_chart(table, chart_path(spark, "potash_map", out_dir),
                         [F.col("iso_code").asc_nulls_first(), F.col("dependence")])


# ----------------------------------------------------------- indicators --

def wdi_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide development-indicator extract as a long panel."""
    return indicators.long_panel(_t(spark, tables_dir, "wdi_extract"))


def stunting_panel(spark: SparkSession, tables_dir: str,
                   code: str = indicators.STUNTING) -> DataFrame:
    """Reported values of one series (stunting by default)."""
    return indicators.series_panel(_t(spark, tables_dir, "wdi_extract"), code)


def latest_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported value per series and economy."""
    return indicators.latest_per_series(_t(spark, tables_dir, "wdi_extract"))


def stunting_top_countries(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The 31 highest latest stunting values plus the SSF benchmark;
    publishes ``stunting_top_countries_bar``."""
    table = indicators.top_countries_with_benchmark(
        _t(spark, tables_dir, "wdi_extract"), _t(spark, tables_dir, "country_codes"))
    return publish_chart(table, chart_path(spark, "stunting_top_countries_bar", out_dir),
                         [F.col("rank")])


def stunting_map(spark: SparkSession, tables_dir: str,
                 out_dir: str | None = None) -> DataFrame:
    """Latest stunting value on every map shape; publishes ``stunting_map``."""
    table = indicators.latest_on_shapes(
        _t(spark, tables_dir, "wdi_extract"),
        country_plans.map_shapes(_t(spark, tables_dir, "map_shapes")))
    return publish_chart(table, chart_path(spark, "stunting_map", out_dir),
                         [F.col("iso_code").asc_nulls_first()])


def _gdp(spark, tables_dir, year=2022):
    return outlook.gdp_latest(_t(spark, tables_dir, "weo_extract"), year)


def stunting_vs_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stunting per country beside GDP per capita."""
    return indicators.stunting_vs_gdp(_t(spark, tables_dir, "wdi_extract"),
                                      _t(spark, tables_dir, "country_codes"),
                                      _gdp(spark, tables_dir))


def top_countries_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 countries with the highest latest value of every series."""
    return indicators.top_countries_per_series(_t(spark, tables_dir, "wdi_extract"),
                                               _t(spark, tables_dir, "country_codes"))


def latest_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of latest country values per series."""
    return indicators.value_quantiles(_t(spark, tables_dir, "wdi_extract"),
                                      _t(spark, tables_dir, "country_codes"))


def africa_stunting_latest(spark: SparkSession, tables_dir: str, by: str = "continent",
                           values: Sequence[str] = ("Africa",)) -> DataFrame:
    """Latest stunting of countries chosen by a country attribute."""
    return indicators.latest_by_attribute(_t(spark, tables_dir, "wdi_extract"),
                                          _t(spark, tables_dir, "country_codes"),
                                          by=by, values=values)


def stunting_correlates(spark: SparkSession, tables_dir: str,
                        code: str = indicators.STUNTING) -> DataFrame:
    """How every indicator series goes with stunting across countries and years."""
    return indicators.correlations(_t(spark, tables_dir, "wdi_extract"),
                                   _t(spark, tables_dir, "country_codes"), code)


def country_indicator_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every series per country with its attributes."""
    return country_plans.indicator_profile(
        indicators.latest_per_series(_t(spark, tables_dir, "wdi_extract")),
        _t(spark, tables_dir, "country_codes"), _t(spark, tables_dir, "income_groups"),
        _gdp(spark, tables_dir))


def country_food_security_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country with all headline figures of the page."""
    return country_profile.food_security_profile(
        _t(spark, tables_dir, "country_codes"), _latest(spark, tables_dir),
        indicators.latest_of_series(_t(spark, tables_dir, "wdi_extract")),
        food_security.undernourishment(_t(spark, tables_dir, "fao_food_security")),
        _pooled(spark, tables_dir), _balance(spark, tables_dir, (fertilizer.POTASH,)),
        _gdp(spark, tables_dir), _t(spark, tables_dir, "income_groups"))


# -------------------------------------------------------------- outlook --

def weo_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlook extract as a long numeric panel."""
    return outlook.long_panel(_t(spark, tables_dir, "weo_extract"))


def weo_indicator_as_of(spark: SparkSession, tables_dir: str, target_year: int = 2022,
                        min_year: int = 2018) -> DataFrame:
    """Latest outlook values within ``min_year..target_year``."""
    return outlook.indicator_as_of(_t(spark, tables_dir, "weo_extract"),
                                   target_year, min_year)


def gdp_latest(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """GDP and GDP per capita per country as of ``year``."""
    return _gdp(spark, tables_dir, year)


# ------------------------------------------------------------- spending --

def _pooled(spark, tables_dir):
    return spending.pooled_food_share(_t(spark, tables_dir, "workbook_cells"),
                                      _t(spark, tables_dir, "country_codes"))


def food_expenditure_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food spending pooled over the yearly sheets, with the food share."""
    return _pooled(spark, tables_dir)


def food_share_chart(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Food share with GDP per capita and income; publishes the chart."""
    table = spending.food_share_chart(_pooled(spark, tables_dir), _gdp(spark, tables_dir),
                                      _t(spark, tables_dir, "income_groups"))
    return publish_chart(table, chart_path(spark, "food_share_chart", out_dir),
                         [F.col("country")])


# ------------------------------------------------------------- snapshot --

def snapshot_phase_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported phase dashboard as typed rows."""
    return snapshot.snapshot_rows(_t(spark, tables_dir, "landed_lines"))


def snapshot_phase_rankings(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Top-16 rows per phase of the dashboard export; one file per measure."""
    ranking = snapshot.snapshot_rankings(
        snapshot.snapshot_rows(_t(spark, tables_dir, "landed_lines")))
    return _publish_rankings(spark, ranking, out_dir, "snapshot/")


def snapshot_phase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and countries per phase in the dashboard export."""
    return snapshot.snapshot_totals(
        snapshot.snapshot_rows(_t(spark, tables_dir, "landed_lines")))


# ---------------------------------------------------------- projections --

def projection_payloads_parse(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Typed records of every payload; unparsable payloads are quarantined."""
    payloads = projections.distinct_payloads(_t(spark, tables_dir, "projection_payloads")).checkpoint()
    save_table(projections.unparsable_payloads(payloads),
               table_path(spark, "projection_quarantine", out_dir))
    return save_table(projections.parse_records(payloads),
                      table_path(spark, "projection_records", out_dir))


def projected_population_rows(spark: SparkSession, tables_dir: str,
                              start_year: int = 2022, end_year: int = 2022,
                              countries: Sequence[str] | None = None) -> DataFrame:
    """Projected populations as indicator rows per record."""
    return projections.population_rows(_t(spark, tables_dir, "projection_payloads"),
                                       start_year, end_year, countries)


def projected_crisis_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's newest projection of people in phase 3+ beside its latest analysis."""
    newest = projections.newest_projections(_t(spark, tables_dir, "projection_payloads"),
                                            _t(spark, tables_dir, "country_codes"))
    return projections.projected_change(newest, _latest(spark, tables_dir))


def projection_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each projection beside the latest analysis of the period that it spoke of."""
    codes = _t(spark, tables_dir, "country_codes")
    return projections.projection_outcomes(
        projections.dated_projections(_t(spark, tables_dir, "projection_payloads"), codes),
        phases.flatten_analyses(_t(spark, tables_dir, "analysis_records"), codes))


# ----------------------------------------------------------- web pages --

def download_link_extract(spark: SparkSession, tables_dir: str, label: str = "CSV",
                          base_url: str = "https://www.fao.org/") -> DataFrame:
    """The download link labelled ``label`` on every fetched page."""
    pages = _t(spark, tables_dir, "pages")
    return pages.select("page_id", download_link(F.col("html"), label, base_url)
                        .alias("link"))


# --------------------------------------------------------------- prices --

def commodity_price_chart(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          commodity_names: Sequence[str] | None = None) -> DataFrame:
    """Palm oil, sunflower oil, maize and wheat prices from 2010, or those of the
    named commodities; publishes ``food_commodity_chart``."""
    table = commodities.commodity_chart(_t(spark, tables_dir, "workbook_cells"), commodity_names)
    return publish_chart(table, chart_path(spark, "food_commodity_chart", out_dir),
                         [F.col("period")])


def commodity_index_chart(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          index_names: Sequence[str] | None = None) -> DataFrame:
    """Commodity group indices from 2010, or the named ones; publishes
    ``index_chart``."""
    table = commodities.index_chart(_t(spark, tables_dir, "workbook_cells"), index_names)
    return publish_chart(table, chart_path(spark, "index_chart", out_dir),
                         [F.col("period")])


def food_price_index_chart(spark: SparkSession, tables_dir: str,
                           start: str = "2000-01-01",
                           out_dir: str | None = None) -> DataFrame:
    """The food price index from ``start``; publishes ``fao_fpi_main``."""
    table = commodities.food_price_index_chart(_t(spark, tables_dir, "landed_lines"),
                                               start)
    return publish_chart(table, chart_path(spark, "fao_fpi_main", out_dir),
                         [F.col("date")])


def food_price_index_scrolly_chart(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The food price index from 2010 for the scrolling story; publishes
    ``fao_fpi_scrolly``."""
    table = commodities.food_price_index_chart(_t(spark, tables_dir, "landed_lines"),
                                               "2010-01-01")
    return publish_chart(table, chart_path(spark, "fao_fpi_scrolly", out_dir),
                         [F.col("date")])


def export_restriction_chart(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Weekly export restrictions by crisis; publishes ``ifpri_restriction``."""
    table = commodities.export_restrictions(_t(spark, tables_dir, "landed_lines"))
    return publish_chart(table, chart_path(spark, "ifpri_restriction", out_dir),
                         [F.col("Week")])


def commodity_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest and first published price of every commodity and month, and its revisions."""
    return price_history.commodity_price_history(_t(spark, tables_dir, "price_workbooks"))


def commodity_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly prices without gaps, each beside its ratio to the price a year before."""
    return price_history.monthly_changes(commodity_price_history(spark, tables_dir))


def food_price_index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest and first published value of every food price index and month over the
    files that the download page has linked, and its revisions."""
    return price_history.food_price_index_history(_t(spark, tables_dir, "index_pages"),
                                                  _t(spark, tables_dir, "index_files"))


# -------------------------------------------------------------- refresh --

REFRESH_CHARTS = ["ipc_data", "ipc_phase_2", "ipc_phase_3", "ipc_phase_4", "ipc_phase_5",
                  "ipc_phase_3plus", "stunting_top_countries_bar", "food_share_chart",
                  "food_commodity_chart", "ifpri_restriction", "potash_map"]


def _phase_charts(t) -> dict:
    # The records are read once for the table and its five rankings.
    table = phases.live_phase_table(
        phases.phase_analyses_latest(t("analysis_records"), t("country_codes")).checkpoint())
    return {"ipc_data": (table, [F.col("iso_code").asc_nulls_first()], None),
            **_ranking_charts(phases.phase_rankings(table))}


def _stunting_charts(t) -> dict:
    table = indicators.top_countries_with_benchmark(t("wdi_extract"), t("country_codes"))
    return {"stunting_top_countries_bar": (table, [F.col("rank")], None)}


def _spending_charts(t) -> dict:
    pooled = spending.pooled_food_share(t("workbook_cells"), t("country_codes"))
    table = spending.food_share_chart(pooled, outlook.gdp_latest(t("weo_extract")), t("income_groups"))
    return {"food_share_chart": (table, [F.col("country")], None)}


def _price_charts(t) -> dict:
    return {"food_commodity_chart": (commodities.commodity_chart(t("workbook_cells")), [F.col("period")], None)}


def _restriction_charts(t) -> dict:
    return {"ifpri_restriction": (commodities.export_restrictions(t("landed_lines")), [F.col("Week")], None)}


def _fertilizer_charts(t) -> dict:
    table = fertilizer.dependence_on_shapes(
        fertilizer.balance(t("fao_fertilizer"), t("country_codes")),
        country_plans.map_shapes(t("map_shapes")), t("country_codes"))
    return {"potash_map": (table, [F.col("iso_code").asc_nulls_first(), F.col("dependence")], None)}


#: The page's charts in groups: file names, the tables they are made from, and how.
CHART_GROUPS = [
    (REFRESH_CHARTS[:6], ["analysis_records", "country_codes"], _phase_charts),
    (["stunting_top_countries_bar"], ["wdi_extract", "country_codes"], _stunting_charts),
    (["food_share_chart"], ["workbook_cells", "country_codes", "weo_extract", "income_groups"], _spending_charts),
    (["food_commodity_chart"], ["workbook_cells"], _price_charts),
    (["ifpri_restriction"], ["landed_lines"], _restriction_charts),
    (["potash_map"], ["fao_fertilizer", "country_codes", "map_shapes"], _fertilizer_charts),
]


def refresh_charts(spark: SparkSession, tables_dir: str,
                   run_time: datetime | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The full refresh: publish the page's eleven chart files, then append
    ``run_time`` to the update log.

    Each file replaces its earlier version in a single rename.  The log entry is
    written only after every file is in place, under a name made from ``run_time``,
    so a rerun after a failure rewrites the files and logs the run once.  Returns one
    row per published file with its row count.
    """
    run_time = run_time or datetime.now()
    charts = {}
    for _, _, make in CHART_GROUPS:
        charts |= make(lambda name: _t(spark, tables_dir, name))
    counts = write_charts(charts, {name: chart_path(spark, name, out_dir) for name in charts})
    _append_update_log(spark, run_time, out_dir)
    return spark.createDataFrame(sorted(counts.items()), "published string, rows long")


def refresh_changed_charts(spark: SparkSession, tables_dir: str, run_time: datetime | None = None,
                           landed_before: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish only the charts whose input tables have changed since the last such
    refresh, then append ``run_time`` to the update log.

    A fingerprint of each table, whatever the order of its rows, is kept beside the
    files that were made from it.  It is stored after the files, so a rerun after a
    failure publishes what was still due.  ``landed_before`` leaves out analysis records
    that landed later.  Returns ``(published, refreshed, rows)`` for every file.
    """
    run_time = run_time or datetime.now()

    def t(name: str) -> DataFrame:
        table = _t(spark, tables_dir, name)
        late = name == "analysis_records" and landed_before is not None
        return table.where(F.col("landed_at") < F.lit(landed_before)) if late else table

    found = fingerprints({name: t(name) for _, inputs, _ in CHART_GROUPS for name in inputs})
    state_path = table_path(spark, "chart_inputs", out_dir)
    stored = store.read_latest(spark, state_path, store.as_schema("published string, inputs string, rows long"))
    before = {row.published: row for row in stored.collect()}  # a row per chart file
    state, charts = {}, {}
    for files, inputs, make in CHART_GROUPS:
        now = " ".join(f"{name}={found[name]}" for name in inputs)
        if all(f in before and before[f].inputs == now for f in files):
            state |= {f: (now, before[f].rows) for f in files}
        else:
            charts |= make(t)
            state |= {f: (now, None) for f in files}
    if charts:
        counts = write_charts(charts, {name: chart_path(spark, name, out_dir) for name in charts})
        state |= {name: (state[name][0], rows) for name, rows in counts.items()}
        save_table(spark.createDataFrame([(name, *kept) for name, kept in sorted(state.items())], stored.schema), state_path)
    _append_update_log(spark, run_time, out_dir)
    return spark.createDataFrame([(name, name in charts, rows) for name, (_, rows) in sorted(state.items())],
                                 "published string, refreshed boolean, rows long")


def _append_update_log(spark: SparkSession, run_time: datetime,
                       out_dir: str | None) -> None:
    """One log entry per run, named by its run time (rewriting it is a no-op)."""
    from foodlens.sources.sinks import write_text_files
    stamp = run_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    key = run_time.strftime("%Y%m%dT%H%M%S%f")
    lines = spark.range(0, 1, 1, 1).select(F.lit("log").alias("file"), F.lit(1).alias("line_no"),
                                  F.lit(stamp).alias("line"))
    target = f"{output_root(spark, out_dir)}/update_log/run-{key}.csv"
    write_text_files(lines, {"log": target})


def update_log(spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """The refresh log: one ``run_time`` per successful refresh."""
    folder = f"{output_root(spark, out_dir)}/update_log"
    return spark.read.text(folder).select(
        F.col("value").cast("timestamp").alias("run_time"))
