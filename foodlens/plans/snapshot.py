"""The manually exported phase dashboard (a quoted CSV with a title line,
thousands separators and footer prose)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.numbers import grouped_number
from foodlens.operators.clean import recode_values
from foodlens.operators.metrics import phase_totals
from foodlens.operators.ranking import top_k_per_measure
from foodlens.sources.csv_lines import csv_table

SNAPSHOT_PATH = "landing/ipc/IPC_data.csv"
HEADER_LINE = 2
COLUMNS = {
    "Country": "country",
    "Phase 2": "phase_2",
    "Phase 3": "phase_3",
    "Phase 4": "phase_4",
    "Phase 5": "phase_5",
    "Phase 3+": "phase_3plus",
    "Period from": "period_start",
    "Period to": "period_end",
    "IPC/CH": "source",
}
COUNTS = ["phase_2", "phase_3", "phase_4", "phase_5", "phase_3plus"]
# Official names shortened for charts (whole-cell, case-sensitive).
SHORT_NAMES = {
    "United Republic of Tanzania": "Tanzania",
    "Tri-national Central America": "Central America",
    "Democratic Republic of the Congo": "DRC",
    "Central African Republic": "CAR",
}
RANKING_SIZE = 16


def snapshot_rows(lines: DataFrame, path: str = SNAPSHOT_PATH) -> DataFrame:
    """Typed dashboard rows: footer prose (no source) dropped, names
    shortened, counts as integers, periods as text; ``line_no`` kept."""
    table = csv_table(lines, path, COLUMNS, header_line=HEADER_LINE)
    rows = table.where(F.col("source").isNotNull())
    rows = recode_values(rows, SHORT_NAMES, ["country"])
    for name in COUNTS:
        rows = rows.withColumn(name, grouped_number(F.col(name)))
    return rows.select("line_no", *COLUMNS.values())


def snapshot_rankings(rows: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Top-``k`` rows per phase measure, ties by country then line; zeros
    stay, nulls go."""
    ranked = top_k_per_measure(
        rows, ids=["country", "line_no", "period_start", "period_end", "source"],
        measures=COUNTS, k=k,
        tie_break=[F.col("country").asc(), F.col("line_no").asc()])
    return ranked.select("measure", F.col("rank").cast("int").alias("rank"), "country",
                         "value", "period_start", "period_end", "source")


def snapshot_totals(rows: DataFrame) -> DataFrame:
    """People and countries per phase; every row counts."""
    return phase_totals(rows, COUNTS).select("phase", "people", "countries")
