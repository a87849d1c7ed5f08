"""Phase-classification analyses: flattening, latest per country, rankings.

Landed records are one row per analysis per fetch of the published web table.
Country codes arrive as ISO2 in any case and spacing; ``LAC`` (a region) and
unknown codes pass through, and Namibia's ``NA`` is a code.  The latest
analysis per country is the one with the greatest analysis year, then the
greatest end month, where a missing value ranks above every value (a record
still being written is the newest), then the later fetch, then the greater
position in that fetch.  Re-landed copies of a record are identical, and the
selection is a ``max``, so they need no separate pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.functions.dates import month_start, month_text
from foodlens.functions.phases import classify_source, phase_3plus
from foodlens.operators.clean import filter_valid_analyses
from foodlens.operators.enrich import convert_country_codes
from foodlens.operators.metrics import phase_totals
from foodlens.operators.ranking import nulls_high, pick_greatest, top_k_per_measure
from foodlens.operators.reshape import phase_columns

PHASES = ["phase_1", "phase_2", "phase_3", "phase_4", "phase_5"]
PHASE_MEASURES = ["phase_1", "phase_2", "phase_3", "phase_4", "phase_5", "phase_3plus"]
RANKED_MEASURES = ["phase_2", "phase_3", "phase_4", "phase_5", "phase_3plus"]
TABLE_COLUMNS = ["iso_code", "country_name", *PHASES, "phase_3plus",
                 "from_date", "to_date", "source"]
PER_FETCH_COLUMNS = ["fetch_id", "fetched_at", *TABLE_COLUMNS]
RANKING_SIZE = 16

RECORD_COLUMNS = ["fetch_id", "pos", "analysis_id", "fetched_at", "landed_at",
                  *TABLE_COLUMNS[:-1], "year", "condition", "source"]


def flatten_analyses(records: DataFrame, countries: DataFrame) -> DataFrame:
    """One typed row per landed record (copies are not removed here).

    ``iso_code``/``country_name`` come from the country dimension by ISO2,
    phases are read by position (null past the end of a short array), months
    written ``Mon yyyy`` become their first day (other text is null) and the
    source is IPC for acute analyses, CH otherwise.
    """
    converted = convert_country_codes(records, countries, "country")
    phases = phase_columns(F.col("phases"))
    flat = converted.select(
        "fetch_id", "pos", "analysis_id", "fetched_at", "landed_at",
        F.col("iso3").alias("iso_code"), F.col("name_short").alias("country_name"),
        *phases,
        month_start(F.col("from")).alias("from_date"),
        month_start(F.col("to")).alias("to_date"),
        "year", "condition",
        classify_source(F.col("title")).alias("source"),
        F.col("phases"), F.col("country"), F.col("from"), F.col("to"))
    return flat.withColumn("phase_3plus", phase_3plus(
        F.col("phase_3"), F.col("phase_4"), F.col("phase_5")))


def latest_rank(include_fetch: bool = True) -> list[Column]:
    """Ranking fields of "latest": year, end month (nulls above values), then
    the later fetch, then the greater position."""
    rank = [*nulls_high(F.col("year")), *nulls_high(F.col("to_date"))]
    if include_fetch:
        rank += [F.col("fetched_at"), F.col("fetch_id")]
    return rank + [F.col("pos")]


def phase_analyses_latest(records: DataFrame, countries: DataFrame) -> DataFrame:
    """One latest analysis per ``iso_code`` (null codes form one group)."""
    flat = flatten_analyses(records, countries)
    return pick_greatest(flat, ["iso_code"], latest_rank(), TABLE_COLUMNS[1:]) \
        .select(*TABLE_COLUMNS)


def latest_analysis_per_fetch(records: DataFrame, countries: DataFrame) -> DataFrame:
    """The latest analysis per country within each fetch, as that refresh of
    the web table would have published it."""
    flat = flatten_analyses(records, countries)
    picked = pick_greatest(flat, ["fetch_id", "iso_code"], latest_rank(False),
                           ["fetched_at", *TABLE_COLUMNS[1:]])
    return picked.select(*PER_FETCH_COLUMNS)


def display_months(table: DataFrame) -> DataFrame:
    """Period dates written as ``Mar 2023`` (null stays null)."""
    return (table.withColumn("from_date", month_text(F.col("from_date")))
            .withColumn("to_date", month_text(F.col("to_date"))))


def live_phase_table(latest: DataFrame) -> DataFrame:
    """The published phase table: latest analyses with month-text periods."""
    return display_months(latest).select(*TABLE_COLUMNS)


def phase_rankings(table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Top-16 areas per phase measure, positive counts only.

    Rows are ordered by the measure descending (nulls last), ties by
    ``iso_code`` ascending with a null code last.  ``table`` carries display
    periods.  Output: ``(*partition_by, measure, rank, country, value,
    period_start, period_end, source)``.
    """
    ranked = top_k_per_measure(
        table, ids=["iso_code", "country_name", "from_date", "to_date", "source"],
        measures=RANKED_MEASURES, k=RANKING_SIZE,
        tie_break=[F.col("iso_code").asc_nulls_last()], positive_only=True,
        partition_by=partition_by)
    return ranked.select(*partition_by, "measure", F.col("rank").cast("int").alias("rank"),
                         F.col("country_name").alias("country"), "value",
                         F.col("from_date").alias("period_start"),
                         F.col("to_date").alias("period_end"), "source")


def valid_analyses(latest: DataFrame, as_of: date | Column) -> DataFrame:
    """Latest analyses still valid at ``as_of`` (CH: 5 months, others: 3)."""
    return filter_valid_analyses(latest, as_of)


def totals_by_phase(latest: DataFrame) -> DataFrame:
    """People and countries per phase over the latest analyses."""
    return phase_totals(latest, PHASE_MEASURES).select("phase", "people", "countries")


def totals_by_continent(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """People in phase 3+ and 5 per continent; unknown codes share a null
    continent."""
    continents = countries.select(F.col("iso3").alias("_iso3"), "continent")
    joined = latest.join(continents, latest["iso_code"] == continents["_iso3"], "left")
    return joined.groupBy("continent").agg(
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.sum("phase_3plus").cast("bigint").alias("people_phase3plus"),
        F.sum("phase_5").cast("bigint").alias("people_phase5"))


def headline_by_fetch(per_fetch: DataFrame) -> DataFrame:
    """Countries covered and people in phase 3+ and 5 at each fetch."""
    return per_fetch.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.sum("phase_3plus").cast("bigint").alias("people_phase3plus"),
        F.sum("phase_5").cast("bigint").alias("people_phase5"))


def revision_history(records: DataFrame) -> DataFrame:
    """One row per version of an analysis: an unbroken run of fetches that show the
    same phase populations, with when it was seen and the change in people in phase 3+.

    An analysis counts once per fetch, by its greatest position there; copies fall
    away in that step, so its window holds at most one row per fetch.
    """
    shown = pick_greatest(
        records.select("analysis_id", "fetch_id", "pos", "fetched_at", *phase_columns(F.col("phases"))),
        ["analysis_id", "fetch_id"], [F.col("pos")], ["fetched_at", *PHASES])
    in_order = Window.partitionBy("analysis_id").orderBy("fetched_at", "fetch_id")
    before = F.lag("_people").over(in_order)
    runs = (shown.withColumn("_people", F.struct(*PHASES))
            .withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_people")))
            .withColumn("version", F.count_if("_new").over(in_order).cast("int")))
    versions = runs.groupBy("analysis_id", "version").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("fetches"), *[F.max(p).alias(p) for p in PHASES])
    total = phase_3plus(F.col("phase_3"), F.col("phase_4"), F.col("phase_5"))
    earlier = F.lag("phase_3plus").over(Window.partitionBy("analysis_id").orderBy("version"))
    return (versions.withColumn("phase_3plus", total)
            .withColumn("change_3plus", F.col("phase_3plus") - earlier))


def code_conversion(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Every distinct sent code (null once) with its ISO3, short name and
    continent, unknown codes passing through."""
    codes = records.select(F.col("country").alias("code_raw")).distinct()
    return convert_country_codes(codes, countries, "code_raw").select(
        "code_raw", "iso3", "name_short", "continent", "matched")


# ---------------------------------------------------------------- ingest --

VALID = "valid"
QUARANTINED = "quarantined"


def check_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct records (one per ``(fetch_id, pos)``) with a ``status`` and,
    for rejected ones, a ``reason``.

    A record is valid when its country code is present and not blank, both
    period months parse as ``Mon yyyy`` and it has exactly five phases.
    """
    # Copies of a record are identical, so they are dropped after flattening:
    # the shuffle then carries typed fields and a phase count instead of
    # long titles and the nested phases.
    flat = (flatten_analyses(records, countries)
            .withColumn("_phase_count", F.coalesce(F.size(F.col("phases")), F.lit(-1)))
            .drop("phases"))
    checked = flat.dropDuplicates(["fetch_id", "pos"])
    problems = F.array_compact(F.array(
        F.when(F.col("country").isNull() | (F.trim(F.col("country")) == ""),
               F.lit("missing country")),
        F.when(F.col("from_date").isNull(), F.lit("from is not a month")),
        F.when(F.col("to_date").isNull(), F.lit("to is not a month")),
        F.when(F.col("_phase_count") != 5, F.lit("phases do not hold five entries"))))
    return (checked.withColumn("_problems", problems)
            .withColumn("status", F.when(F.size("_problems") == 0, F.lit(VALID))
                        .otherwise(F.lit(QUARANTINED)))
            .withColumn("reason", F.nullif(F.concat_ws("; ", "_problems"), F.lit("")))
            .drop("_problems", "_phase_count"))


QUARANTINE_COLUMNS = ["fetch_id", "pos", "analysis_id", "fetched_at", "landed_at",
                      "country", "from", "to", "reason"]


def typed_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == VALID).select(*RECORD_COLUMNS)


def quarantined_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == QUARANTINED).select(*QUARANTINE_COLUMNS)
