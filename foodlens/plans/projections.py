"""Projected phase populations from API payloads (JSON arrays of records)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.dates import month_start
from foodlens.functions.phases import phase_3plus
from foodlens.operators.clean import drop_missing
from foodlens.operators.enrich import add_lookup, convert_country_codes
from foodlens.operators.ranking import pick_greatest
from foodlens.operators.reshape import record_to_indicator_rows
from foodlens.plans.phases import latest_rank
from foodlens.sources.payloads import is_json_array, payload_records, plain_value, whole_value

INDICATORS = ["projected_period_dates", "population",
              "phase1_population_projected", "phase2_population_projected",
              "phase3_population_projected", "phase4_population_projected",
              "phase5_population_projected"]
PARSED_COLUMNS = ["payload_id", "record_pos", "request_year", "request_country",
                  "fetched_at", "country", "projected_period_dates", "population",
                  "phase1", "phase2", "phase3", "phase4", "phase5"]
# A projected period, such as ``Oct 2022 - Jan 2023``.
PERIOD = "^([A-Z][a-z]{2} [0-9]{4}) - ([A-Z][a-z]{2} [0-9]{4})$"
QUARANTINE_COLUMNS = ["payload_id", "http_status"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload: re-landed copies share their ``payload_id``."""
    return payloads.dropDuplicates(["payload_id"])


def parse_records(payloads: DataFrame) -> DataFrame:
    """One typed row per object record of each JSON-array body.

    Counts are whole numbers, however the number is written; one sent as a string of
    digits counts, a missing field, null or other text gives null.
    """
    counted = ["population", *(f"phase{i}_population_projected" for i in range(1, 6))]
    records = payload_records(
        payloads, keep=("payload_id", "request_year", "request_country", "fetched_at"),
        schema=f"struct<country: string, projected_period_dates: string, {', '.join(f'{name}: variant' for name in counted)}>")
    field = lambda name: F.col("record").getField(name)
    counts = [whole_value(field(name)).alias(name.removesuffix("_population_projected")) for name in counted]
    return records.select(
        "payload_id", F.col("record_pos").cast("int").alias("record_pos"),
        "request_year", "request_country", "fetched_at",
        field("country").alias("country"),
        field("projected_period_dates").alias("projected_period_dates"),
        *counts).select(*PARSED_COLUMNS)


def unparsable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is null or not a JSON array."""
    return payloads.where(~is_json_array(F.col("body")) | F.col("body").isNull()) \
        .select(*QUARANTINE_COLUMNS)


def population_rows(payloads: DataFrame, start_year: int = 2022, end_year: int = 2022,
                    countries: Sequence[str] | None = None) -> DataFrame:
    """Seven indicator rows per record of the payloads requested for
    ``start_year..end_year`` (and, when given, the listed countries)."""
    chosen = payloads.where(F.col("request_year").between(start_year, end_year))
    if countries is not None:
        chosen = chosen.where(F.col("request_country").isin(list(countries)))
    records = payload_records(distinct_payloads(chosen), keep=("payload_id",)).withColumn(
        "record", F.transform_values("record", lambda _, value: plain_value(value)))
    rows = record_to_indicator_rows(records, "record", INDICATORS,
                                    keep=["payload_id", "record_pos"])
    return rows.select("payload_id", F.col("record_pos").cast("int").alias("record_pos"),
                       "country", "indicator", "value")


def dated_projections(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Every projection with its country code, period and people in phase 3+; records
    without a country or a readable period have no part."""
    month = lambda group: month_start(F.regexp_extract("projected_period_dates", PERIOD, group))
    records = drop_missing(
        parse_records(payloads).withColumns({"projected_from": month(1), "projected_to": month(2)}),
        ["country", "projected_from", "projected_to"])
    return (convert_country_codes(records, countries, "country")
             .withColumnsRenamed({"iso3": "iso_code", "name_short": "country_name"})
             .withColumn("projected_3plus", phase_3plus(F.col("phase3"), F.col("phase4"), F.col("phase5"))))


def newest_projections(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code, the projection that reaches furthest, then starts and was
    fetched last: its period and people in phase 3+.

    The selection is a ``max``, so copies of a payload need no separate pass over the
    long bodies.
    """
    coded = dated_projections(payloads, countries)
    rank = ["projected_to", "projected_from", "fetched_at", "payload_id", "record_pos"]
    return pick_greatest(coded, ["iso_code"], [F.col(name) for name in rank],
                         ["country_name", "projected_from", "projected_to", "projected_3plus"])


def projected_change(newest: DataFrame, latest: DataFrame) -> DataFrame:
    """The newest projection of each country beside its latest analysis."""
    current = latest.select("iso_code", F.col("phase_3plus").alias("current_3plus"),
                            F.col("to_date").alias("current_to"))
    both = add_lookup(newest, current, "iso_code", ["current_3plus", "current_to"])
    return both.select(*newest.columns, "current_3plus", "current_to",
                       (F.col("projected_3plus") - F.col("current_3plus")).alias("change"))


def projection_outcomes(projections: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every projection beside the latest analysis that starts within its period, and by
    how many people in phase 3+ it was off.

    ``analyses`` are flattened records.  They are reduced to one per country and first
    month, and projections to their distinct periods, before the two meet.
    """
    keys = ["iso_code", "projected_from", "projected_to"]
    once = projections.select("payload_id", "record_pos", *keys, "projected_3plus").dropDuplicates(["payload_id", "record_pos"])
    started = pick_greatest(analyses.where("iso_code is not null and from_date is not null"), ["iso_code", "from_date"], latest_rank(),
                            ["phase_3plus", "year", "to_date", "fetched_at", "fetch_id", "pos"])
    within = (once.select(*keys).distinct().join(started, "iso_code")
              .where(F.col("from_date").between(F.col("projected_from"), F.col("projected_to")))
              .withColumnsRenamed({"from_date": "analysed_from", "phase_3plus": "analysed_3plus"}))
    outcome = pick_greatest(within, keys, latest_rank(), ["analysed_from", "analysed_3plus"])
    return once.join(outcome, keys, "left").select(
        "payload_id", "record_pos", *keys, "projected_3plus", "analysed_from", "analysed_3plus",
        (F.col("analysed_3plus") - F.col("projected_3plus")).alias("error"))
