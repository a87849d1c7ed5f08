"""Alerts on countries in crisis while analysis records keep landing.

The stream keeps one reading per fetch and country: the people in crisis that the fetch
shows.  Each micro-batch merges its records into the stored readings and writes the
alerts that follow from all of them as a new version.  A late record that disproves an
alert therefore withdraws it, and a batch replayed after a restart changes nothing.
Readings are few (one per fetch and country), however many records land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from foodlens.operators.ranking import pick_greatest
from foodlens.plans.phases import flatten_analyses, latest_rank
from foodlens.sources import store
from foodlens.streaming.analysis_latest import record_stream
from foodlens.streaming.latest_table import LatestAnalysisTable

READING_SCHEMA = ("fetch_id bigint, iso_code string, fetched_at timestamp, phase_3plus bigint, "
                  "year int, to_date date, pos int")
ALERT_SCHEMA = ("iso_code string, alert string, fetch_id bigint, fetched_at timestamp, "
                "phase_3plus bigint, previous_3plus bigint")


def readings_of(rows: DataFrame) -> DataFrame:
    """The latest analysis of each fetch and country among flattened records."""
    return pick_greatest(rows, ["fetch_id", "iso_code"], latest_rank(False),
                         ["fetched_at", "phase_3plus", "year", "to_date", "pos"])


class Readings(LatestAnalysisTable):
    """The stored readings."""

    schema = READING_SCHEMA
    best = staticmethod(readings_of)


def alerts(readings: DataFrame, jump: float = 1.5, silence_days: int = 60) -> DataFrame:
    """``jump``: more than ``jump`` times the people of the country's reading before.
    ``silence``: no other reading of the country within ``silence_days``, although
    fetches went on."""
    newest = readings.agg(F.max("fetched_at")).first()[0]
    in_order = Window.partitionBy("iso_code").orderBy("fetched_at", "fetch_id")
    seen = (readings.where("iso_code is not null and phase_3plus is not null")
            .withColumn("previous_3plus", F.lag("phase_3plus").over(in_order))
            .withColumn("_next", F.coalesce(F.lead("fetched_at").over(in_order), F.lit(newest).cast("timestamp"))))
    silent = F.col("_next") > F.col("fetched_at") + F.make_dt_interval(days=F.lit(silence_days))
    raised = F.array_compact(F.array(F.when(F.col("phase_3plus") > jump * F.col("previous_3plus"), F.lit("jump")),
                                     F.when(silent, F.lit("silence"))))
    return seen.withColumn("alert", F.explode(raised)).select(
        "iso_code", "alert", "fetch_id", "fetched_at", "phase_3plus", "previous_3plus")


def start_alert_stream(spark: SparkSession, source_dir: str, countries: DataFrame, table_root: str,
                       checkpoint_dir: str, jump: float = 1.5, silence_days: int = 60,
                       max_files_per_trigger: int | None = None, available_now: bool = False,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream that keeps ``table_root/readings`` and ``table_root/alerts``."""
    readings = Readings(spark, f"{table_root}/readings")

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = readings.merge_candidates(readings_of(flatten_analyses(batch, countries)))
        store.write_version(alerts(readings.stored(), jump, silence_days), f"{table_root}/alerts", version)

    writer = (record_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def current_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """The alerts that stand after the last micro-batch."""
    return store.read_latest(spark, f"{table_root}/alerts", store.as_schema(ALERT_SCHEMA))
