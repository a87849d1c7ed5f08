"""Keep the latest analysis per country while records keep landing.

Landed record files are read as a stream.  A streaming aggregation keeps, per
country code, the best record seen so far; its state is checkpointed, and no
watermark is set, so records that land late still count (the state holds one
row per country, so it stays small).  Each micro-batch upserts the codes it
changed into a :class:`LatestAnalysisTable`.  Merging a batch twice changes nothing,
so batches may be replayed after a restart.
Repeated copies of a record change nothing, since the selection is a
``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from foodlens.plans.phases import flatten_analyses, latest_rank
from foodlens.schemas import ANALYSIS_RECORDS
from foodlens.streaming.latest_table import (
    STORED_COLUMNS, LatestAnalysisTable)


def record_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ANALYSIS_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def latest_state(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Streaming aggregation: the best record per ``iso_code`` so far."""
    flat = flatten_analyses(records, countries)
    rank = [c.alias(f"_r{i}") for i, c in enumerate(latest_rank())]
    best = F.max(F.struct(*rank, *[F.col(c) for c in STORED_COLUMNS[1:]]))
    return (flat.groupBy("iso_code").agg(best.alias("_best"))
            .select("iso_code", *[F.col("_best").getField(c).alias(c)
                                  for c in STORED_COLUMNS[1:]]))


def start_latest_stream(spark: SparkSession, source_dir: str, countries: DataFrame,
                        table_root: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = False,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream that maintains the latest table at ``table_root``."""
    table = LatestAnalysisTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge_candidates(batch)

    state = latest_state(record_stream(spark, source_dir, max_files_per_trigger),
                         countries)
    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def run_latest_stream(spark: SparkSession, source_dir: str, countries: DataFrame,
                      table_root: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file now, then return the latest table."""
    query = start_latest_stream(spark, source_dir, countries, table_root,
                                checkpoint_dir, max_files_per_trigger,
                                available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return LatestAnalysisTable(spark, table_root).read()
