"""Parse projected-population payloads as they are fetched.

Payload files are read as a stream.  Repeated payloads are dropped by a
streaming de-duplication on ``payload_id`` whose state is checkpointed; no
watermark bounds it, because a copy may arrive at any time and must still add
nothing (the state is one key per payload).  Each micro-batch appends its
parsed records and its unparsable payloads under a folder named by the batch,
replacing that folder when a batch is replayed after a restart, so the output
holds every record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foodlens.plans.projections import (
    PARSED_COLUMNS, QUARANTINE_COLUMNS, parse_records, unparsable_payloads)
from foodlens.schemas import PROJECTION_PAYLOADS

BATCH_PREFIX = "batch="


def payload_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PROJECTION_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_projection_stream(spark: SparkSession, source_dir: str, out_root: str,
                            checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = False,
                            processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream writing ``records`` and ``quarantine`` below ``out_root``."""
    out_root = out_root.rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            folder = f"{BATCH_PREFIX}{batch_id:012d}"
            parse_records(batch).write.mode("overwrite").parquet(
                f"{out_root}/records/{folder}")
            unparsable_payloads(batch).write.mode("overwrite").parquet(
                f"{out_root}/quarantine/{folder}")
        finally:
            batch.unpersist()

    unique = payload_stream(spark, source_dir, max_files_per_trigger) \
        .dropDuplicates(["payload_id"])
    writer = (unique.writeStream.outputMode("append").foreachBatch(append)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_parsed(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/records").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/quarantine") \
        .select(*QUARANTINE_COLUMNS)


def run_projection_stream(spark: SparkSession, source_dir: str, out_root: str,
                          checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed payload file now, then return the parsed records."""
    query = start_projection_stream(spark, source_dir, out_root, checkpoint_dir,
                                    max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_parsed(spark, out_root)
