"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from foodlens.session import work_root


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read
    back, so that later steps neither repeat its work nor lose it with an
    executor."""
    path = f"{work_root(df.sparkSession)}/staged-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
