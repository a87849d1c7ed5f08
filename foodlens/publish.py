"""Where jobs publish: chart files, saved tables and the update log.

Everything lives below one output folder, by default ``foodlens`` under the
cluster's shared ``spark.checkpoint.dir``.  A job returns the rows it published
from a copy of their own, so a later run that replaces the files leaves earlier
results as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from foodlens.session import work_root
from foodlens.sources import store
from foodlens.sources.sinks import write_chart_csv


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    return (out_dir or f"{work_root(spark)}/foodlens").rstrip("/")


def chart_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir)}/charts/{name}.csv"


def publish_chart(df: DataFrame, path: str, order_by: Sequence[Column]) -> DataFrame:
    """Replace the chart file at ``path`` with ``df`` and return its rows."""
    rows = df.checkpoint()
    write_chart_csv(rows, path, order_by)
    return rows


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir)}/tables/{name}"


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return that
    version; earlier versions stay for those who still read them."""
    spark = df.sparkSession
    found = store.versions(spark, path)
    target = store.version_path(path, found[-1] + 1 if found else 0)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    return spark.read.parquet(target)
