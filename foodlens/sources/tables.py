"""Landed tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodlens.schemas import LANDED


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir``.

    Tables with a declared schema are read with it, so column pruning and
    filter pushdown reach the Parquet scan and a drifted file fails loudly.
    """
    reader = spark.read
    schema = LANDED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
