"""Headed CSV files read by their path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodlens.operators.clean import drop_unnamed_columns


def headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed CSV file, or of a folder of files with one header, as text.

    Columns without a header name are dropped.  Text stays as written, also with commas,
    quotes (doubled inside quotes) and line breaks.  Files are read side by side, one task
    each, as a line break inside a text keeps Spark from splitting them.  A file whose
    header differs from the first one's fails the job; Spark can only check that where
    every column has a name, so files with unnamed columns must agree in their order.
    """
    def read(any_header: bool) -> DataFrame:
        return spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', enforceSchema=any_header)

    checked = read(any_header=False)
    named = drop_unnamed_columns(checked)
    return named if named.columns == checked.columns else drop_unnamed_columns(read(any_header=True))
