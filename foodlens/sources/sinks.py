"""Chart files: one headed CSV file per table, replaced as a whole.

A chart table is small (one row per country or month), so it is written
through one partition in its published row order.  The file is first written
to a staging folder of this run and then moved over the target in one rename,
so readers never see a half-written chart.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F

from foodlens.functions.names import quoted

# CSV as published: commas, double quotes only where a field needs them with
# inner quotes doubled, nulls as empty fields, spaces kept.
CHART_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def csv_header(columns: Sequence[str]) -> str:
    """The header line, quoting names the way fields are quoted."""
    def quote(name: str) -> str:
        if any(ch in name for ch in ',"\n\r'):
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(quote(c) for c in columns)


def csv_lines(df: DataFrame, order_by: Sequence[Column],
              columns: Sequence[str] | None = None) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then one line per row in
    ``order_by`` order.  ``columns`` (default: all) are written in order; the
    ordering may use other columns."""
    columns = list(df.columns) if columns is None else list(columns)
    body = df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("_row"),
        F.to_csv(F.struct(*[quoted(c) for c in columns]),
                 CHART_CSV_OPTIONS).alias("line"))
    header = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("_row"), F.lit(csv_header(columns)).alias("line"))
    lines = header.unionByName(body.select("_row", "line"))
    return lines.select((F.col("_row") + 1).cast("int").alias("line_no"), "line")


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _move_over(spark: SparkSession, source, target: str) -> None:
    """Rename ``source`` (a Hadoop path) to ``target``, replacing a file
    already there in the same rename."""
    jvm, conf = _hadoop(spark)
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    target_path.getFileSystem(conf).mkdirs(target_path.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target_path.toUri(), conf)
    rename_cls = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_cls, 1)
    options[0] = rename_cls.OVERWRITE
    context.rename(source, target_path, options)


def write_text_files(lines: DataFrame, targets: Mapping[str, str]) -> None:
    """Write several small text files in one job.

    ``lines`` holds ``(file, line_no, line)``; ``targets`` maps each ``file``
    key to its destination path.  Every file's lines go through one
    partition in ``line_no`` order into a staging folder of this run, then
    each file is renamed over its target.
    """
    spark = lines.sparkSession
    first = next(iter(targets.values()))
    staging = f"{first}.staging-{uuid.uuid4().hex}"
    (lines.where(F.col("file").isin(list(targets)))
     .repartition(max(1, len(targets)), "file")
     .sortWithinPartitions("file", "line_no")
     .select("file", "line")
     .write.mode("errorifexists").partitionBy("file").text(staging))
    jvm, conf = _hadoop(spark)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    for key, target in targets.items():
        folder = jvm.org.apache.hadoop.fs.Path(
            staging, "file=" + _partition_escape(key))
        parts = [st.getPath() for st in fs.listStatus(folder)
                 if st.getPath().getName().startswith("part-")] if fs.exists(folder) else []
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {key!r}, found {len(parts)}")
        _move_over(spark, parts[0], target)
    fs.delete(staging_path, True)


def write_single_text_file(lines: DataFrame, target: str) -> None:
    """Write ``(line_no, line)`` rows in order as the file ``target``."""
    write_text_files(lines.withColumn("file", F.lit("single")), {"single": target})


def _partition_escape(value: str) -> str:
    """Folder name Spark gives a partition value (keys here are plain names)."""
    return "".join(ch if ch.isalnum() or ch in "_-." else "%%%02X" % ord(ch)
                   for ch in value)


def chart_file_lines(charts: Mapping[str, tuple[DataFrame, Sequence[Column],
                                                Sequence[str] | None]]) -> DataFrame:
    """``(file, line_no, line)`` of several charts, each given as
    ``(table, order_by, columns)``."""
    frames = [csv_lines(df, order_by, columns).withColumn("file", F.lit(key))
              for key, (df, order_by, columns) in charts.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_chart_csv(df: DataFrame, target: str, order_by: Sequence[Column],
                    columns: Sequence[str] | None = None) -> None:
    """Write ``df`` (or its ``columns``) as one headed CSV file at ``target``
    in ``order_by`` order."""
    write_charts({"chart": (df, order_by, columns)}, {"chart": target})


def write_charts(charts: Mapping[str, tuple[DataFrame, Sequence[Column],
                                            Sequence[str] | None]],
                 targets: Mapping[str, str], parallelism: int = 16) -> dict[str, int]:
    """Write several chart tables as CSV files; returns the rows written to each.

    Each chart is its own small job (a plan per chart keeps adaptive
    re-planning cheap); the jobs are submitted from up to ``parallelism``
    threads so that they share the cluster instead of queueing.  Every file
    is replaced in one rename; an error in any chart is raised after all jobs
    finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(key):
        df, order_by, columns = charts[key]
        rows = Observation()
        lines = csv_lines(df, order_by, columns).observe(rows, F.count(F.lit(1)).alias("lines"))
        write_single_text_file(lines, targets[key])
        return rows.get["lines"] - 1

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(charts)))) as pool:
        results = {key: pool.submit(write, key) for key in charts}
    return {key: result.result() for key, result in results.items()}


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a written chart file, line endings removed."""
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return (whole.select(F.posexplode(F.split(body, "\n")).alias("_i", "line"))
            .select((F.col("_i") + 1).cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line")))
