"""Tables kept as numbered snapshots in a shared folder.

A keyed table that is merged into (latest analysis per country) is stored as
a sequence of complete snapshots ``<root>/version=<n>``.  A merge reads the
newest complete snapshot, writes the merged result as the next version and
only then becomes visible, so a merge that fails half way leaves the previous
version in place and can simply be run again.  Writing a version that already
exists (a replayed streaming batch) replaces it with identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions (those with a success marker), ascending."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as snapshot ``version`` of the table at ``root``."""
    target = version_path(root, version)
    df.write.mode("overwrite").parquet(target)
    return target


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete snapshot ``version``; callers remove only versions they wrote."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(version_path(root, version))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_latest(spark: SparkSession, root: str,
                schema: StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot, or ``None`` for a table not yet written."""
    found = versions(spark, root)
    if not found:
        if schema is None:
            return None
        return empty_table(spark, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, found[-1]))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame of ``schema``, built on the JVM side."""
    from pyspark.sql import functions as F
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in as_schema(schema).fields])


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
