"""Fingerprints of tables that tell whether their rows have changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from foodlens.functions.names import quoted

_EXACT = {key: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for key in ("timestampFormat", "timestampNTZFormat")}


def fingerprint(table: DataFrame) -> DataFrame:
    """One row with one ``fingerprint`` text: equal for the same rows in any order and
    any files, another one if a row differs or stands more or fewer times.

    Every row's JSON is hashed twice and the hashes are summed, so tasks send a few
    numbers each.
    """
    row = F.to_json(F.struct(*[quoted(c) for c in table.columns]), _EXACT)
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)"))
    return table.agg(F.concat_ws(":", F.count(F.lit(1)), total(1), total(2)).alias("fingerprint"))


def fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """The fingerprint of each named table, from one job."""
    found = [fingerprint(table).withColumn("name", F.lit(name)) for name, table in tables.items()]
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return {row.name: row.fingerprint for row in every.select(F.col("name"), "fingerprint").collect()}
