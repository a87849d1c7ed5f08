"""Rows that share a key meet once each, in groups of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from foodlens.llm.blocks import compare_blocks


def test_groups_stay_small_whatever_the_largest_key(spark):
    def kernel(table):
        def compare(left, right):
            met = len(left) * (len(left) - 1) // 2 if left is right else len(left) * len(right)
            yield pa.RecordBatch.from_arrays([pa.array([table.num_rows]), pa.array([met])], ["group_rows", "met"])
        return compare

    rows = spark.range(3100).select("id", F.when(F.col("id") < 3000, 1).otherwise(2).cast("long").alias("key"))
    found = compare_blocks(rows, "key", "id", kernel, "group_rows long, met long", most=100, bin_size=2000)
    largest, met = found.agg(F.max("group_rows"), F.sum("met")).first()
    assert met == 3000 * 2999 // 2 + 100 * 99 // 2
    assert largest < 3 * 2000


def test_groups_of_long_rows_hold_fewer_of_them(spark):
    def kernel(table):
        def compare(left, right):
            yield pa.RecordBatch.from_arrays([pa.array([sum(table["size"].to_pylist())]), pa.array([len(left) * len(right)])], ["size", "met"])
        return compare

    rows = spark.range(400).select("id", F.lit(1).cast("long").alias("key"), F.when(F.col("id") < 40, 1000).otherwise(1).cast("long").alias("size"))
    found = compare_blocks(rows, "key", "id", kernel, "size long, met long", "size", most=4000, bin_size=20_000)
    assert found.agg(F.max("size")).first()[0] < 4 * 20_000
