"""Picking the rows of some keys before a join."""

from pyspark.sql import functions as F

from foodlens.llm import key_filter


def test_all_rows_of_the_keys_and_few_others_stay(spark):
    rows = spark.range(20_000).select(F.nullif("id", F.lit(5)).alias("doc_id"), F.lit("text").alias("text"))
    for every, most in ((10, 3500), (7000, 20)):
        keys = rows.where(F.col("doc_id").isNull() | (F.col("doc_id") % every == 0)).select(F.col("doc_id").alias("id"))
        found = key_filter.rows_among(rows, "doc_id", keys, "id")
        assert found.columns == rows.columns
        kept = {r.doc_id for r in found.collect()}
        assert {None, *range(0, 20_000, every)} <= kept and len(kept) < most
    assert key_filter.rows_among(rows, "doc_id", keys.limit(0), "id").count() == 0


def test_each_row_is_in_one_part(spark):
    rows = spark.range(5000).select(F.nullif("id", F.lit(5)).alias("doc_id"), F.lit("text").alias("text"))
    for keys in (rows.where("doc_id % 9 = 0"), rows.where("doc_id is null"), rows.limit(0)):
        some, others = key_filter.split_rows(rows, "doc_id", keys.select(F.col("doc_id").alias("id")), "id")
        assert sorted(some.union(others).collect(), key=str) == sorted(rows.collect(), key=str)
        assert others.join(keys, rows["doc_id"].eqNullSafe(keys["doc_id"]), "left_semi").count() == 0


def test_other_rows_are_not_shuffled(spark):
    rows, keys = spark.range(100).selectExpr("id doc_id", "'text' text"), spark.range(3)
    plan = key_filter.rows_among(rows, "doc_id", keys, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
