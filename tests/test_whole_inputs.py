"""Wide files, long numbers, odd payloads and repeated runs lose nothing."""

from pyspark.sql import functions as F

from foodlens import jobs
from foodlens.functions.numbers import decimal_text, whole_number
from foodlens.plans import outlook, projections
from foodlens.publish import publish_chart, save_table
from foodlens.sources.csv_lines import csv_table
from foodlens.sources.pages import labelled_href
from foodlens.sources.tables import read_landed


def test_csv_lines_keep_every_field(spark):
    names = [f"c{i}" for i in range(70)]
    values = [str(i) for i in range(69)] + ['"a ""b"", c"']
    lines = spark.createDataFrame([("f", 1, "﻿" + ",".join(names)), ("f", 2, ",".join(values)), ("f", 3, "x,,")],
                                  "path string, line_no int, line string")
    rows = csv_table(lines, "f", {n: n for n in names}).orderBy("line_no").collect()
    assert list(rows[0])[1:] == [str(i) for i in range(69)] + ['a "b", c']
    assert list(rows[1])[1:4] == ["x", None, None]


def test_numbers_of_any_length(spark):
    texts = ["1000000000000000000", "-7", "5.0", "9" * 19, "9" * 40, "5.5", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(whole_number(F.col("t"))).collect()] == [10 ** 18, -7, None, None, None, None, None, None]
    assert spark.range(1).select(decimal_text(F.lit("1.234560E+02"))).first()[0] == 123.456


def test_payloads_are_exactly_one_array_of_objects(spark):
    bodies = ['[{"country": "A", "population": 5.0}, "{\\"country\\": \\"B\\"}", 3]', '[{"country": "A"}] trailing', "[1], [2]", None, "[]"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string").selectExpr(
        "*", "2022 request_year", "'A' request_country", "current_timestamp() fetched_at", "200 http_status")
    assert [(r.payload_id, r.record_pos, r.country, r.population) for r in projections.parse_records(df).collect()] == [(0, 0, "A", 5)]
    assert sorted(r.payload_id for r in projections.unparsable_payloads(df).collect()) == [1, 2, 3]


def test_link_labels_are_whole_texts(spark):
    pages = ['<a href="x">CSV<5 years</a>', '<a href="y">A&amp;B</a>', '<a href="z">CSV</a>']
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(labelled_href(F.col("html"), "CSV")).collect()] == [None, None, "z"]
    assert [r[0] for r in df.select(labelled_href(F.col("html"), "A&B")).collect()] == [None, "y", None]


def test_published_results_outlive_the_next_run(spark, out_dir):
    first = publish_chart(spark.createDataFrame([("", "a\nb")], "x string, y string"), f"{out_dir}/c.csv", [F.col("y")])
    saved = save_table(spark.range(3), f"{out_dir}/t")
    publish_chart(spark.createDataFrame([("n", "n")], "x string, y string"), f"{out_dir}/c.csv", [F.col("y")])
    save_table(spark.range(5), f"{out_dir}/t")
    assert [tuple(r) for r in first.collect()] == [("", "a\nb")] and saved.count() == 3


def test_fertilizer_names_cost_one_more_scan(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    df = jobs.fertilizer_balance_all_items(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("fao_fertilizer.parquet") <= 2


def test_gdp_reads_only_the_years_in_question(spark, data_dir):
    plan = outlook.gdp_latest(read_landed(spark, f"{data_dir}/sf0.001", "weo_extract"))._jdf.queryExecution().executedPlan().toString()
    assert "y2018" in plan and "y2022" in plan and "y2017" not in plan and "y2023" not in plan
