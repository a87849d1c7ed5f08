"""Readers and the chart sink on small inputs written by the tests."""

import os

from pyspark.sql import functions as F

from foodlens.plans.projections import parse_records, population_rows, unparsable_payloads
from foodlens.plans.snapshot import snapshot_rankings, snapshot_rows, snapshot_totals
from foodlens.sources.csv_lines import csv_table
from foodlens.sources.pages import download_link
from foodlens.sources.sinks import read_file_lines, write_chart_csv
from foodlens.sources.workbook import header_field, sheet_table

LINES_SCHEMA = "path string, line_no int, line string"


def test_csv_lines_quotes_bom_and_short_lines(spark):
    lines = spark.createDataFrame([
        ("f.csv", 1, "﻿Week,Name,Value"),
        ("f.csv", 2, '1,"Smith, J",2.5'),
        ("f.csv", 3, '2,"say ""hi""",'),
        ("f.csv", 4, "3"),
        ("other.csv", 1, "x,y"),
    ], LINES_SCHEMA)
    got = csv_table(lines, "f.csv", {"Week": "week", "Name": "name", "Value": "value"})
    assert sorted(tuple(r) for r in got.collect()) == [
        (2, "1", "Smith, J", "2.5"), (3, "2", 'say "hi"', None), (4, "3", None, None)]


def snapshot_lines(spark):
    # Made-up dashboard export: a title, a quoted header, rows and footer prose.
    header = '"Country","Phase 2","Phase 3","Phase 4","Phase 5","Phase 3+","Period from","Period to","IPC/CH"'
    body = [
        '"United Republic of Tanzania","1,000","2,000","","","5,000","Jan 2023","Mar 2023","IPC"',
        '"Côte d\'Ivoire","1,000","0","30","","30","Feb 2023","Apr 2023","CH"',
        '"Alpha","3,000","","10","5","15","Feb 2023","Apr 2023","IPC"',
        '"Alpha","3,000","1","1","1","3","Feb 2023","Apr 2023","IPC"',
        '"Footer prose, with a comma."',
        '""',
    ]
    rows = [("landing/ipc/IPC_data.csv", 1, '"Exported by hand"'),
            ("landing/ipc/IPC_data.csv", 2, header)]
    rows += [("landing/ipc/IPC_data.csv", i + 3, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_snapshot_clean_rank_and_totals(spark):
    clean = snapshot_rows(snapshot_lines(spark))
    got = sorted(tuple(r) for r in clean.collect())
    assert got == [
        (3, "Tanzania", 1000, 2000, None, None, 5000, "Jan 2023", "Mar 2023", "IPC"),
        (4, "Côte d'Ivoire", 1000, 0, 30, None, 30, "Feb 2023", "Apr 2023", "CH"),
        (5, "Alpha", 3000, None, 10, 5, 15, "Feb 2023", "Apr 2023", "IPC"),
        (6, "Alpha", 3000, 1, 1, 1, 3, "Feb 2023", "Apr 2023", "IPC")]
    ranks = snapshot_rankings(clean).where(F.col("measure") == "phase_2").orderBy("rank")
    assert [(r["rank"], r["country"], r["value"]) for r in ranks.collect()] == [
        (1, "Alpha", 3000), (2, "Alpha", 3000), (3, "Côte d'Ivoire", 1000), (4, "Tanzania", 1000)]
    phase3 = snapshot_rankings(clean).where(F.col("measure") == "phase_3")
    assert sorted(r["value"] for r in phase3.collect()) == [0, 1, 2000]
    totals = {r["phase"]: (r["people"], r["countries"]) for r in snapshot_totals(clean).collect()}
    assert totals == {"phase_2": (8000, 4), "phase_3": (2001, 2), "phase_4": (41, 3),
                      "phase_5": (6, 2), "phase_3plus": (5048, 4)}


def test_payload_parsing_and_quarantine(spark):
    # Made-up API payloads, some deliberately truncated or not JSON at all.
    payloads = spark.createDataFrame([
        (1, "AA", 2022, 200, '[{"country":"AA","population":"12","phase1_population_projected":3,'
                             '"extra":1,"projected_period_dates":"Jun 2022 - Aug 2022"},5,'
                             '{"country":"AB","population":"x"}]'),
        (1, "AA", 2022, 200, '[{"country":"AA","population":"12","phase1_population_projected":3,'
                             '"extra":1,"projected_period_dates":"Jun 2022 - Aug 2022"},5,'
                             '{"country":"AB","population":"x"}]'),
        (2, None, 2022, 200, "[]"),
        (3, "CC", 2022, 200, '[{"country": "CC", "population": 7'),
        (4, "DD", 2022, 404, None),
        (5, "EE", 2023, 500, "<html>error</html>"),
        (6, "FF", 2021, 200, '[{"country": "FF", "population": null}]'),
    ], "payload_id long, request_country string, request_year int, http_status int, body string")
    payloads = payloads.withColumn("fetched_at", F.lit("2023-01-01 00:00:00").cast("timestamp"))
    distinct = payloads.dropDuplicates(["payload_id"])
    parsed = sorted((r["payload_id"], r["record_pos"], r["country"], r["population"], r["phase1"],
                     r["projected_period_dates"]) for r in parse_records(distinct).collect())
    assert parsed == [(1, 0, "AA", 12, 3, "Jun 2022 - Aug 2022"), (1, 2, "AB", None, None, None),
                      (6, 0, "FF", None, None, None)]
    quarantined = sorted(tuple(r) for r in unparsable_payloads(distinct).collect())
    assert quarantined == [(3, 200), (4, 404), (5, 500)]
    rows = population_rows(payloads, 2022, 2022)
    assert rows.count() == 14
    values = {(r["record_pos"], r["indicator"]): r["value"] for r in rows.collect()}
    assert values[(0, "population")] == "12"
    assert values[(0, "phase1_population_projected")] == "3"
    assert values[(2, "phase2_population_projected")] is None
    assert population_rows(payloads, 2022, 2022, countries=["ZZ"]).count() == 0


def test_download_link_finds_first_exact_label(spark):
    # Made-up pages covering zero, one and two labelled links.
    pages = spark.createDataFrame([
        (1, '<html><body><a href="a.csv">CSV</a><a href="b.csv">CSV</a></body></html>'),
        (2, '<p>CSV files</p><a href="x">csv</a>'),
        (3, '<div><a href="/dl/f.csv"><b>CSV</b></a></div>'),
        (4, '<script>var s="<p>";</script><ul><li><a href="/data/x.csv">CSV</a></li></ul>'),
        (5, None),
    ], "page_id long, html string")
    got = dict(pages.select("page_id", download_link(F.col("html"), "CSV", "https://e.org/")
                            .alias("link")).collect())
    assert got == {1: "https://e.org/a.csv", 2: None, 3: None,
                   4: "https://e.org//data/x.csv", 5: None}


def test_sheet_columns_by_header_text(spark):
    rows = [("2018", 1, ["Food spending"]), ("2018", 3, [None, "Expenditure on food2"]), ("2018", 4, ["Angola", "12.5", None]),
            ("2018", 5, [None]), ("Other", 4, ["2", "3"])]
    grid = spark.createDataFrame([("book.xlsx", *r) for r in rows], "path string, sheet string, row_no int, cells array<string>")
    table = sheet_table(grid, "book.xlsx", ["2018"], header_row=3)
    picked = sorted((r["row_no"], r["food"]) for r in
                    table.select("row_no", header_field("Expenditure on food2").alias("food"))
                    .collect())
    assert picked == [(4, "12.5"), (5, None)]


def test_chart_csv_format_and_replacement(spark, out_dir):
    df = spark.createDataFrame([
        ("B", 2, "plain", None), ("A", 1, "has, comma", 1.5), (None, 3, ' "quoted" ', 0.0)],
        "code string, n long, text string, x double")
    target = os.path.join(out_dir, "charts", "t.csv")
    write_chart_csv(df, target, [F.col("code").asc_nulls_first()])
    write_chart_csv(df, target, [F.col("code").asc_nulls_first()])
    assert open(target).read().splitlines() == [
        "code,n,text,x", ',3," ""quoted"" ",0.0', 'A,1,"has, comma",1.5', "B,2,plain,"]
    lines = read_file_lines(spark, target).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[1]["line"] == ',3," ""quoted"" ",0.0'
    assert [p for p in os.listdir(os.path.dirname(target)) if "staging" in p] == []


def test_numbers_in_payloads(spark):
    """The payload is made up for the test."""
    body = ('[{"country": "KE", "population": 1e7, "phase1_population_projected": "5.0", "phase2_population_projected": 5.0,'
            ' "phase3_population_projected": "12", "phase4_population_projected": 1.5, "phase5_population_projected": true}]')
    payloads = spark.createDataFrame([(1, 2022, "KE", None, body)], "payload_id long, request_year int, request_country string, fetched_at timestamp, body string")
    row = parse_records(payloads).first()
    assert tuple(row)[-6:] == (10_000_000, None, 5, 12, None, None)
    texts = {r.indicator: r.value for r in population_rows(payloads).collect()}
    assert texts["population"] == "10000000" and texts["phase1_population_projected"] == "5.0"
    assert texts["phase4_population_projected"] == "1.5" and texts["projected_period_dates"] is None
