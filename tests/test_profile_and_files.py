"""The country profile, the index history and the fertilizer file against plain versions."""

import datetime as dt
import os

import pytest

from foodlens import jobs
from foodlens.plans.fertilizer import EXTRACT_HEADER, read_extract
from foodlens.plans.price_history import food_price_index_history
from foodlens.sources.csv_lines import csv_table


def test_profile_takes_every_figure_from_its_source(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = lambda job: [r.asDict() for r in job(spark, tables).collect()]
    by_code = lambda found: {r["iso_code"]: r for r in found}
    latest, gdp = by_code(rows(jobs.phase_analyses_latest)), by_code(rows(jobs.gdp_latest))
    stunting = by_code(r for r in rows(jobs.latest_per_series) if r["series"] == "SH.STA.STNT.ME.ZS")
    # Later entries replace earlier ones, so the one that counts comes last.
    share = by_code(sorted(rows(jobs.food_expenditure_pooled), key=lambda r: r["country"], reverse=True))
    potash = by_code(sorted(rows(jobs.fertilizer_balance), key=lambda r: (r["area"], r["dependence"]), reverse=True))
    codes = {r["name"]: r["iso3"] for r in rows(jobs.country_name_resolution)}
    item = "Prevalence of undernourishment (percent) (annual value)"
    hunger = [r for r in rows(jobs.undernourishment_clean) if r["item"] == item and r["value"] is not None]
    hunger.sort(key=lambda r: (r["area"], r["value"]), reverse=True)
    hunger.sort(key=lambda r: r["year"])
    # Two areas are shortened after the names were resolved; both forms mean one country.
    hungry = {codes.get(r["area"]): r for r in hunger}
    income = {}
    for r in sorted(rows(jobs.income_levels_clean), key=lambda r: r["row_no"]):
        income[r["code"]] = r["income_group"]
    get = lambda source, code, name: source.get(code, {}).get(name)
    profile = rows(jobs.country_food_security_profile)
    countries = spark.read.parquet(f"{tables}/country_codes.parquet").collect()
    assert sorted(r["iso2"] for r in profile) == sorted(r.iso2 for r in countries)
    for r in profile:
        code = r["iso_code"]
        assert (r["phase_3plus"], r["to_date"], r["source"]) == tuple(
            get(latest, code, name) for name in ("phase_3plus", "to_date", "source"))
        assert (r["stunting"], r["stunting_year"]) == (get(stunting, code, "value"), get(stunting, code, "year"))
        assert r["food_share"] == pytest.approx(get(share, code, "avg_share"))
        assert r["potash_dependence"] == pytest.approx(get(potash, code, "dependence"))
        assert r["gdp_per_capita"] == get(gdp, code, "gdp_per_capita")
        assert r["income_level"] == income.get(code)
        if code not in ("CHN", "TWN"):
            assert (r["undernourishment"], r["undernourishment_year"]) == (
                get(hungry, code, "value"), get(hungry, code, "year"))


def test_index_history_follows_the_links_in_their_order(spark):
    # Pages and files made up for this test.
    page = lambda href: f'<p>CSV file</p><a href="{href}">CSV</a>'
    day = lambda n: dt.datetime(2023, 1, n)
    pages = spark.createDataFrame(
        [(1, "u", day(3), page("a.csv")), (2, "u", day(1), page("b.csv")), (3, "u", day(4), page("b.csv")),
         (4, "u", day(5), page("gone.csv")), (5, "u", day(6), None), (6, "u", None, "<b>CSV</b>")],
        "page_id long, url string, fetched_at timestamp, html string")
    files = {
        "a.csv": ['"INDEX, all",', "Monthly,", "Date,Oils,Meat,,", '2020-01-01,"2.5",7', "2020-02,,8", ",9,9", "footer"],
        "b.csv": ["INDEX", "Monthly", "﻿Date,Meat,Oils", "2020-01,7,2", "2020-01,5,5"],
        "unlinked.csv": ["", "", "Date,Meat", "2020-01,99"]}
    lines = spark.createDataFrame([(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)],
                                  "path string, line_no int, line string")
    found = {tuple(r) for r in food_price_index_history(pages, lines).collect()}
    assert found == {("Meat", dt.date(2020, 1, 1), 7.0, 7.0, 2, 0), ("Meat", dt.date(2020, 2, 1), 8.0, 8.0, 1, 0),
                     ("Vegetable Oil", dt.date(2020, 1, 1), 2.5, 2.0, 2, 1)}


def test_fertilizer_file_comes_back_as_written(spark, tmp_path):
    # A file made up for this test: other column order, unnamed columns, odd texts.
    names = [*reversed(EXTRACT_HEADER), "", ""]
    text = ' Côte "d\'Ivoire",\r\nnorth\n '
    quoted = '"' + text.replace('"', '""') + '"'
    row = lambda area, flag: f"{flag},1.5e3,t,2019,Potash,7,Use,3,{area},5,x,"
    (tmp_path / "extract.csv").write_text(
        "﻿" + ",".join(names) + "\n" + "\n".join([row(quoted, ""), row(quoted, ""), row('""', '"A"')]) + "\n",
        encoding="utf-8", newline="")
    found = [tuple(r) for r in read_extract(spark, str(tmp_path / "extract.csv")).collect()]
    whole = (5, text, 3, "Use", 7, "Potash", 2019, "t", 1500.0, None)
    assert found == [whole, whole, (5, None, *whole[2:9], "A")]


def test_fertilizer_file_without_a_column_fails_with_its_name(spark, tmp_path):
    header = [name for name in EXTRACT_HEADER if name != "Item Code"]
    (tmp_path / "extract.csv").write_text(",".join(header) + "\n")
    with pytest.raises(KeyError, match="Item Code"):
        read_extract(spark, str(tmp_path / "extract.csv"))


def test_files_of_a_folder_must_share_their_header(spark, tmp_path):
    for name, header in (("a", EXTRACT_HEADER), ("b", EXTRACT_HEADER[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(header) + "\n" + ",".join("1" * len(header)) + "\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, str(tmp_path)).collect()


def test_records_under_a_renamed_header_fail_with_the_missing_name(spark):
    lines = spark.createDataFrame([("f", 1, "Week,Cases"), ("f", 2, "1,2")], "path string, line_no int, line string")
    assert csv_table(lines, "f", {"Week": "week"}).collect()[0].week == "1"
    with pytest.raises(Exception, match="column not found: Deaths"):
        csv_table(lines, "f", {"Deaths": "deaths"}).collect()
