"""Operators on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from foodlens.operators.clean import (
    bucket_income_levels, conform_columns, drop_unnamed_columns, filter_valid_analyses,
    recode_values)
from foodlens.operators.enrich import (
    add_income_levels, attach_geometries, convert_country_codes, filter_countries,
    keep_countries, resolve_country_names)
from foodlens.operators.metrics import import_dependence, phase_totals, pooled_share
from foodlens.operators.ranking import (
    keep_first_per_key, latest_per_group, nulls_high, pick_greatest, top_k_per_measure)
from foodlens.operators.reshape import unpivot_years

COUNTRIES = [
    ("NE", "NER", "Niger", "Africa", "Western Africa", r"^niger$", 1),
    ("NG", "NGA", "Nigeria", "Africa", "Western Africa", r"nigeria", 1),
    ("CD", "COD", "DR Congo", "Africa", "Middle Africa", r"congo.*(dem|kinshasa)|drc", 2),
    ("CG", "COG", "Congo Republic", "Africa", "Middle Africa", r"congo", 1),
    ("NA", "NAM", "Namibia", "Africa", "Southern Africa", r"namibia", 1),
    ("FR", "FRA", "France", "Europe", "Western Europe", r"france", 1),
]
COUNTRY_SCHEMA = ("iso2 string, iso3 string, name_short string, continent string, "
                  "un_region string, pattern string, priority int")


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_pick_greatest_ranks_nulls_above_values(spark):
    df = spark.createDataFrame(
        [("A", 2022, 1, "old"), ("A", None, 2, "null year"), ("B", 2021, 1, "x"),
         ("B", 2021, 2, "later pos"), (None, 2020, 1, "n1"), (None, 2019, 2, "n2"),
         ("A", 2023, 3, "new year")],
        "k string, year int, pos int, label string")
    got = pick_greatest(df, ["k"], [*nulls_high(F.col("year")), F.col("pos")], ["label"])
    assert rows(got, "k", "label") == [("A", "null year"), ("B", "later pos"), (None, "n1")]


def test_pick_greatest_unchanged_by_copies_and_partitioning(spark):
    base = [("A", i % 3, i, f"r{i}") for i in range(50)] + [("B", 1, 1, "b")]
    df = spark.createDataFrame(base + base, "k string, year int, pos int, label string")
    expected = rows(pick_greatest(df, ["k"], [F.col("year"), F.col("pos")], ["label"]), "*")
    shuffled = df.repartition(7, "pos")
    assert rows(pick_greatest(shuffled, ["k"], [F.col("year"), F.col("pos")], ["label"]),
                "*") == expected == [("A", "r47"), ("B", "b")]


def test_latest_per_group_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("A", 2020, 1.0), ("A", 2021, 2.0), ("A", 2021, 3.0), ("B", None, 1.0),
         ("B", 2019, None), ("B", 2018, 4.0), (None, 2022, 5.0)],
        "g string, year int, value double")
    got = latest_per_group(df, ["g"], "year", value_col="value")
    assert rows(got, "*") == [("A", 2021, 2.0), ("A", 2021, 3.0), ("B", 2018, 4.0)]
    again = latest_per_group(got, ["g"], "year", value_col="value")
    assert rows(again, "*") == rows(got, "*")


def test_keep_first_per_key_with_null_key(spark):
    df = spark.createDataFrame([(2, "s2", "AAA"), (1, "s1", "AAA"), (3, "s3", None),
                                (4, "s4", None), (5, "s5", "BBB")],
                               "row_no int, shape string, code string")
    got = keep_first_per_key(df, "code", "row_no", ["shape"])
    assert rows(got, "code", "shape") == [("AAA", "s1"), ("BBB", "s5"), (None, "s3")]


def test_top_k_per_measure_positive_only_and_ties(spark):
    df = spark.createDataFrame(
        [("X", 5, 0), ("Y", 5, None), ("Z", 7, 2), (None, 9, 1), ("W", None, 3)],
        "iso_code string, p2 long, p5 long")
    got = top_k_per_measure(df, ["iso_code"], ["p2", "p5"], 3,
                            [F.col("iso_code").asc_nulls_last()], positive_only=True)
    assert rows(got, "measure", "rank", "iso_code", "value") == [
        ("p2", 1, None, 9), ("p2", 2, "Z", 7), ("p2", 3, "X", 5),
        ("p5", 1, "W", 3), ("p5", 2, "Z", 2), ("p5", 3, None, 1)]


def test_import_dependence_worked_cases(spark):
    # (imports, exports, use) -> (net, adj, dependence), worked out by hand.
    cases = [((60.0, 10.0, 200.0), (50.0, 50.0, 25.0)),
             ((10.0, 60.0, 200.0), (-50.0, 0.0, 0.0)),
             ((500.0, 0.0, 200.0), (500.0, 500.0, 100.0)),
             ((60.0, 10.0, 0.0), (50.0, 50.0, 0.0)),
             ((60.0, None, 200.0), (0.0, 0.0, 0.0)),
             ((60.0, 10.0, None), (50.0, 50.0, 0.0))]
    df = spark.createDataFrame(
        [(i, *inputs, None, None, None) for i, (inputs, _) in enumerate(cases)],
        "id int, import_quantity double, export_quantity double, ag_use double, "
        "export_value double, import_value double, production double")
    got = import_dependence(df).orderBy("id").select(
        "net_import_quantity", "net_import_quantity_adj", "dependence").collect()
    assert [tuple(r) for r in got] == [expected for _, expected in cases]


def test_pooled_share_is_ratio_of_sums(spark):
    df = spark.createDataFrame([("a", 10.0, 100.0), ("a", 30.0, 100.0), ("b", 1.0, 0.0),
                                (None, 5.0, 5.0)], "country string, food_exp double, "
                               "total_cons_exp double")
    got = rows(pooled_share(df, ["country"]), "country", "avg_share")
    assert got == [("a", 20.0), ("b", None)]


def test_phase_totals(spark):
    df = spark.createDataFrame([(1, 0, None), (2, None, None), (None, None, None)],
                               "a long, b long, c long")
    assert rows(phase_totals(df, ["a", "b", "c"]), "phase", "people", "countries") == [
        ("a", 3, 2), ("b", 0, 0), ("c", None, 0)]


def test_unpivot_years_keeps_nulls(spark):
    df = spark.createDataFrame([("S", "E", None, 2.0)], "s string, e string, y2000 double, "
                               "y2001 double")
    got = unpivot_years(df, ["s", "e"], {"y2000": 2000, "y2001": 2001})
    assert rows(got, "*") == [("S", "E", 2000, None), ("S", "E", 2001, 2.0)]


def test_recode_and_columns(spark):
    df = spark.createDataFrame([("China, mainland", "x"), ("China, mainland ", "China, mainland"),
                                ("france", None)], "area string, other string")
    got = recode_values(df, {"China, mainland": "China"}, ["area"])
    assert rows(got, "*") == [("China", "x"), ("China, mainland ", "China, mainland"),
                              ("france", None)]
    wide = spark.createDataFrame([(1, 2, 3)], "`Unnamed: 1` int, `_c2` int, `Raw Mat.` int")
    assert drop_unnamed_columns(wide).columns == ["Raw Mat."]
    assert conform_columns(wide, keep=["Raw Mat.", "nope"], strict=False).columns == ["Raw Mat."]
    with pytest.raises(KeyError):
        conform_columns(wide, keep=["nope"])


def test_validity_window(spark):
    df = spark.createDataFrame(
        [("CH", dt.date(2024, 8, 1)), ("CH", dt.date(2024, 7, 1)), ("IPC", dt.date(2024, 10, 1)),
         ("IPC", dt.date(2024, 9, 1)), ("IPC", None)], "source string, to_date date")
    got = filter_valid_analyses(df, dt.date(2025, 1, 8))
    assert rows(got, "*") == [("CH", dt.date(2024, 8, 1)), ("IPC", dt.date(2024, 10, 1))]


def test_income_lookup_takes_greatest_row(spark):
    income = spark.createDataFrame(
        [(1, "AAA", "Low income"), (5, "AAA", "Lower middle income"), (3, "BBB", "High income"),
         (4, "CCC", None)], "row_no int, code string, income_group string")
    data = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",), (None,)],
                                 "iso_code string")
    levels = income.where(F.col("income_group").isNotNull())
    got = bucket_income_levels(add_income_levels(data, levels))
    assert rows(got, "iso_code", "income_level", "income_level_agg") == [
        ("AAA", "Lower middle income", "Low/lower middle income"),
        ("BBB", "High income", "High/higher middle income"),
        ("CCC", None, None), ("DDD", None, None), (None, None, None)]


def test_country_codes_pass_through(spark, countries):
    codes = spark.createDataFrame([("NA",), (" ng",), ("LAC",), (None,), ("cd ",)], "c string")
    got = convert_country_codes(codes, countries, "c")
    assert rows(got, "c", "iso3", "name_short", "continent", "matched") == [
        (" ng", "NGA", "Nigeria", "Africa", True), ("LAC", "LAC", "LAC", None, False),
        ("NA", "NAM", "Namibia", "Africa", True), ("cd ", "COD", "DR Congo", "Africa", True),
        (None, None, None, None, False)]


def test_name_resolution_priorities(spark, countries):
    names = spark.createDataFrame(
        [("Niger",), ("Nigeria",), ("Congo, Dem. Rep.",), ("Congo",), ("  NAMIBIA ",),
         ("World",), ("Niger",)], "name string")
    got = resolve_country_names(names, countries)
    assert rows(got, "name", "iso3", "matched") == [
        ("  NAMIBIA ", "NAM", True), ("Congo", "COG", True), ("Congo, Dem. Rep.", "COD", True),
        ("Niger", "NER", True), ("Nigeria", "NGA", True), ("World", None, False)]


def test_country_filters(spark, countries):
    data = spark.createDataFrame([("NER", 1), ("FRA", 2), ("SSF", 3)], "iso_code string, v int")
    assert rows(keep_countries(data, countries), "iso_code") == [("FRA",), ("NER",)]
    assert rows(filter_countries(data, countries, "continent", ["Africa"]), "*") == [("NER", 1)]
    assert rows(filter_countries(data, countries, "un_region", ["Western Europe"]),
                "iso_code") == [("FRA",)]
    with pytest.raises(ValueError):
        filter_countries(data, countries, "iso2", ["x"])


def test_geometries_are_the_preserved_side(spark):
    shapes = spark.createDataFrame([("g1", "AAA"), ("g2", "BBB"), ("g3", None)],
                                   "flourish_geom string, iso_code string")
    data = spark.createDataFrame([("AAA", 1.0), ("AAA", 2.0), ("CCC", 3.0), (None, 4.0)],
                                 "iso_code string, value double")
    got = attach_geometries(shapes, data)
    assert rows(got, "flourish_geom", "iso_code", "value") == [
        ("g1", "AAA", 1.0), ("g1", "AAA", 2.0), ("g2", "BBB", None), ("g3", None, None)]
