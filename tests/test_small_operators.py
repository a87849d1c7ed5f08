"""Row filters, token clean-up, multi-year means and GDP units on small
tables built here, including nulls and repeated keys."""

from datetime import date

from pyspark.sql import functions as F

from foodlens.operators.clean import drop_missing, filter_slice, series_since
from foodlens.operators.metrics import gdp_in_units
from foodlens.operators.ranking import latest_per_group


def test_drop_missing_checks_every_listed_column(spark):
    df = spark.createDataFrame([(1, "a", None), (None, "b", 1), (2, None, 2), (3, "c", 3)],
                               "x int, `Raw Mat.` string, z int")
    assert sorted(r.x for r in drop_missing(df, ["x", "Raw Mat."]).collect()) == [1, 3]


def test_filter_slice_combines_predicates(spark):
    df = spark.createDataFrame(
        [("World", "pct", 2001, 5.0), ("World", "pct", 2005, 0.0), ("World", "mil", 2003, 3.0),
         ("Chad", "pct", 2002, 7.0), ("World", "pct", 2003, None), ("World", "pct", 2002, 1.5)],
        "area string, item string, year int, value double")
    out = filter_slice(df, equals={"area": "World"}, isin={"item": ["pct"]},
                       between={"year": (2001, 2003)}, positive=["value"])
    assert sorted((r.year, r.value) for r in out.collect()) == [(2001, 5.0), (2002, 1.5)]


def test_series_since_is_inclusive_and_copies_the_date(spark):
    df = spark.createDataFrame([(date(2009, 12, 1),), (date(2010, 1, 1),), (None,)], "d date")
    out = series_since(df, "d", "2010-01-01").collect()
    assert [(r.d, r.date_popup) for r in out] == [(date(2010, 1, 1), date(2010, 1, 1))]
    assert series_since(df, "d", "2010-01-01", popup=False).columns == ["d"]


def test_gdp_units(spark):
    df = spark.createDataFrame([("NGDPD", 1.5), ("NGDPDPC", 800.0), ("NGDPD", None)],
                               "indicator string, value double")
    got = [r.v for r in df.select(gdp_in_units(F.col("indicator"), F.col("value"))
                                  .alias("v")).collect()]
    assert got == [1.5e9, 800.0, None]


def test_latest_per_group_is_unchanged_by_repartitioning(spark):
    # A hot key holding most rows, spread over many partitions.
    rows = [("HOT", y % 7, float(y)) for y in range(300)] + [("COLD", 1, 1.0), ("COLD", 1, 2.0)]
    df = spark.createDataFrame(rows, "k string, year int, v double")
    want = sorted(tuple(r) for r in latest_per_group(df.coalesce(1), ["k"], "year").collect())
    got = sorted(tuple(r) for r in latest_per_group(df.repartition(13), ["k"], "year").collect())
    assert got == want
    assert {r[0] for r in got} == {"HOT", "COLD"}
    assert len([r for r in got if r[0] == "HOT"]) == len([y for y in range(300) if y % 7 == 6])
