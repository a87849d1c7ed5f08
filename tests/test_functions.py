"""Column expressions on small rows, including malformed ones."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from foodlens.functions import (
    censored_number, classify_source, grouped_number, lenient_number, month_start,
    month_text, parse_period, phase_3plus, whole_number)


def values(spark, data, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_grouped_number(spark):
    assert values(spark, ["14,625,723", "", None, "0", " 1,043"], grouped_number) == [
        14625723, None, None, 0, 1043]


def test_censored_number_keeps_text_meaning(spark):
    got = values(spark, ["<2.5", "13", "13.0", "", "n.r.", "<0.1", None], censored_number)
    assert got == [2.5, 13.0, 13.0, None, None, 0.1, None]


def test_lenient_number_strips_hyphens_by_default(spark):
    data = ["1,234.567", "--", "n/a", "", "-3.2", "nan", "1d", "12", None]
    assert values(spark, data, lenient_number) == [
        1234.567, None, None, None, 3.2, None, None, 12.0, None]
    keep_sign = values(spark, data, lambda c: lenient_number(c, strip_sign=False))
    assert keep_sign[4] == -3.2 and keep_sign[1] is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=0, max_value=1e9, allow_nan=False).map(lambda v: f"{v:,.3f}"),
    st.text(alphabet="0123456789,.-n/a ", max_size=8)), min_size=1, max_size=12))
def test_lenient_number_matches_python(spark, texts):
    import re

    def expected(text):
        cleaned = text.replace(",", "").replace("-", "")
        if re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", cleaned):
            return float(cleaned)
        return None
    assert values(spark, texts, lenient_number) == [expected(t) for t in texts]


def test_whole_number(spark):
    assert values(spark, ["558178", "-5", "1.5", "abc", None, "12a"], whole_number) == [
        558178, -5, None, None, None, None]


def test_month_parsing_and_display(spark):
    got = values(spark, ["Mar 2022", "2021", None, "Dec 2023", "MAR 2022", "mar 2022"], month_start)
    assert got == [dt.date(2022, 3, 1), None, None, dt.date(2023, 12, 1), None, None]
    shown = values(spark, [dt.date(2023, 3, 1), None], month_text, "x date")
    assert shown == ["Mar 2023", None]


def test_parse_period_formats(spark):
    got = values(spark, ["2010M01", "2024-08-01", "2024-07", "Mar 2022", "Note: x", None],
                 parse_period)
    assert got == [dt.date(2010, 1, 1), dt.date(2024, 8, 1), dt.date(2024, 7, 1),
                   dt.date(2022, 3, 1), None, None]


def test_source_and_phase_3plus(spark):
    df = spark.createDataFrame(
        [("Acute Food Insecurity", 1, 2, 3), ("acute food", 1, None, 3), (None, 0, 0, 0),
         ("Cadre Harmonisé ", 5, 5, 5)], "t string, a long, b long, c long")
    rows = df.select(classify_source(F.col("t")), phase_3plus(F.col("a"), F.col("b"),
                                                              F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [("IPC", 6), ("CH", None), ("CH", 0), ("CH", 15)]
