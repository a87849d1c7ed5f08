"""Alerts follow from all readings, so late ones withdraw them."""

from datetime import datetime, timedelta

from foodlens.streaming.crisis_alerts import READING_SCHEMA, Readings, alerts

START = datetime(2023, 1, 1)


def _readings(spark, rows):
    full = [(fetch, code, START + timedelta(days=day), people, 2023, None, 0) for fetch, code, day, people in rows]
    return spark.createDataFrame(full, READING_SCHEMA)


def _found(df):
    return sorted((r.iso_code, r.alert, r.fetch_id, r.previous_3plus) for r in alerts(df).collect())


def test_jumps_and_silences(spark):
    rows = [(1, "AAA", 0, 100), (2, "AAA", 60, 150), (3, "AAA", 121, 226), (4, None, 181, 5), (5, "BBB", 121, None)]
    assert _found(_readings(spark, rows)) == [("AAA", "jump", 3, 150), ("AAA", "silence", 2, 100)]
    assert _found(_readings(spark, rows + [(6, None, 182, 1)])) == [
        ("AAA", "jump", 3, 150), ("AAA", "silence", 2, 100), ("AAA", "silence", 3, 150)]
    assert _found(_readings(spark, [])) == []


def test_a_late_reading_withdraws_an_alert(spark, out_dir):
    table = Readings(spark, f"{out_dir}/readings")
    table.merge_candidates(_readings(spark, [(1, "AAA", 0, 100), (3, "AAA", 90, 200)]))
    assert _found(table.stored()) == [("AAA", "jump", 3, 100), ("AAA", "silence", 1, None)]
    late = _readings(spark, [(2, "AAA", 45, 140)])
    for _ in range(2):  # a replayed batch changes nothing
        table.merge_candidates(late)
        assert _found(table.stored()) == []
