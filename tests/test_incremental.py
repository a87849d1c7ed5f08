"""The stored latest table, its merge and the two streams, on rows built
here (made up for the tests, including repeats, late and malformed records)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from foodlens.plans.phases import phase_analyses_latest
from foodlens.plans.projections import parse_records
from foodlens.schemas import ANALYSIS_RECORDS, PROJECTION_PAYLOADS
from foodlens.streaming.analysis_latest import run_latest_stream
from foodlens.streaming.latest_table import LatestAnalysisTable
from foodlens.streaming.projections import read_parsed, read_quarantine, run_projection_stream
from tests.test_operators import COUNTRIES, COUNTRY_SCHEMA


def phase(*pops):
    return [(p, 0.1) for p in pops]


def records(spark):
    t = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [
        # (analysis_id, fetch_id, pos, fetched_at, landed_at, country, from, to, year, title, condition, phases)
        (1, 1, 0, t(1), t(1, 1), "NE", "Jan 2023", "Mar 2023", 2023, "Acute Food", "A", phase(1, 2, 3, 4, 5)),
        (2, 1, 1, t(1), t(1, 1), "ne ", "Feb 2023", "Apr 2023", 2023, "CH", "A", phase(1, 2, 3, 4, 5)),
        (3, 1, 2, t(1), t(1, 2), "LAC", "Jan 2023", None, 2022, "x", "C", phase(1, 2, 3)),
        (4, 2, 0, t(5), t(5, 1), "NE", "Jan 2023", "Mar 2023", None, "Acute", "A", phase(9, 9, 9, 9, 9)),
        (5, 2, 1, t(5), t(20, 1), "NA", "Jan 2024", "2021", 2024, None, "P", None),
        (5, 2, 1, t(5), t(20, 1), "NA", "Jan 2024", "2021", 2024, None, "P", None),
        (6, 3, 0, t(9), t(9, 1), None, "Jan 2024", "Feb 2024", 2024, "Acute", "A", []),
        (7, 3, 1, t(9), t(9, 1), "FR", "Mar 2024", "Jun 2024", 2024, "Acute", "A", phase(5, 4, 3, 2, 1)),
        (8, 1, 3, t(1), t(25, 1), "FR", "Mar 2024", "Jul 2024", 2024, "Acute", "A", phase(1, 1, 1, 1, 1)),
    ]
    return spark.createDataFrame(rows, ANALYSIS_RECORDS)


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: str(t))


def test_merge_equals_full_recompute_and_is_idempotent(spark, out_dir):
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    recs = records(spark)
    expected = table_rows(phase_analyses_latest(recs, countries))
    table = LatestAnalysisTable(spark, os.path.join(out_dir, "latest"))
    cutoff = F.lit(dt.datetime(2024, 1, 6))
    table.rebuild(recs.where(F.col("landed_at") < cutoff), countries)
    later = recs.where(F.col("landed_at") >= cutoff)
    table.merge(later, countries)
    assert table_rows(table.read()) == expected
    table.merge(later, countries)
    assert table_rows(table.read()) == expected
    by_code = {r["iso_code"]: r for r in table.read().collect()}
    assert by_code["NER"]["phase_1"] == 9          # null year ranks above 2023
    assert by_code["FRA"]["to_date"] == dt.date(2024, 7, 1)  # landed late, still counts
    assert by_code["NAM"]["phase_1"] is None and by_code["LAC"]["phase_3plus"] is None


def land(spark, df, folder, time_col):
    """Write ``df`` as one file per distinct day of ``time_col``, in order."""
    days = sorted(r[0] for r in df.select(F.to_date(time_col)).distinct().collect())
    for i, day in enumerate(days):
        df.where(F.to_date(time_col) == F.lit(day)).coalesce(1).write.parquet(
            os.path.join(folder, f"piece-{i:03d}"))
    return len(days)


def test_latest_stream_restarts_without_loss(spark, out_dir):
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    recs = records(spark)
    landing = os.path.join(out_dir, "landing")
    days = sorted(r[0] for r in recs.select(F.to_date("landed_at")).distinct().collect())
    early = F.to_date("landed_at") <= F.lit(days[len(days) // 2 - 1])
    table_root, checkpoint = os.path.join(out_dir, "t"), os.path.join(out_dir, "c")
    source = os.path.join(landing, "*", "*")
    # The first run sees only what has landed; the restart picks up the rest.
    land(spark, recs.where(early), os.path.join(landing, "early"), "landed_at")
    got = run_latest_stream(spark, source, countries, table_root, checkpoint, max_files_per_trigger=1)
    assert table_rows(got) == table_rows(phase_analyses_latest(recs.where(early), countries))
    land(spark, recs.where(~early), os.path.join(landing, "late"), "landed_at")
    got = run_latest_stream(spark, source, countries, table_root, checkpoint, max_files_per_trigger=1)
    assert table_rows(got) == table_rows(phase_analyses_latest(recs, countries))
    # A new checkpoint over the old table replays everything and changes nothing.
    again = run_latest_stream(spark, source, countries, table_root, checkpoint + "-new", max_files_per_trigger=1)
    assert table_rows(again) == table_rows(phase_analyses_latest(recs, countries))


def test_projection_stream_appends_each_record_once(spark, out_dir):
    t = lambda d: dt.datetime(2023, 5, d)
    payloads = spark.createDataFrame([
        (1, "AA", 2022, t(1), 200, '[{"country":"AA","population":5}]'),
        (1, "AA", 2022, t(1), 200, '[{"country":"AA","population":5}]'),
        (2, None, 2022, t(2), 200, '[{"country":"AB"},{"country":"AC","population":"7"}]'),
        (3, "CC", 2022, t(2), 404, None),
        (4, "DD", 2023, t(3), 200, '[{"country":"DD"'),
        (5, "EE", 2023, t(3), 200, "[]"),
    ], PROJECTION_PAYLOADS)
    landing = os.path.join(out_dir, "landing")
    land(spark, payloads, landing, "fetched_at")
    # A copy of payload 1 landing again later must add nothing.
    payloads.where("payload_id = 1").limit(1).coalesce(1).write.parquet(
        os.path.join(landing, "piece-999"))
    root, checkpoint = os.path.join(out_dir, "out"), os.path.join(out_dir, "c")
    got = run_projection_stream(spark, os.path.join(landing, "*"), root, checkpoint, 1)
    expected = parse_records(payloads.dropDuplicates(["payload_id"]))
    assert table_rows(got) == table_rows(expected)
    assert sorted(tuple(r) for r in read_quarantine(spark, root).collect()) == [(3, 404), (4, 200)]
    rerun = run_projection_stream(spark, os.path.join(landing, "*"), root, checkpoint, 1)
    assert table_rows(rerun) == table_rows(expected)


def test_latest_stream_keeps_only_its_newest_versions(spark, out_dir):
    from foodlens.sources import store
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    recs = records(spark)
    landing = os.path.join(out_dir, "landing")
    pieces = land(spark, recs, landing, "landed_at")
    assert pieces > 2
    table_root, checkpoint = os.path.join(out_dir, "t"), os.path.join(out_dir, "c")
    got = run_latest_stream(spark, os.path.join(landing, "*"), countries, table_root,
                            checkpoint, max_files_per_trigger=1)
    assert table_rows(got) == table_rows(phase_analyses_latest(recs, countries))
    assert len(store.versions(spark, table_root)) == 2
