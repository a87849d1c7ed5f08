"""Refreshing only the charts whose inputs changed."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from foodlens import jobs
from foodlens.sources.fingerprint import fingerprint


def _print(df):
    return fingerprint(df).first().fingerprint


def test_fingerprint_sees_rows_not_their_order(spark):
    rows = [(1, None, [1, None], "a"), (2, "x", None, "b"), (2, "x", None, "b")]
    schema = "n int, t string, l array<int>, `a.b` string"
    of = lambda found: _print(spark.createDataFrame(found, schema))
    assert of(rows) == of(rows[::-1]) == _print(spark.createDataFrame(rows, schema).repartition(5))
    others = [rows[:2], rows + rows[1:2], [(1, None, [None, 1], "a"), *rows[1:]], [(None, "1", [1, None], "a"), *rows[1:]], []]
    assert len({of(rows), *map(of, others)}) == 6


def test_a_failed_refresh_is_made_up_for(spark, data_dir, out_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    refresh = lambda day, **more: {r.published: (r.refreshed, r.rows) for r in jobs.refresh_changed_charts(
        spark, tables, run_time=datetime(2025, 1, day), out_dir=out_dir, **more).collect()}
    first = refresh(1, landed_before=datetime(2024, 1, 1))
    assert len(first) == 11 and all(new for new, _ in first.values())
    write = jobs.write_charts

    def broken(charts, targets):
        write({"ipc_data": charts["ipc_data"]}, targets)
        raise OSError("made up: the disk is full")

    monkeypatch.setattr(jobs, "write_charts", broken)
    with pytest.raises(OSError):
        refresh(2)
    monkeypatch.setattr(jobs, "write_charts", write)
    assert {name for name, (new, _) in refresh(3).items() if new} == set(jobs.REFRESH_CHARTS[:6])
    again = refresh(4)
    assert not any(new for new, _ in again.values())
    times = jobs.update_log(spark, out_dir).select(F.dayofmonth("run_time").alias("d")).collect()
    assert sorted(r.d for r in times) == [1, 3, 4]
