"""Jobs whose result no single SQL statement states, checked against brute
force over the same files: quantile ranks, the chart CSV format, the full
refresh against the jobs it publishes, and the ingest's split of records into
kept and rejected."""

import csv
import io
import math
import os
import tempfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from foodlens import jobs

FOLDERS = ["sf0.01", "odd"]


def _tables(data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is missing")
    return tables


def _csv_line(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        ["" if v is None else v for v in row])
    return buffer.getvalue()


def _cell(text: str):
    """A CSV field as a comparable value (numbers compared as numbers)."""
    if text == "":
        return None
    try:
        return round(float(text), 6)
    except ValueError:
        return text


def _value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, (int, float)):
        return round(float(v), 6)
    return _cell(str(v))


def test_refresh_files_equal_their_jobs_and_log_once(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_time = datetime(2024, 5, 1, 6, 30, 0)
    first = {r.published: r.rows for r in
             jobs.refresh_charts(spark, tables, run_time=run_time, out_dir=out_dir).collect()}
    # A rerun with the same run time rewrites every file and logs once.
    second = {r.published: r.rows for r in
              jobs.refresh_charts(spark, tables, run_time=run_time, out_dir=out_dir).collect()}
    assert first == second
    assert sorted(first) == sorted(jobs.REFRESH_CHARTS)
    log = [r.run_time for r in jobs.update_log(spark, out_dir).collect()]
    assert log == [run_time]

    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rankings = jobs.live_phase_rankings(spark, tables, out_dir=other)
    sources = {
        "ipc_data": jobs.live_phase_table(spark, tables, out_dir=other),
        "stunting_top_countries_bar": jobs.stunting_top_countries(spark, tables),
        "food_share_chart": jobs.food_share_chart(spark, tables),
        "food_commodity_chart": jobs.commodity_price_chart(spark, tables, out_dir=other),
        "ifpri_restriction": jobs.export_restriction_chart(spark, tables, out_dir=other),
        "potash_map": jobs.potash_dependence_map(spark, tables),
    }
    for measure in ["phase_2", "phase_3", "phase_4", "phase_5", "phase_3plus"]:
        sources[f"ipc_{measure}"] = rankings.where(rankings.measure == measure).select(
            "country", rankings.value.alias(measure), "period_start", "period_end", "source")
    for name, job in sources.items():
        with open(os.path.join(out_dir, "charts", f"{name}.csv"), newline="") as handle:
            header, *body = list(csv.reader(handle))
        assert header == job.columns, name
        assert len(body) == first[name], name
        from_file = Counter(tuple(_cell(c) for c in row) for row in body)
        from_job = Counter(tuple(_value(v) for v in row) for row in job.collect())
        assert from_file == from_job, name


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_and_rejects_split_every_distinct_record_once(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    landed = {(r["fetch_id"], r["pos"]) for r in pq.read_table(
        os.path.join(tables, "analysis_records.parquet"),
        columns=["fetch_id", "pos"]).to_pylist()}
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kept = [(r.fetch_id, r.pos) for r in jobs.analysis_records_ingest(
        spark, tables, out_dir=out_dir).select("fetch_id", "pos").collect()]
    rejected = jobs.analysis_records_rejected(spark, tables).collect()
    dropped = [(r.fetch_id, r.pos) for r in rejected]
    assert len(kept) == len(set(kept)) and len(dropped) == len(set(dropped))
    assert set(kept) | set(dropped) == landed
    assert not set(kept) & set(dropped)
    assert all(r.reason for r in rejected)
    saved = {(r.fetch_id, r.pos, r.reason) for r in
             jobs.analysis_records_quarantine(spark, out_dir=out_dir).collect()}
    assert saved == {(r.fetch_id, r.pos, r.reason) for r in rejected}
