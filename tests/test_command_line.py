"""The command line runs a job over a table folder and writes its result."""

import os
import tempfile

import pytest

from foodlens import jobs
from foodlens.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "refresh_charts" in names and "phase_analyses_latest" in names
    assert "update_log" not in names


def test_writes_the_job_result(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is missing")
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "totals")
    assert main(["live_phase_totals", tables, "--write", target]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert written == sorted(tuple(r) for r in jobs.live_phase_totals(spark, tables).collect())
