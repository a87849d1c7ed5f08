"""The dashboard export jobs against a plain-Python reading of the same
landed lines: the csv module parses the file, lists and sorts do the rest."""

import csv
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from foodlens import jobs

EXPORT = "landing/ipc/IPC_data.csv"
COLUMNS = {"Country": "country", "Phase 2": "phase_2", "Phase 3": "phase_3",
           "Phase 4": "phase_4", "Phase 5": "phase_5", "Phase 3+": "phase_3plus",
           "Period from": "period_start", "Period to": "period_end", "IPC/CH": "source"}
SHORT_NAMES = {"United Republic of Tanzania": "Tanzania",
               "Tri-national Central America": "Central America",
               "Democratic Republic of the Congo": "DRC",
               "Central African Republic": "CAR"}
MEASURES = ["phase_2", "phase_3", "phase_4", "phase_5", "phase_3plus"]


def _expected_rows(tables):
    lines = sorted((r["line_no"], r["line"]) for r in pq.read_table(
        os.path.join(tables, "landed_lines.parquet")).to_pylist() if r["path"] == EXPORT)
    lines = list(dict(lines).items())
    header = next(csv.reader([lines[1][1]]))
    rows = []
    for line_no, line in lines[2:]:
        fields = next(csv.reader([line]), [])
        record = {name: (fields[i] if i < len(fields) and fields[i] != "" else None)
                  for i, name in enumerate(header)}
        row = {dst: record.get(src) for src, dst in COLUMNS.items()}
        if row["source"] is None:
            continue
        row["country"] = SHORT_NAMES.get(row["country"], row["country"])
        for m in MEASURES:
            row[m] = None if row[m] is None else int(row[m].replace(",", ""))
        row["line_no"] = line_no
        rows.append(row)
    return rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


def test_clean_rows(spark, tables):
    want = sorted(tuple(r[c] for c in ["line_no", *COLUMNS.values()])
                  for r in _expected_rows(tables))
    got = sorted(tuple(r[c] for c in ["line_no", *COLUMNS.values()])
                 for r in jobs.snapshot_phase_clean(spark, tables).collect())
    assert got == want


def test_rankings(spark, tables):
    rows = _expected_rows(tables)
    want = []
    for m in MEASURES:
        ordered = sorted(rows, key=lambda r: (r[m] is None, -(r[m] or 0),
                                              r["country"] is None, r["country"] or "",
                                              r["line_no"]))
        for rank, r in enumerate(ordered[:16], start=1):
            if r[m] is not None:
                want.append((m, rank, r["country"], r[m], r["period_start"],
                             r["period_end"], r["source"]))
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = [tuple(r) for r in jobs.snapshot_phase_rankings(spark, tables, out_dir=out_dir)
           .select("measure", "rank", "country", "value", "period_start", "period_end",
                   "source").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    for m in MEASURES:
        assert os.path.isfile(os.path.join(out_dir, "charts", "snapshot", f"ipc_{m}.csv"))


def test_totals(spark, tables):
    rows = _expected_rows(tables)
    want = set()
    for m in MEASURES:
        values = [r[m] for r in rows if r[m] is not None]
        want.add((m, sum(values) if values else None, sum(1 for v in values if v > 0)))
    got = {tuple(r) for r in jobs.snapshot_phase_totals(spark, tables)
           .select("phase", "people", "countries").collect()}
    assert got == want
