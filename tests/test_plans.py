"""Physical plans keep the properties the jobs rely on at scale: map-side
reduction before every shuffle of the largest table, pushed filters,
bounded top-k and broadcast dimensions."""

import os

import pytest

from foodlens.plans import phases
from foodlens.sources.tables import read_landed


def plan_text(df) -> str:
    """The physical operator tree, one operator per line."""
    return df._jdf.queryExecution().executedPlan().toString()


def pushed_filters(df) -> list[str]:
    """The full ``PushedFilters`` line of every scan."""
    detail = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    return [line for line in detail.splitlines() if line.startswith("PushedFilters")]


@pytest.fixture()
def tables(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


def test_latest_reduces_each_task_before_the_shuffle(spark, tables):
    latest = phases.phase_analyses_latest(read_landed(spark, tables, "analysis_records"),
                                          read_landed(spark, tables, "country_codes"))
    plan = plan_text(latest)
    assert "partial_max" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max")
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_rankings_limit_each_group_before_the_shuffle(spark, tables):
    per_fetch = phases.latest_analysis_per_fetch(
        read_landed(spark, tables, "analysis_records"), read_landed(spark, tables, "country_codes"))
    plan = plan_text(phases.phase_rankings(phases.display_months(per_fetch),
                                           partition_by=("fetch_id",)))
    assert plan.count("WindowGroupLimit") >= 2
