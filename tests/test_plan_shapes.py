"""Physical-plan properties: no Python in plans (one job apart), no pairwise joins, one scan
for the single-table KPI jobs, pushed filters and pruned columns."""

import re

import pytest

from rentscope.jobs.catalog import JOBS, READ_ONLY

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIRWISE_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]
#: Its search compares all pairs of days of one branch; with built-in functions it took several times as long.
GROUPED_PYTHON = {"location_revenue_periods": "FlatMapGroupsInPandas"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in READ_ONLY if n != "location_flow_rank"))
def test_no_python_and_no_pairwise_join(spark, small_dir, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    for node in PYTHON_NODES + PAIRWISE_NODES:
        assert node == GROUPED_PYTHON.get(name) or node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["location_kpis", "daily_kpis", "user_metrics", "user_engagement", "null_profile"])
def test_single_table_kpis_scan_once(spark, small_dir, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert len(re.findall(r"FileScan parquet", plan)) == 1, plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = executed_plan(JOBS["location_day_kpis"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(pickup_location), IsNotNull(rental_start_time)]" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in read_schema.split(",")) == {
        "rental_id",
        "rental_start_time",
        "pickup_location",
        "total_amount",
    }


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = executed_plan(JOBS["user_rank_in_location"](spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_latest_versions_aggregate_partially(spark, small_dir):
    plan = executed_plan(JOBS["current_rentals"](spark, small_dir))
    assert "partial_max" in plan
    assert "Window" not in plan
