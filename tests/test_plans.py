"""Physical plans: no cartesian product, nested-loop join or Python UDF; dimensions
broadcast; filters pushed into the Parquet scans."""

import inspect

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import  lifecycle
from taskpulse.operators.replay import _scan_chunks, transitions
from taskpulse.plans import audit_jobs, drilldowns, kpi_reports, kpi_steps, lifecycle_jobs
from taskpulse.sources import load_tables

# Jobs that write as they run or loop over batches are covered by their own tests.
SKIP = {"task_incremental_merge", "task_apply_in_batches", "task_kpi", "kpi_list", "kpi_pivot",
        "drill_cells", "task_replay", "task_replay_stage_versions", "task_create", "task_copy",
        "task_apply_changes", "kpi_merge_refresh", "stored_periods", "change_log_validate",
        "kpi_view", "apply_after_export", "build_facts", "build_kpi"}


def _jobs():
    for module in (kpi_reports, kpi_steps, drilldowns, lifecycle_jobs, audit_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "location"]
                    and not name.startswith("_") and name not in SKIP):
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_cross_join_or_python_udf(spark, sf_tiny, name, fn):
    plan = _plan(fn(spark, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_stages_are_broadcast(spark, sf_small):
    plan = _plan(kpi_reports.build_kpi(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_user_filter_reaches_the_assignment_scan(spark, sf_small):
    plan = _plan(kpi_reports.kpi_search(spark, sf_small))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "user_id" in line]
    assert any("PushedFilters" in s and "In(user_id" in s for s in scans), scans


def test_change_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(lifecycle_jobs.late_change_report(spark, sf_small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "stage_id" not in scan and "change_id" in scan


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_replay_sorts_each_day_of_a_task_once(spark, sf_tiny):
    changes = load_tables(spark, sf_tiny).task_changes.withColumn("closed", F.col("sets_stage"))
    plan = _scan_chunks(transitions(changes).repartition("task_id", "chunk"))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Sort [") == 1


def test_changes_are_applied_with_one_join_of_the_snapshot(spark, sf_tiny):
    t = load_tables(spark, sf_tiny)
    plan = _optimized(lifecycle.apply_changes(t.tasks, t.task_changes.withColumn("closed", F.col("sets_stage"))))
    assert plan.count("Join ") == 1 and plan.count("task_name#") > 0
