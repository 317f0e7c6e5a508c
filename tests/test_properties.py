"""Properties that must hold on any input, checked on the sample and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import facts as facts_ops, kpi as kpi_ops, lifecycle
from taskpulse.operators.replay import with_closed
from taskpulse.sources import load_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, sf_small, odd_dir):
    return load_tables(spark, sf_small if request.param == "sample" else odd_dir)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_applying_in_two_pieces_equals_applying_whole(tables):
    export = dt.datetime(2025, 7, 1)
    split = dt.datetime(2025, 9, 15)
    log = with_closed(lifecycle.changes_after(tables.task_changes, export), tables.stages)
    whole = lifecycle.apply_changes(tables.tasks, log)
    first = lifecycle.apply_changes(tables.tasks, log.where(F.col("changed_at") <= F.lit(split)))
    both = lifecycle.apply_changes(first, log.where(F.col("changed_at") > F.lit(split)))
    assert _rows(both) == _rows(whole)


def test_regrouping_equals_aggregating_facts(tables):
    facts = facts_ops.task_facts(tables.tasks, tables.stages, tables.task_assignees)
    by_project = kpi_ops.regroup(kpi_ops.task_kpi(facts), ["project_id"])
    direct = (facts.groupBy("project_id").agg(F.count(F.lit(1)).alias("total"),
                                              F.count_if(F.col("status") == "done").alias("done")))
    got = {(r.project_id, r.total_count, r.done_count) for r in by_project.collect()}
    assert got == {(r.project_id, r.total, r.done) for r in direct.collect()}


def test_grand_total_counts_each_task_once_per_assignee(tables):
    facts = facts_ops.task_facts(tables.tasks, tables.stages, tables.task_assignees)
    total = kpi_ops.task_kpi(facts).agg(F.sum("total_count")).first()[0]
    per_task = (tables.task_assignees.dropDuplicates(["task_id", "user_id"]).groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("n")))
    expected = (tables.tasks.join(per_task, "task_id", "left")
                .agg(F.sum(F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1)))).first()[0])
    assert total == expected


def test_status_counts_sum_to_total(tables):
    kpi = kpi_ops.task_kpi(facts_ops.task_facts(tables.tasks, tables.stages, tables.task_assignees))
    bad = kpi.where(F.col("backlog_count") + F.col("todo_count") + F.col("inprogress_count")
                    + F.col("done_count") != F.col("total_count"))
    assert bad.count() == 0
