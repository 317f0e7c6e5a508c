"""Data-quality audits of the task snapshot and the tables around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taskpulse.functions import hours_between, period_year, stage_year
from taskpulse.operators.stages import closed_stages


def period_override_audit(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Tasks whose reporting year comes from a year in the stage name, not their own dates."""
    st = stages.select("stage_id", "stage_name", stage_year("stage_name").alias("report_year"))
    stored = F.coalesce(F.col("x_year"), period_year(F.coalesce(F.col("done_date"), F.col("create_date"))))
    j = tasks.join(st, "stage_id").withColumn("stored_year", stored)
    cond = F.col("report_year").isNotNull() & ~F.col("report_year").eqNullSafe(F.col("stored_year"))
    return j.where(cond).select("task_id", "stage_id", "stage_name", "stored_year", "report_year")


def missing_done_date_audit(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Closed tasks without a completion date, and open tasks with one."""
    closed_ids = closed_stages(stages).withColumn("_closed", F.lit(True))
    j = tasks.join(closed_ids, "stage_id", "left")
    closed = F.coalesce(F.col("_closed"), F.lit(False))
    issue = (F.when(closed & F.col("done_date").isNull(), F.lit("closed_without_date"))
             .when(~closed & F.col("done_date").isNotNull(), F.lit("open_with_date")))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("task_id", "stage_id", "done_date", "issue"))


def dangling(source: DataFrame, column: str, target: DataFrame, target_column: str,
             check: str) -> DataFrame:
    """One row: how many non-NULL ``column`` values (and distinct values) miss the target."""
    keys = target.select(F.col(target_column).alias(column)).distinct()
    missing = (source.select(column).where(F.col(column).isNotNull())
               .join(keys, column, "left_anti"))
    return missing.agg(F.lit(check).alias("check"),
                       F.count(F.lit(1)).alias("dangling_rows"),
                       F.count_distinct(column).alias("dangling_values"))


def reference_integrity_audit(t) -> DataFrame:
    """Dangling references between the work-tracking tables, one row per check."""
    checks = [
        (t.tasks, "stage_id", t.stages, "stage_id", "tasks.stage_id"),
        (t.tasks, "project_id", t.projects, "project_id", "tasks.project_id"),
        (t.task_assignees, "task_id", t.tasks, "task_id", "task_assignees.task_id"),
        (t.task_assignees, "user_id", t.users, "user_id", "task_assignees.user_id"),
        (t.task_changes, "stage_id", t.stages, "stage_id", "task_changes.stage_id"),
        (t.task_changes, "project_id", t.projects, "project_id", "task_changes.project_id"),
        (t.task_changes, "changed_by", t.users, "user_id", "task_changes.changed_by"),
        (t.task_copies, "task_id", t.tasks, "task_id", "task_copies.task_id"),
        (t.kpi_requests, "user_id", t.users, "user_id", "kpi_requests.user_id"),
        (t.kpi_requests, "project_id", t.projects, "project_id", "kpi_requests.project_id"),
    ]
    out = None
    for source, column, target, target_column, name in checks:
        one = dangling(source, column, target, target_column, name)
        out = one if out is None else out.unionByName(one)
    return out


def cycle_time_quantiles(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from creation to completion.

    ``percentile_approx`` merges per-partition sketches, so a project with a
    huge number of tasks is never sorted in one task; with the default
    accuracy a returned value's rank is within n/10000 of the exact rank.
    """
    done = tasks.where(F.col("create_date").isNotNull() & F.col("done_date").isNotNull()
                       & (F.col("done_date") >= F.col("create_date")))
    hours = hours_between("create_date", "done_date")
    return (done.select("project_id", period_year("done_date").alias("done_year"),
                        hours.alias("cycle_hours"))
            .groupBy("project_id", "done_year")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.percentile_approx("cycle_hours", 0.5, accuracy).alias("p50_hours"),
                 F.percentile_approx("cycle_hours", 0.9, accuracy).alias("p90_hours")))
