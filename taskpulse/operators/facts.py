"""The fact rows behind the KPI: one per task and distinct assignee.

The KPI and the exact drill-down both read these rows, so a cell's count and
the tasks listed for it can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taskpulse.functions import period_year, period_quarter
from taskpulse.operators.stages import reporting_stages

FACT_COLUMNS = ["task_id", "user_id", "project_id", "stage_id", "year", "quarter",
                "status", "is_done", "active"]


def distinct_assignees(assignees: DataFrame) -> DataFrame:
    """Assignment pairs with export repeats removed, hash-partitioned by task.

    Partitioning on ``task_id`` first lets both the de-duplication and the
    following join with tasks reuse one shuffle.
    """
    return (assignees.select("task_id", "user_id")
            .repartition("task_id")
            .dropDuplicates(["task_id", "user_id"]))


def with_reporting_period(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Tasks with reporting year, quarter, done flag and status from their stage.

    Year: the year in the stage name, else the stored ``x_year``, else the year
    of ``coalesce(done_date, create_date)``.  Quarter: NULL for an archive stage,
    else the stored ``x_quarter``, else the quarter of that date.  A missing or
    unknown stage is in progress.
    """
    st = reporting_stages(stages)
    d = F.coalesce(F.col("done_date"), F.col("create_date"))
    archive = F.coalesce(F.col("is_archive"), F.lit(False))
    joined = tasks.join(st, "stage_id", "left")
    return joined.select(
        "task_id", "project_id", "stage_id", "active", "x_year", "x_quarter",
        "done_date", "create_date", "norm", "closed",
        F.coalesce(F.col("stage_year"), F.col("x_year"), period_year(d)).alias("year"),
        F.when(archive, F.lit(None).cast("string"))
         .otherwise(F.coalesce(F.col("x_quarter"), period_quarter(d))).alias("quarter"),
        F.coalesce(F.col("status"), F.lit("in_progress")).alias("status"),
        F.coalesce(F.col("is_done"), F.lit(False)).alias("is_done"),
    )


def task_facts(tasks: DataFrame, stages: DataFrame, assignees: DataFrame) -> DataFrame:
    """One row per task and distinct assignee; an unassigned task gives one NULL-user row.

    A task counts in full for each of its assignees.  Inactive, unassigned and
    project-less tasks all stay.
    """
    periods = with_reporting_period(tasks, stages)
    return (periods.join(distinct_assignees(assignees), "task_id", "left")
            .select(*FACT_COLUMNS))
