"""Task lists and workload figures read straight from the task snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F



def tasks_of_user(tasks: DataFrame, assignees: DataFrame, user_id: int) -> DataFrame:
    """Tasks with the user among their assignees, each once, inactive ones included."""
    mine = assignees.where(F.col("user_id") == F.lit(user_id)).select("task_id")
    return tasks.join(mine, "task_id", "left_semi")


def tasks_in_stages(tasks: DataFrame, stages: DataFrame, predicate: Column) -> DataFrame:
    """Tasks whose stage exists and satisfies ``predicate``.

    A semi join with the filtered stages: a negated predicate still requires
    the stage to exist, so tasks with a NULL or unknown stage never qualify.
    """
    chosen = stages.where(predicate).select("stage_id")
    return tasks.join(chosen, "stage_id", "left_semi")


def not_closed() -> Column:
    """Stage predicate: ``is_closed`` false or NULL."""
    return ~F.coalesce(F.col("is_closed"), F.lit(False))


def unassigned_tasks(periods: DataFrame, assignees: DataFrame) -> DataFrame:
    """Tasks with no assignment row at all: the tasks behind the KPI's NULL-user rows.

    An assignment to a user id unknown to ``users`` still counts as assigned.
    """
    return (periods.join(assignees.select("task_id"), "task_id", "left_anti")
            .select("task_id", "project_id", "status", "active"))


def user_open_load(periods: DataFrame, assignees: DataFrame) -> DataFrame:
    """Open workload per assigned user: active tasks not done, and those in progress.

    Every user id in the assignments gets a row, zeros included; repeated
    assignment rows count once.
    """
    pairs = (assignees.where(F.col("user_id").isNotNull())
             .select("task_id", "user_id").repartition("task_id")
             .dropDuplicates(["task_id", "user_id"]))
    status = periods.select("task_id", "status", "active")
    joined = pairs.join(status, "task_id", "left")
    is_open = F.coalesce(F.col("active"), F.lit(False)) & (F.col("status") != "done")
    return (joined.groupBy("user_id")
            .agg(F.count_if(F.coalesce(is_open, F.lit(False))).alias("open_tasks"),
                 F.count_if(F.coalesce(is_open & (F.col("status") == "in_progress"), F.lit(False)))
                  .alias("in_progress_tasks")))


def stage_usage(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Tasks per stage id as the tasks reference it, NULL and deleted stages included."""
    counts = (tasks.groupBy("stage_id")
              .agg(F.count(F.lit(1)).alias("task_count"),
                   F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_count")))
    names = stages.select("stage_id", "stage_name")
    return (counts.join(names, "stage_id", "left")
            .select("stage_id", "stage_name", "task_count", "active_count"))
