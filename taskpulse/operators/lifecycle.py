"""Task lifecycle jobs on top of the replay: creating, copying and updating tasks.

Completion dates follow the rules in :mod:`taskpulse.operators.replay`.  The
stored reporting period ``x_year``/``x_quarter`` is always recomputed from
``coalesce(done_date, create_date)`` for every task a job touches, because a
stored period beats the dates when the KPI picks a task's year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from taskpulse.functions import period_quarter, period_year
from taskpulse.operators.replay import (
    Replay, dedupe_changes, seeds_from_tasks, with_closed,
)
from taskpulse.operators.stages import closed_stages

TASK_COLUMNS = ["task_id", "project_id", "stage_id", "task_name", "create_date", "write_date",
                "done_date", "active", "x_year", "x_quarter"]


def with_periods(tasks: DataFrame, date_col: str = "create_date") -> DataFrame:
    """Recompute the stored period from ``coalesce(done_date, <date_col>)``; NULL if both are."""
    d = F.coalesce(F.col("done_date"), F.col(date_col))
    return tasks.withColumn("x_year", period_year(d)).withColumn("x_quarter", period_quarter(d))


def create_tasks(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """New task rows from create calls; a task created in a closed stage is stamped done.

    With several creates for one task, the latest by ``(changed_at, change_id)``
    wins.  A supplied ``done_date`` always wins on create, even NULL.
    """
    creates = with_closed(dedupe_changes(changes.where(F.col("op") == "create")), stages)
    latest = (creates.groupBy("task_id")
              .agg(F.max(F.struct("changed_at", "change_id", "sets_stage", "stage_id",
                                  "sets_project", "project_id", "sets_active", "active",
                                  "sets_done_date", "done_date", "closed")).alias("c"))
              .select("task_id", "c.*"))
    rows = latest.select(
        "task_id",
        F.when(F.col("sets_project"), F.col("project_id")).alias("project_id"),
        F.when(F.col("sets_stage"), F.col("stage_id")).alias("stage_id"),
        F.when(F.col("sets_active"), F.col("active")).otherwise(F.lit(True)).alias("active"),
        F.col("changed_at").alias("create_date"),
        F.when(F.col("sets_done_date"), F.col("done_date"))
         .when(F.col("closed"), F.col("changed_at")).alias("done_date"))
    return with_periods(rows)


def copy_tasks(copies: DataFrame, tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Duplicate tasks: each copy starts afresh and is stamped done only by a closed stage.

    Project, stage and active come from the source; ``create_date`` is the
    copy time.  The source's ``done_date`` is never inherited.  Copies of
    missing tasks give no row (see :func:`orphan_copies`).
    """
    closed = closed_stages(stages).withColumn("_closed", F.lit(True))
    src = tasks.select(F.col("task_id").alias("source_task_id"), "project_id", "stage_id", "active")
    joined = (copies.join(src, copies["task_id"] == src["source_task_id"])
              .join(closed, "stage_id", "left"))
    rows = joined.select(
        F.col("new_task_id").alias("task_id"), "source_task_id", "project_id", "stage_id",
        F.lit(None).cast("string").alias("task_name"), "active",
        F.col("copied_at").alias("create_date"),
        F.when(F.coalesce(F.col("_closed"), F.lit(False)), F.col("copied_at"))
         .cast("timestamp_ntz").alias("done_date"))
    return with_periods(rows)


def orphan_copies(copies: DataFrame, tasks: DataFrame) -> DataFrame:
    """Copy requests whose source task does not exist."""
    return copies.join(tasks.select("task_id"), "task_id", "left_anti")


def changes_after(changes: DataFrame, export_time) -> DataFrame:
    """Changes made after the export instant, one row per change id.

    The time filter reaches the Parquet scan; redeliveries of a change share
    its ``changed_at``, so filtering before de-duplicating is exact.
    """
    return dedupe_changes(changes.where(F.col("changed_at") > F.lit(export_time)))


def changes_until(changes: DataFrame, instant) -> DataFrame:
    """Changes made at or before ``instant``, one row per change id."""
    return dedupe_changes(changes.where(F.col("changed_at") <= F.lit(instant)))


def _with_create_time(changes: DataFrame) -> DataFrame:
    return changes.withColumn("create_time", F.col("changed_at"))


def replay_onto_snapshot(tasks: DataFrame, changes: DataFrame, chunk_unit: str = "day") -> DataFrame:
    """Final state of every task that ``changes`` touch, starting from its snapshot row.

    ``changes`` are de-duplicated and carry a ``closed`` flag.  A touched task
    missing from the snapshot starts empty.
    """
    touched = changes.select("task_id").distinct()
    seeds = seeds_from_tasks(tasks.join(touched, "task_id", "left_semi"))
    cols = seeds.columns
    log = _with_create_time(changes).select(*cols)
    return Replay(seeds.unionByName(log), chunk_unit).final_state()


def apply_changes(tasks: DataFrame, changes: DataFrame, chunk_unit: str = "day") -> DataFrame:
    """A new snapshot: changed tasks brought up to date from their snapshot row, others unchanged.

    ``changes`` are de-duplicated and carry a ``closed`` flag.  Changed tasks
    get ``write_date`` = their last applied change and a recomputed period;
    new tasks have a NULL name.  The changes are first reduced to their effect
    on each task, so the snapshot is joined, and moved, only once.
    """
    effects = Replay(changes, chunk_unit).effects().select("task_id", F.struct("*").alias("new"))
    rows = tasks.withColumn("known", F.lit(True)).join(effects, "task_id", "full")

    def latest(field: str, column: str) -> Column:
        return F.when(F.col(f"new.{field}").isNotNull(), F.col(f"new.{field}.v")).otherwise(F.col(column)).alias(column)

    missing = F.when(F.col("known"), F.col("active")).otherwise(F.lit(True))
    done = F.when(F.col("new.was_reset"), F.col("new.done_date")).otherwise(F.coalesce("done_date", "new.done_date"))
    changed = F.col("new").isNotNull()
    rows = rows.withColumn("active", missing).select(
        "task_id", latest("project_id", "project_id"), latest("stage_id", "stage_id"), "task_name",
        latest("create_time", "create_date"), F.coalesce("new.last_changed_at", "write_date").alias("write_date"),
        F.when(changed, done).otherwise(F.col("done_date")).alias("done_date"), latest("active", "active"),
        "x_year", "x_quarter", changed.alias("changed"))
    date = F.coalesce("done_date", "create_date")
    return rows.withColumns({
        "x_year": F.when(F.col("changed"), period_year(date)).otherwise(F.col("x_year")),
        "x_quarter": F.when(F.col("changed"), period_quarter(date)).otherwise(F.col("x_quarter"))}).select(*TASK_COLUMNS)


def fill_done_dates(tasks: DataFrame, changes: DataFrame, stages: DataFrame, export_time) -> DataFrame:
    """Tasks whose missing completion date is taken from the log, with ``repair`` telling what was done.

    Only closed tasks without a date are looked up: ``filled``, or
    ``unresolved`` if the log up to the export has no date either.  All others
    keep theirs (``none``).  Every row's period follows from its dates.
    """
    lacking = tasks.where("done_date IS NULL").join(closed_stages(stages), "stage_id", "left_semi").select("task_id")
    log = changes_until(changes.join(lacking, "task_id", "left_semi"), export_time)
    found = Replay(with_closed(log, stages)).final_state().select("task_id", F.col("done_date").alias("found"))
    looked_up = lacking.join(found, "task_id", "left").select(
        "task_id", "found", F.when(F.col("found").isNull(), "unresolved").otherwise("filled").alias("repair"))
    repaired = tasks.join(looked_up, "task_id", "left").withColumns(
        {"done_date": F.coalesce("done_date", "found"), "repair": F.coalesce("repair", F.lit("none"))})
    return with_periods(repaired).select(*TASK_COLUMNS, "repair")


def state_as_tasks(state: DataFrame) -> DataFrame:
    """Replayed task states shaped as task rows, ``create_time`` as ``create_date``."""
    return state.select("task_id", "project_id", "stage_id", F.lit(None).cast("string").alias("task_name"),
                        F.col("create_time").alias("create_date"),
                        F.col("last_changed_at").alias("write_date"),
                        "done_date", "active", "x_year", "x_quarter")
