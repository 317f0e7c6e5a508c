"""Lifecycle jobs: replay the change log, update the snapshot and restate the KPI.

The snapshot was exported at ``EXPORT_TIME``; changes after it are applied to
the exported rows, changes up to it can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from taskpulse import schemas
from taskpulse.operators import assignments, changelog, facts as facts_ops, kpi as kpi_ops, lifecycle
from taskpulse.operators.replay import Replay, dedupe_changes, replay_log, with_closed, with_closed_at
from taskpulse.plans.kpi_reports import kpi_sql
from taskpulse.operators.incremental import TaskStateStore
from taskpulse.schemas import KPI_KEYS
from taskpulse.sources import latest_complete, load_tables, new_location, read_written, write_once, write_table

# The instant the task snapshot was exported.
EXPORT_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)
# The instant the historical KPI is rebuilt for.
AS_OF_TIME = dt.datetime(2024, 12, 31, 23, 59, 59)

HISTORY_COLUMNS = ["task_id", "change_id", "changed_at", "stage_id", "project_id", "active",
                   "create_time", "done_date", "x_year", "x_quarter"]
STATE_COLUMNS = ["task_id", "stage_id", "project_id", "active", "create_time", "done_date",
                 "x_year", "x_quarter", "last_change_id"]


def task_replay(spark: SparkSession, location: str) -> DataFrame:
    """Each change with its task's state after it, written as the per-change history table."""
    t = load_tables(spark, location)
    history = replay_log(t.task_changes, t.stages).history().select(*HISTORY_COLUMNS)
    path = write_table(history, new_location(spark, "task_history"))
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def task_replay_stage_versions(spark: SparkSession, location: str) -> DataFrame:
    """Like the replay, judging each stage move by the stage version in force at the time."""
    t = load_tables(spark, location)
    changes = with_closed_at(dedupe_changes(t.task_changes), t.stage_versions, F.col("changed_at"))
    history = Replay(changes).history().select(*HISTORY_COLUMNS)
    path = write_table(history, new_location(spark, "task_history_stage_versions"))
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def task_current_state(spark: SparkSession, location: str) -> DataFrame:
    """Every task in the log after its last change."""
    t = load_tables(spark, location)
    return replay_log(t.task_changes, t.stages).final_state().select(*STATE_COLUMNS)


def _append_tasks(rows: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Append new tasks to a task table as its ``batch=<batch_id>`` partition; return that batch.

    A batch that the table already has is left as it is, so running it again
    adds nothing; one that an interrupted run left unfinished is replaced.
    """
    path = f"{table.rstrip('/')}/batch={batch_id}"
    complete = {f.name: F.lit(None).cast(f.dataType) for f in schemas.TASKS if f.name not in rows.columns}
    rows = rows.withColumns(complete) if complete else rows
    extra = [c for c in rows.columns if c not in schemas.TASKS.fieldNames()]
    return write_once(rows.select(*schemas.TASKS.fieldNames(), *extra), path)


def task_create(spark: SparkSession, location: str, table: str | None = None, batch_id: str = "creates") -> DataFrame:
    """New task rows from the create calls, appended to ``table`` (a new one if not given).

    Inputs that go to the same table need distinct batch ids.
    """
    t = load_tables(spark, location)
    rows = lifecycle.create_tasks(t.task_changes, t.stages)
    cols = ["task_id", "project_id", "stage_id", "active", "create_date", "done_date", "x_year", "x_quarter"]
    return _append_tasks(rows.select(*cols), table or new_location(spark, "created_tasks"), batch_id).select(*cols)


def task_copy(spark: SparkSession, location: str, table: str | None = None, batch_id: str = "copies") -> DataFrame:
    """Copies of existing tasks appended to ``table`` (a new one if not given); orphans are written beside it."""
    t = load_tables(spark, location)
    rows = lifecycle.copy_tasks(t.task_copies, t.tasks, t.stages)
    cols = ["task_id", "source_task_id", "project_id", "stage_id", "task_name", "active",
            "create_date", "done_date", "x_year", "x_quarter"]
    table = table or new_location(spark, "copied_tasks")
    orphans = lifecycle.orphan_copies(t.task_copies, t.tasks)
    write_once(orphans, f"{table.rstrip('/')}-orphans/batch={batch_id}")
    return _append_tasks(rows.select(*cols), table, batch_id).select(*cols)


def _after_export(t, export_time) -> DataFrame:
    return with_closed(lifecycle.changes_after(t.task_changes, export_time), t.stages)


def apply_after_export(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """The snapshot with the post-export changes applied (not written)."""
    t = load_tables(spark, location)
    return lifecycle.apply_changes(t.tasks, _after_export(t, export_time))


def task_apply_changes(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """Apply post-export changes and write the new snapshot to a new, partitioned location."""
    snapshot = apply_after_export(spark, location, export_time)
    path = write_table(snapshot, new_location(spark, "tasks_snapshot"), partition_by=["x_year", "x_quarter"])
    return read_written(spark, path, schemas.TASKS)


def _kpi_of_tasks(tasks: DataFrame, t) -> DataFrame:
    return kpi_ops.task_kpi(facts_ops.task_facts(tasks, t.stages, t.task_assignees))


def kpi_after_changes(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """The KPI restated over the snapshot with the post-export changes applied."""
    t = load_tables(spark, location)
    return _kpi_of_tasks(apply_after_export(spark, location, export_time), t)


def kpi_as_of(spark: SparkSession, location: str, instant=AS_OF_TIME) -> DataFrame:
    """The KPI as it stood at ``instant``, from tasks replayed up to then."""
    t = load_tables(spark, location)
    changes = with_closed(lifecycle.changes_until(t.task_changes, instant), t.stages)
    tasks = lifecycle.state_as_tasks(Replay(changes).final_state())
    return _kpi_of_tasks(tasks, t)


def _cell_delta(t, export_time) -> tuple[DataFrame, DataFrame]:
    """(before KPI, per-cell count changes) caused by the post-export changes.

    Only touched tasks are re-aggregated: their old fact rows count negative,
    their new ones positive, so the change in every cell comes from a small
    aggregate instead of a second full KPI.
    """
    changes = _after_export(t, export_time)
    new_state = lifecycle.replay_onto_snapshot(t.tasks, changes)
    old_rows = t.tasks.join(new_state.select("task_id"), "task_id", "left_semi")
    new_rows = lifecycle.state_as_tasks(new_state)
    delta = kpi_ops.count_delta(facts_ops.task_facts(old_rows, t.stages, t.task_assignees),
                                facts_ops.task_facts(new_rows, t.stages, t.task_assignees))
    return _kpi_of_tasks(t.tasks, t), delta


def _null_safe_on(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in KPI_KEYS]


def kpi_delta(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """KPI cells the post-export changes restated, with before and after totals."""
    t = load_tables(spark, location)
    before, delta = _cell_delta(t, export_time)
    b = before.alias("b")
    d = delta.alias("d")
    j = d.join(b, _null_safe_on(d, b), "left")
    tb = F.coalesce(F.col("b.total_count"), F.lit(0))
    db = F.coalesce(F.col("b.done_count"), F.lit(0))
    return j.select(*[F.col(f"d.{k}").alias(k) for k in KPI_KEYS],
                    tb.cast("long").alias("total_before"),
                    (tb + F.col("d.total_count")).cast("long").alias("total_after"),
                    db.cast("long").alias("done_before"),
                    (db + F.col("d.done_count")).cast("long").alias("done_after"))


def kpi_merge_refresh(spark: SparkSession, location: str, export_time=EXPORT_TIME,
                      store: str | None = None) -> DataFrame:
    """Refresh a stored KPI table by writing only the cells the changes affect.

    The folder ``store`` (a new one if not given) keeps, for each export of the
    tasks, the snapshot's KPI, written once, and for each refresh the count
    changes of all cells since.  Refreshing again for the same changes gives the
    same table, and earlier results stay readable.
    """
    t = load_tables(spark, location)
    before, delta = _cell_delta(t, export_time)
    store = (store or new_location(spark, "kpi_store")).rstrip("/")
    export = f"{store}/{export_time:%Y%m%dT%H%M%S}"
    write_once(before, f"{export}/snapshot")
    write_table(delta, f"{export}/changes/{time.time_ns()}")
    return stored_kpi(spark, store)


def stored_kpi(spark: SparkSession, store: str) -> DataFrame:
    """The KPI as of the last refresh of a store: the latest export's snapshot with the changes since."""
    export = latest_complete(spark, store.rstrip("/"), "snapshot")
    changes = spark.read.parquet(latest_complete(spark, f"{export}/changes"))
    return kpi_ops.apply_count_delta(read_written(spark, f"{export}/snapshot", schemas.KPI), changes)


def snapshot_log_reconcile(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """Tasks whose exported stage or completion date disagrees with the log at export time."""
    t = load_tables(spark, location)
    changes = with_closed(lifecycle.changes_until(t.task_changes, export_time), t.stages)
    state = Replay(changes).final_state().select(
        "task_id", F.col("stage_id").alias("replay_stage_id"), F.col("done_date").alias("replay_done_date"))
    snap = t.tasks.select("task_id", F.col("stage_id").alias("snapshot_stage_id"),
                          F.col("done_date").alias("snapshot_done_date"))
    j = snap.join(state, "task_id")
    differs = (~F.col("snapshot_stage_id").eqNullSafe(F.col("replay_stage_id"))
               | ~F.col("snapshot_done_date").eqNullSafe(F.col("replay_done_date")))
    return j.where(differs).select("task_id", "snapshot_stage_id", "replay_stage_id",
                                   "snapshot_done_date", "replay_done_date")


def task_reopen_counts(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return changelog.reopen_counts(replay_log(t.task_changes, t.stages).history())


def completion_throughput(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return changelog.completion_throughput(replay_log(t.task_changes, t.stages).history())


def stage_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Stage-to-stage move counts per quarter; needs no stage definitions."""
    t = load_tables(spark, location)
    changes = dedupe_changes(t.task_changes).withColumn("closed", F.lit(False))
    return changelog.stage_transitions(Replay(changes).history())


def stage_dwell_time(spark: SparkSession, location: str) -> DataFrame:
    """Hours tasks spend in each stage, from consecutive stage moves in the replayed log."""
    t = load_tables(spark, location)
    changes = dedupe_changes(t.task_changes).withColumn("closed", F.lit(False))
    return changelog.stage_dwell_time(Replay(changes).history())


def stage_dwell_time_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Hours spent per stage, by calendar quarter in which tasks left the stage."""
    t = load_tables(spark, location)
    changes = dedupe_changes(t.task_changes).withColumn("closed", F.lit(False))
    return changelog.stage_dwell_time_by_period(Replay(changes).history())


def change_log_validate(spark: SparkSession, location: str) -> DataFrame:
    """Clean, de-duplicated change log; invalid rows go to a quarantine table."""
    t = load_tables(spark, location)
    clean, quarantine = changelog.validate_changes(t.task_changes)
    write_table(quarantine, new_location(spark, "change_quarantine"))
    path = write_table(clean, new_location(spark, "changes_clean"))
    return read_written(spark, path, schemas.TASK_CHANGES)


def assignee_history(spark: SparkSession, location: str) -> DataFrame:
    """Periods of people on tasks, written as a table for other reports."""
    history = assignments.assignee_history(load_tables(spark, location).assignee_changes)
    path = write_table(history, new_location(spark, "assignee_history"))
    return spark.read.parquet(path).select(*history.columns)


ASSIGNEE_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT ON (assign_id) * FROM assignee_changes ORDER BY assign_id, loaded_at),
instants AS (SELECT task_id, user_id, changed_at, last(assigned ORDER BY assign_id) AS assigned FROM once GROUP BY ALL),
spans AS (SELECT *, lead(changed_at) OVER w AS until,
                 assigned AND NOT COALESCE(lag(assigned) OVER w, FALSE) AS starts
          FROM instants WINDOW w AS (PARTITION BY task_id, user_id ORDER BY changed_at)),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY task_id, user_id ORDER BY changed_at) AS run
         FROM spans WHERE assigned)
SELECT task_id, user_id, min(changed_at) AS valid_from,
       CASE WHEN count(*) = count(until) THEN max(until) END AS valid_to
FROM runs GROUP BY task_id, user_id, run
"""


def stage_month_end(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative flow: the tasks in each stage at every month end."""
    return changelog.stage_month_end(dedupe_changes(load_tables(spark, location).task_changes))


STAGE_MONTH_END_SQL = """
WITH once AS (SELECT DISTINCT ON (change_id) * FROM task_changes ORDER BY change_id, loaded_at),
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(changed_at)) FROM once),
                                         (SELECT max(changed_at) FROM once), INTERVAL 1 MONTH)) AS month),
stood AS (SELECT month, task_id,
                 last(CASE WHEN sets_stage THEN stage_id END ORDER BY changed_at, change_id)
                   FILTER (op = 'create' OR sets_stage) AS stage_id
          FROM months JOIN once ON changed_at < month + INTERVAL 1 MONTH GROUP BY month, task_id)
SELECT CAST(last_day(month) AS DATE) AS month_end, stage_id, CAST(count(*) AS BIGINT) AS tasks FROM stood GROUP BY ALL
"""


def late_change_report(spark: SparkSession, location: str) -> DataFrame:
    return changelog.late_change_report(load_tables(spark, location).task_changes)


def distinct_tasks_approx(spark: SparkSession, location: str) -> DataFrame:
    return changelog.distinct_tasks_touched(load_tables(spark, location).task_changes)


# Reference SQL (DuckDB dialect).  The replay is written as a recursive fold,
# one change per step, so it shares nothing with the windowed replay above.

def _export_literal(ts: dt.datetime) -> str:
    return f"TIMESTAMP '{ts:%Y-%m-%d %H:%M:%S}'"


_DEDUPED_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY change_id
    ORDER BY loaded_at NULLS FIRST, task_id NULLS FIRST, changed_at NULLS FIRST, op NULLS FIRST,
             changed_by NULLS FIRST, sets_stage NULLS FIRST, stage_id NULLS FIRST,
             sets_done_date NULLS FIRST, done_date NULLS FIRST, sets_project NULLS FIRST,
             project_id NULLS FIRST, sets_active NULLS FIRST, active NULLS FIRST) AS k
  FROM task_changes) WHERE k = 1
"""

_CLOSED_BY_STAGES = "COALESCE(d.sets_stage AND (SELECT s.is_closed FROM stages s WHERE s.stage_id = d.stage_id), FALSE)"


def _closed_by_versions(at: str) -> str:
    return f"""COALESCE(d.sets_stage AND (
      SELECT v.is_closed FROM (SELECT DISTINCT ON (stage_id, valid_from) * FROM stage_versions) v
      WHERE v.stage_id = d.stage_id
      ORDER BY (v.valid_from <= {at}) DESC,
               CASE WHEN v.valid_from <= {at} THEN v.valid_from END DESC, v.valid_from ASC
      LIMIT 1), FALSE)"""


def _step(prev: str) -> str:
    """New state columns from the previous state ``prev`` and change ``c``."""
    return f"""
      CASE WHEN c.op = 'create' THEN CASE WHEN c.sets_stage THEN c.stage_id END
           WHEN c.sets_stage THEN c.stage_id ELSE {prev}.stage_id END AS stage_id,
      CASE WHEN c.op = 'create' THEN CASE WHEN c.sets_project THEN c.project_id END
           WHEN c.sets_project THEN c.project_id ELSE {prev}.project_id END AS project_id,
      CASE WHEN c.op = 'create' THEN CASE WHEN c.sets_active THEN c.active ELSE TRUE END
           WHEN c.sets_active THEN c.active ELSE {prev}.active END AS active,
      CASE WHEN c.op = 'create' THEN c.changed_at ELSE {prev}.create_time END AS create_time,
      CASE WHEN c.op = 'create' THEN CASE WHEN c.sets_done_date THEN c.done_date
                                          WHEN c.closed THEN c.changed_at END
           WHEN NOT c.sets_stage THEN CASE WHEN c.sets_done_date THEN c.done_date
                                           ELSE {prev}.done_date END
           WHEN c.closed THEN COALESCE(CASE WHEN c.sets_done_date THEN c.done_date
                                            ELSE {prev}.done_date END, c.changed_at)
           END AS done_date,
      CASE WHEN c.op = 'create' OR c.sets_stage THEN c.changed_at ELSE {prev}.stage_entered_at END
        AS stage_entered_at,
      {prev}.done_date AS prev_done_date, {prev}.stage_id AS prev_stage_id,
      {prev}.stage_entered_at AS prev_stage_entered_at"""


def replay_sql(where: str = "TRUE", closed: str = _CLOSED_BY_STAGES, seeds: str | None = None) -> str:
    """Per-change states by a recursive fold; ``seeds`` optionally gives starting rows.

    ``seeds`` is a relation (task_id, stage_id, project_id, active, create_time,
    done_date) of starting states for the tasks it lists; others start empty.
    """
    seed_rel = seeds or ("SELECT NULL::BIGINT AS task_id, NULL::BIGINT AS stage_id, NULL::BIGINT AS project_id,"
                         " NULL::BOOLEAN AS active, NULL::TIMESTAMP AS create_time,"
                         " NULL::TIMESTAMP AS done_date WHERE FALSE")
    return f"""
WITH RECURSIVE
d AS ({_DEDUPED_SQL}),
c AS (
  SELECT d.*, {closed} AS closed,
         row_number() OVER (PARTITION BY d.task_id ORDER BY d.changed_at, d.change_id) AS rn
  FROM d WHERE {where}
),
s AS ({seed_rel}),
z AS (
  SELECT c.task_id, COALESCE(s.stage_id, NULL) AS stage_id, s.project_id,
         CASE WHEN s.task_id IS NULL THEN TRUE ELSE s.active END AS active,
         s.create_time, s.done_date, NULL::TIMESTAMP AS stage_entered_at
  FROM (SELECT DISTINCT task_id FROM c) c LEFT JOIN s ON s.task_id = c.task_id
),
r AS (
  SELECT c.task_id, c.rn, c.change_id, c.changed_at, c.op, c.sets_stage, {_step('z')}
  FROM c JOIN z ON z.task_id = c.task_id WHERE c.rn = 1
  UNION ALL
  SELECT c.task_id, c.rn, c.change_id, c.changed_at, c.op, c.sets_stage, {_step('r')}
  FROM r JOIN c ON c.task_id = r.task_id AND c.rn = r.rn + 1
)
SELECT *, CAST(year(COALESCE(done_date, create_time)) AS INTEGER) AS x_year,
       CAST(quarter(COALESCE(done_date, create_time)) AS VARCHAR) AS x_quarter
FROM r
"""


def _final_sql(history: str) -> str:
    return f"""
SELECT task_id, stage_id, project_id, active, create_time, done_date, x_year, x_quarter,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM ({history}) h
QUALIFY rn = max(rn) OVER (PARTITION BY task_id)
"""


_E = _export_literal(EXPORT_TIME)
_HISTORY_COLS = ", ".join(HISTORY_COLUMNS)
_STATE_COLS = ", ".join(STATE_COLUMNS)

TASK_REPLAY_SQL = f"SELECT {_HISTORY_COLS} FROM ({replay_sql()})"
TASK_REPLAY_STAGE_VERSIONS_SQL = (
    f"SELECT {_HISTORY_COLS} FROM ({replay_sql(closed=_closed_by_versions('d.changed_at'))})")
TASK_CURRENT_STATE_SQL = f"SELECT {_STATE_COLS} FROM ({_final_sql(replay_sql())})"

TASK_REOPEN_COUNTS_SQL = f"""
SELECT task_id,
       CAST(count(*) FILTER (WHERE prev_done_date IS NULL AND done_date IS NOT NULL) AS BIGINT) AS completions,
       CAST(count(*) FILTER (WHERE prev_done_date IS NOT NULL AND done_date IS NULL) AS BIGINT) AS reopenings
FROM ({replay_sql()}) GROUP BY task_id
"""

COMPLETION_THROUGHPUT_SQL = f"""
SELECT project_id, CAST(year(done_date) AS INTEGER) AS year,
       CAST(quarter(done_date) AS VARCHAR) AS quarter, CAST(count(*) AS BIGINT) AS completions
FROM ({replay_sql()}) WHERE prev_done_date IS NULL AND done_date IS NOT NULL
GROUP BY ALL
"""

STAGE_TRANSITIONS_SQL = f"""
SELECT CASE WHEN op = 'create' THEN NULL ELSE prev_stage_id END AS from_stage,
       stage_id AS to_stage, CAST(year(changed_at) AS INTEGER) AS year,
       CAST(quarter(changed_at) AS VARCHAR) AS quarter, CAST(count(*) AS BIGINT) AS moves
FROM ({replay_sql(closed='FALSE')}) WHERE sets_stage
GROUP BY ALL
"""

KPI_AS_OF_SQL = kpi_sql(
    "(SELECT task_id, project_id, stage_id, create_time AS create_date, done_date, active, x_year, x_quarter "
    f"FROM ({_final_sql(replay_sql(where='d.changed_at <= ' + _export_literal(AS_OF_TIME)))}))")

SNAPSHOT_LOG_RECONCILE_SQL = f"""
SELECT t.task_id, t.stage_id AS snapshot_stage_id, f.stage_id AS replay_stage_id,
       t.done_date AS snapshot_done_date, f.done_date AS replay_done_date
FROM tasks t JOIN ({_final_sql(replay_sql(where='d.changed_at <= ' + _E))}) f ON f.task_id = t.task_id
WHERE t.stage_id IS DISTINCT FROM f.stage_id OR t.done_date IS DISTINCT FROM f.done_date
"""

_SEEDS_SQL = ("SELECT task_id, stage_id, project_id, active, create_date AS create_time, done_date "
              "FROM tasks")


def _applied_sql(closed: str = _CLOSED_BY_STAGES) -> str:
    final = _final_sql(replay_sql(where="d.changed_at > " + _E, closed=closed, seeds=_SEEDS_SQL))
    return f"""
SELECT f.task_id, f.project_id, f.stage_id, t.task_name, f.create_time AS create_date,
       f.last_changed_at AS write_date, f.done_date, f.active, f.x_year, f.x_quarter
FROM ({final}) f LEFT JOIN tasks t ON t.task_id = f.task_id
UNION ALL
SELECT * FROM tasks WHERE task_id NOT IN (
  SELECT task_id FROM task_changes WHERE changed_at > {_E})
"""


TASK_APPLY_CHANGES_SQL = _applied_sql()
TASK_INCREMENTAL_MERGE_SQL = TASK_APPLY_CHANGES_SQL
TASK_APPLY_IN_BATCHES_SQL = _applied_sql(_closed_by_versions("date_trunc('month', d.changed_at)"))
KPI_AFTER_CHANGES_SQL = kpi_sql(f"({TASK_APPLY_CHANGES_SQL})")
KPI_MERGE_REFRESH_SQL = KPI_AFTER_CHANGES_SQL

KPI_DELTA_SQL = f"""
WITH b AS ({kpi_sql()}), a AS ({KPI_AFTER_CHANGES_SQL})
SELECT COALESCE(a.user_id, b.user_id) AS user_id, COALESCE(a.project_id, b.project_id) AS project_id,
       COALESCE(a.year, b.year) AS year, COALESCE(a.quarter, b.quarter) AS quarter,
       COALESCE(b.total_count, 0) AS total_before, COALESCE(a.total_count, 0) AS total_after,
       COALESCE(b.done_count, 0) AS done_before, COALESCE(a.done_count, 0) AS done_after
FROM a FULL OUTER JOIN b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.project_id IS NOT DISTINCT FROM b.project_id
 AND a.year IS NOT DISTINCT FROM b.year AND a.quarter IS NOT DISTINCT FROM b.quarter
WHERE a.backlog_count IS DISTINCT FROM b.backlog_count OR a.todo_count IS DISTINCT FROM b.todo_count
   OR a.inprogress_count IS DISTINCT FROM b.inprogress_count
   OR a.done_count IS DISTINCT FROM b.done_count OR a.total_count IS DISTINCT FROM b.total_count
"""

TASK_CREATE_SQL = f"""
WITH c AS (
  SELECT d.*, {_CLOSED_BY_STAGES} AS closed FROM ({_DEDUPED_SQL}) d WHERE d.op = 'create'
  QUALIFY row_number() OVER (PARTITION BY d.task_id ORDER BY d.changed_at DESC, d.change_id DESC) = 1),
r AS (
  SELECT task_id, CASE WHEN sets_project THEN project_id END AS project_id,
         CASE WHEN sets_stage THEN stage_id END AS stage_id,
         CASE WHEN sets_active THEN active ELSE TRUE END AS active,
         changed_at AS create_date,
         CASE WHEN sets_done_date THEN done_date WHEN closed THEN changed_at END AS done_date
  FROM c)
SELECT *, CAST(year(COALESCE(done_date, create_date)) AS INTEGER) AS x_year,
       CAST(quarter(COALESCE(done_date, create_date)) AS VARCHAR) AS x_quarter FROM r
"""

TASK_COPY_SQL = """
WITH r AS (
  SELECT c.new_task_id AS task_id, t.task_id AS source_task_id, t.project_id, t.stage_id,
         NULL::VARCHAR AS task_name, t.active, c.copied_at AS create_date,
         CASE WHEN COALESCE(s.is_closed, FALSE) THEN c.copied_at END AS done_date
  FROM task_copies c JOIN tasks t ON t.task_id = c.task_id
  LEFT JOIN stages s ON s.stage_id = t.stage_id)
SELECT *, CAST(year(COALESCE(done_date, create_date)) AS INTEGER) AS x_year,
       CAST(quarter(COALESCE(done_date, create_date)) AS VARCHAR) AS x_quarter FROM r
"""

CHANGE_LOG_VALIDATE_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY loaded_at) AS k FROM task_changes
  WHERE op IN ('create', 'write')
    AND (sets_stage OR stage_id IS NULL) AND (sets_done_date OR done_date IS NULL)
    AND (sets_project OR project_id IS NULL) AND (sets_active OR active IS NULL))
WHERE k = 1
"""

STAGE_DWELL_TIME_SQL = f"""
SELECT prev_stage_id AS stage_id, CAST(count(*) AS BIGINT) AS stays,
       sum(date_diff('microsecond', prev_stage_entered_at, changed_at) / 3.6e9) AS total_hours,
       avg(date_diff('microsecond', prev_stage_entered_at, changed_at) / 3.6e9) AS avg_hours
FROM ({replay_sql(closed='FALSE')})
WHERE (sets_stage OR op = 'create') AND prev_stage_entered_at IS NOT NULL
GROUP BY prev_stage_id
"""

STAGE_DWELL_TIME_BY_PERIOD_SQL = f"""
SELECT prev_stage_id AS stage_id, CAST(year(changed_at) AS INTEGER) AS year,
       CAST(quarter(changed_at) AS VARCHAR) AS quarter, CAST(count(*) AS BIGINT) AS stays,
       sum(date_diff('microsecond', prev_stage_entered_at, changed_at) / 3.6e9) AS total_hours,
       avg(date_diff('microsecond', prev_stage_entered_at, changed_at) / 3.6e9) AS avg_hours
FROM ({replay_sql(closed='FALSE')})
WHERE (sets_stage OR op = 'create') AND prev_stage_entered_at IS NOT NULL
GROUP BY ALL
"""

LATE_CHANGE_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT change_id) AS BIGINT) AS distinct_changes,
       CAST(count(*) FILTER (WHERE loaded_at > changed_at + INTERVAL 1 HOUR) AS BIGINT) AS late_rows,
       CAST(max(date_diff('second', changed_at, loaded_at)) AS BIGINT) AS max_delay_seconds
FROM task_changes GROUP BY 1
"""


def task_periods(spark: SparkSession, location: str) -> DataFrame:
    """Each task's stored period recomputed from its completion, else creation, date."""
    tasks = load_tables(spark, location).tasks
    return lifecycle.with_periods(tasks).select("task_id", "x_year", "x_quarter")


def stored_periods(spark: SparkSession, location: str) -> DataFrame:
    """Backfill periods on every task and persist them partitioned by period.

    The table goes to a new location partitioned by ``x_year`` and
    ``x_quarter``; it is read back with the declared schema, so the quarter
    stays a string and a NULL period stays NULL.
    """
    tasks = lifecycle.with_periods(load_tables(spark, location).tasks)
    path = write_table(tasks, new_location(spark, "tasks_with_periods"), partition_by=["x_year", "x_quarter"])
    return read_written(spark, path, schemas.TASKS)


_PERIODS_OF_TASKS = """
SELECT * EXCLUDE (x_year, x_quarter),
       CAST(year(COALESCE(done_date, create_date)) AS INTEGER) AS x_year,
       CAST(quarter(COALESCE(done_date, create_date)) AS VARCHAR) AS x_quarter
FROM tasks
"""
TASK_PERIODS_SQL = f"SELECT task_id, x_year, x_quarter FROM ({_PERIODS_OF_TASKS})"
STORED_PERIODS_SQL = _PERIODS_OF_TASKS


def done_date_backfill(spark: SparkSession, location: str, export_time=EXPORT_TIME, table: str | None = None) -> DataFrame:
    """The snapshot with missing completion dates of closed tasks taken from the change log.

    Written as a new version under ``table`` (a new folder if not given), with
    the tasks that the log has no date for in a table of their own beside it.
    """
    t = load_tables(spark, location)
    version = f"{(table or new_location(spark, 'repaired_tasks')).rstrip('/')}/{time.time_ns()}"
    repaired = lifecycle.fill_done_dates(t.tasks, t.task_changes, t.stages, export_time)
    path = write_table(repaired, f"{version}/tasks")
    repaired = spark.read.schema(repaired.schema).parquet(path)
    write_table(repaired.where("repair = 'unresolved'"), f"{version}/unresolved")
    return repaired


DONE_DATE_BACKFILL_SQL = f"""
WITH found AS (SELECT task_id, done_date FROM ({_final_sql(replay_sql(where='d.changed_at <= ' + _E))})),
repaired AS (
  SELECT t.* EXCLUDE (done_date, x_year, x_quarter), COALESCE(t.done_date, CASE WHEN s.is_closed THEN f.done_date END) AS done_date,
         CASE WHEN t.done_date IS NOT NULL OR s.is_closed IS NOT TRUE THEN 'none'
              WHEN f.done_date IS NULL THEN 'unresolved' ELSE 'filled' END AS repair
  FROM tasks t LEFT JOIN stages s ON s.stage_id = t.stage_id LEFT JOIN found f ON f.task_id = t.task_id)
SELECT *, CAST(year(COALESCE(done_date, create_date)) AS INTEGER) AS x_year,
       CAST(quarter(COALESCE(done_date, create_date)) AS VARCHAR) AS x_quarter FROM repaired
"""


def task_apply_in_batches(spark: SparkSession, location: str, export_time=EXPORT_TIME) -> DataFrame:
    """Apply post-export changes month by month, each month with the stage versions of its start.

    Every month starts from the previous month's written snapshot and writes
    its own, so each step cuts the lineage and a rerun can resume from any
    month.  Only the last, which is returned, is partitioned by period: the
    others are read whole by the next month.
    """
    t = load_tables(spark, location)
    log_path = write_table(lifecycle.changes_after(t.task_changes, export_time)
                           .withColumn("month", F.date_trunc("month", "changed_at").cast("timestamp_ntz")),
                           new_location(spark, "changes_after_export"), partition_by=["month"])
    log = spark.read.parquet(log_path)
    months = [r["month"] for r in log.select("month").distinct().orderBy("month").collect()]
    snapshot = t.tasks
    for month in months:
        month_changes = log.where(F.col("month") == F.lit(month)).drop("month")
        flagged = with_closed_at(month_changes, t.stage_versions, F.lit(month).cast("timestamp_ntz"))
        step = lifecycle.apply_changes(snapshot, flagged)
        periods = ["x_year", "x_quarter"] if month == months[-1] else None
        path = write_table(step, new_location(spark, f"tasks_{month:%Y_%m}"), partition_by=periods)
        snapshot = read_written(spark, path, schemas.TASKS)
    return snapshot


def task_incremental_merge(spark: SparkSession, location: str, export_time=EXPORT_TIME,
                           store: str | None = None) -> DataFrame:
    """Merge each arrival day's post-export changes into the task table by upsert.

    A day's upsert writes what its changes do to each task, as a batch of its
    own and without reading earlier days; late and repeated changes fall into
    place when the table is read.  The days of this backlog are written in one
    pass; later ones can be added to the folder ``store`` one by one (see
    :class:`TaskStateStore`).  Returns the task table after the last day.
    """
    t = load_tables(spark, location)
    merged = TaskStateStore(spark, store or new_location(spark, "task_merge"), t.stages, snapshot=t.tasks)
    day = F.date_format("loaded_at", "yyyyMMdd").cast("long")
    merged.add_backlog(t.task_changes.where(F.col("changed_at") > F.lit(export_time)).withColumn("batch", day))
    return merged.task_table()
