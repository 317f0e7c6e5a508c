"""Drill-down jobs: from a KPI cell back to its tasks, and task lists by user or stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from taskpulse.operators import drilldown as drill, facts as facts_ops, kpi as kpi_ops, tasklists
from taskpulse.operators.drilldown import Cell
from taskpulse.plans.kpi_reports import KPI_ROW_ID_SQL, TASK_FACTS_SQL, build_facts
from taskpulse.sources import load_tables, new_location, write_table

# The KPI cell the single-cell drill-down jobs open: assignee 2, project 1, 2024 Q2.
DEFAULT_CELL = Cell(user_id=2, project_id=1, year=2024, quarter="2")
# The person whose tasks ``tasks_of_user`` lists.
DEFAULT_USER = 2


def _compat(spark, location, cell, metric, include_inactive=False) -> DataFrame:
    t = load_tables(spark, location)
    return drill.drill_compat(t.tasks, t.stages, t.task_assignees, cell, metric, include_inactive)


def drill_total(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    """Active tasks in the cell's scope under the legacy drill-down filter."""
    return _compat(spark, location, cell, "total")


def drill_done(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    return _compat(spark, location, cell, "done")


def drill_backlog(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    return _compat(spark, location, cell, "backlog")


def drill_todo(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    return _compat(spark, location, cell, "todo")


def drill_in_progress(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    return _compat(spark, location, cell, "in_progress")


def drill_active(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    """Total drill-down with inactive tasks shown as well."""
    return _compat(spark, location, cell, "total", include_inactive=True)


def drill_exact(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    """(metric, task_id) for the five metrics: exactly the tasks the cell counted."""
    return drill.drill_exact(build_facts(spark, location), cell)


def drill_cells(spark: SparkSession, location: str) -> DataFrame:
    """Answer every drill-down request in exact mode and write the request-to-task table."""
    t = load_tables(spark, location)
    answers = drill.drill_cells(build_facts(spark, location), t.kpi_requests)
    path = write_table(answers, new_location(spark, "drill_cells"))
    return spark.read.schema("request_id BIGINT, task_id BIGINT").parquet(path)


def drill_cells_compat(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return drill.drill_cells_compat(t.tasks, t.stages, t.task_assignees, t.kpi_requests)


def kpi_row_tasks(spark: SparkSession, location: str, row_ids: Sequence[int] | None = None,
                  metric: str | None = "total") -> DataFrame:
    """The tasks that numbered KPI rows counted, for all rows or the given numbers and one metric."""
    facts = build_facts(spark, location)
    rows = kpi_ops.with_row_id(kpi_ops.task_kpi(facts))
    if row_ids is not None:
        rows = rows.where(F.col("row_id").isin(list(row_ids)))
    return drill.tasks_of_rows(facts, rows, metric)


KPI_ROW_TASKS_SQL = f"""
SELECT DISTINCT k.row_id, f.task_id, f.status
FROM ({KPI_ROW_ID_SQL}) k JOIN ({TASK_FACTS_SQL}) f
  ON k.user_id IS NOT DISTINCT FROM f.user_id AND k.project_id IS NOT DISTINCT FROM f.project_id
 AND k.year IS NOT DISTINCT FROM f.year AND k.quarter IS NOT DISTINCT FROM f.quarter
"""


def drill_mode_diff(spark: SparkSession, location: str, cell: Cell = DEFAULT_CELL) -> DataFrame:
    """Per metric, the tasks only one of the two drill-down modes lists for the cell."""
    t = load_tables(spark, location)
    compat = drill.drill_compat_all_metrics(t.tasks, t.stages, t.task_assignees, cell)
    exact = drill.drill_exact(build_facts(spark, location), cell)
    c = compat.withColumn("_c", F.lit(True))
    e = exact.withColumn("_e", F.lit(True))
    both = c.join(e, ["metric", "task_id"], "full_outer")
    return (both.where(F.col("_c").isNull() | F.col("_e").isNull())
            .select("metric", "task_id",
                    F.when(F.col("_e").isNull(), F.lit("compat_only"))
                     .otherwise(F.lit("exact_only")).alias("side")))


def tasks_of_user(spark: SparkSession, location: str, user_id: int = DEFAULT_USER) -> DataFrame:
    t = load_tables(spark, location)
    return (tasklists.tasks_of_user(t.tasks, t.task_assignees, user_id)
            .select("task_id", "project_id", "stage_id", "active"))


def tasks_in_stages(spark: SparkSession, location: str) -> DataFrame:
    """Tasks in a stage that exists and is not closed."""
    t = load_tables(spark, location)
    return (tasklists.tasks_in_stages(t.tasks, t.stages, tasklists.not_closed())
            .select("task_id", "stage_id"))


def unassigned_tasks(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    periods = facts_ops.with_reporting_period(t.tasks, t.stages)
    return tasklists.unassigned_tasks(periods, t.task_assignees)


def user_open_load(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    periods = facts_ops.with_reporting_period(t.tasks, t.stages)
    return tasklists.user_open_load(periods, t.task_assignees)


def stage_usage(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return tasklists.stage_usage(t.tasks, t.stages)


# Reference SQL (DuckDB dialect) over the tables registered under their own names.

_STAGE_INFO_SQL = """
SELECT t.*, st.norm, st.closed, st.stage_id IS NOT NULL AS has_stage
FROM tasks t LEFT JOIN (
  SELECT stage_id, lower(replace(stage_name, 'İ', 'i')) AS norm,
         COALESCE(is_closed, FALSE) AS closed FROM stages) st ON st.stage_id = t.stage_id
"""


def _arch_sql(year_sql: str) -> str:
    phrase = f"COALESCE(CAST({year_sql} AS VARCHAR) || ' ', ' ')"
    return (f"COALESCE(contains(norm, {phrase} || 'arşiv') "
            f"OR contains(norm, {phrase} || 'arsiv'), FALSE)")


def _metric_sql(metric: str, year_sql: str) -> str:
    arch = _arch_sql(year_sql)
    if metric == "done":
        return f"((has_stage AND closed) OR {arch})"
    if metric == "backlog":
        return "(has_stage AND NOT closed AND contains(norm, 'backlog'))"
    if metric == "todo":
        return "(has_stage AND NOT closed AND contains(norm, 'to do'))"
    if metric == "in_progress":
        return ("(has_stage AND NOT closed AND NOT contains(norm, 'backlog') "
                f"AND NOT contains(norm, 'to do') AND NOT {arch})")
    return "TRUE"


def _compat_sql(metric: str, cell: Cell = DEFAULT_CELL, active_only: bool = True) -> str:
    y = cell.year
    return f"""
SELECT task_id, project_id, stage_id, x_year, x_quarter, active FROM ({_STAGE_INFO_SQL})
WHERE task_id IN (SELECT task_id FROM task_assignees WHERE user_id = {cell.user_id})
  AND project_id = {cell.project_id}
  AND (x_year = {y} OR {_arch_sql(str(y))})
  AND x_quarter = '{cell.quarter}'
  {"AND active" if active_only else ""}
  AND {_metric_sql(metric, str(y))}
"""


DRILL_TOTAL_SQL = _compat_sql("total")
DRILL_DONE_SQL = _compat_sql("done")
DRILL_BACKLOG_SQL = _compat_sql("backlog")
DRILL_TODO_SQL = _compat_sql("todo")
DRILL_IN_PROGRESS_SQL = _compat_sql("in_progress")
DRILL_ACTIVE_SQL = _compat_sql("total", active_only=False)

_CELL_SQL = (f"user_id IS NOT DISTINCT FROM {DEFAULT_CELL.user_id} "
             f"AND project_id IS NOT DISTINCT FROM {DEFAULT_CELL.project_id} "
             f"AND year IS NOT DISTINCT FROM {DEFAULT_CELL.year} "
             f"AND quarter IS NOT DISTINCT FROM '{DEFAULT_CELL.quarter}'")

DRILL_EXACT_SQL = f"""
SELECT 'total' AS metric, task_id FROM ({TASK_FACTS_SQL}) WHERE {_CELL_SQL}
UNION ALL
SELECT status AS metric, task_id FROM ({TASK_FACTS_SQL}) WHERE {_CELL_SQL}
"""

DRILL_CELLS_SQL = f"""
WITH f AS ({TASK_FACTS_SQL}),
r AS (SELECT request_id, user_id, project_id, year, quarter,
             CASE WHEN metric IN ('done', 'backlog', 'todo', 'in_progress') THEN metric
                  ELSE 'total' END AS metric
      FROM kpi_requests)
SELECT r.request_id, f.task_id FROM r JOIN f
  ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.project_id IS NOT DISTINCT FROM f.project_id
 AND r.year IS NOT DISTINCT FROM f.year AND r.quarter IS NOT DISTINCT FROM f.quarter
 AND (r.metric = 'total' OR r.metric = f.status)
"""

DRILL_CELLS_COMPAT_SQL = f"""
WITH t AS (SELECT * FROM ({_STAGE_INFO_SQL}) WHERE active),
r AS (SELECT request_id, user_id, project_id, CASE WHEN year <> 0 THEN year END AS year, quarter,
             CASE WHEN metric IN ('done', 'backlog', 'todo', 'in_progress') THEN metric
                  ELSE 'total' END AS metric
      FROM kpi_requests),
a AS (SELECT DISTINCT task_id, user_id FROM task_assignees)
SELECT r.request_id, t.task_id FROM r, t
WHERE (r.user_id IS NULL OR EXISTS (SELECT 1 FROM a WHERE a.task_id = t.task_id AND a.user_id = r.user_id))
  AND (r.project_id IS NULL OR t.project_id = r.project_id)
  AND (r.year IS NULL OR t.x_year = r.year OR {_arch_sql('r.year')})
  AND (r.quarter IS NULL OR t.x_quarter = r.quarter)
  AND CASE r.metric
        WHEN 'done' THEN {_metric_sql('done', 'r.year')}
        WHEN 'backlog' THEN {_metric_sql('backlog', 'r.year')}
        WHEN 'todo' THEN {_metric_sql('todo', 'r.year')}
        WHEN 'in_progress' THEN {_metric_sql('in_progress', 'r.year')}
        ELSE TRUE END
"""

DRILL_MODE_DIFF_SQL = f"""
WITH c AS (
  SELECT 'total' AS metric, task_id FROM ({DRILL_TOTAL_SQL})
  UNION ALL SELECT 'done', task_id FROM ({DRILL_DONE_SQL})
  UNION ALL SELECT 'backlog', task_id FROM ({DRILL_BACKLOG_SQL})
  UNION ALL SELECT 'todo', task_id FROM ({DRILL_TODO_SQL})
  UNION ALL SELECT 'in_progress', task_id FROM ({DRILL_IN_PROGRESS_SQL})),
e AS ({DRILL_EXACT_SQL})
SELECT metric, task_id, 'compat_only' AS side FROM (SELECT * FROM c EXCEPT SELECT * FROM e)
UNION ALL
SELECT metric, task_id, 'exact_only' AS side FROM (SELECT * FROM e EXCEPT SELECT * FROM c)
"""

TASKS_OF_USER_SQL = f"""
SELECT task_id, project_id, stage_id, active FROM tasks
WHERE task_id IN (SELECT task_id FROM task_assignees WHERE user_id = {DEFAULT_USER})
"""

TASKS_IN_STAGES_SQL = """
SELECT t.task_id, t.stage_id FROM tasks t JOIN stages s ON s.stage_id = t.stage_id
WHERE NOT COALESCE(s.is_closed, FALSE)
"""

UNASSIGNED_TASKS_SQL = f"""
SELECT DISTINCT task_id, project_id, status, active FROM ({TASK_FACTS_SQL})
WHERE user_id IS NULL AND task_id NOT IN (SELECT task_id FROM task_assignees)
"""

USER_OPEN_LOAD_SQL = f"""
WITH f AS (SELECT DISTINCT task_id, status, active FROM ({TASK_FACTS_SQL})),
a AS (SELECT DISTINCT task_id, user_id FROM task_assignees WHERE user_id IS NOT NULL)
SELECT a.user_id,
       CAST(count(*) FILTER (WHERE f.active AND f.status <> 'done') AS BIGINT) AS open_tasks,
       CAST(count(*) FILTER (WHERE f.active AND f.status = 'in_progress') AS BIGINT) AS in_progress_tasks
FROM a LEFT JOIN f ON f.task_id = a.task_id GROUP BY a.user_id
"""

STAGE_USAGE_SQL = """
SELECT t.stage_id, s.stage_name, CAST(count(*) AS BIGINT) AS task_count,
       CAST(count(*) FILTER (WHERE t.active) AS BIGINT) AS active_count
FROM tasks t LEFT JOIN stages s ON s.stage_id = t.stage_id
GROUP BY t.stage_id, s.stage_name
"""
