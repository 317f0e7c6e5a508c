"""Data-quality audits run before reporting on the work-tracking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.operators import audits
from taskpulse.sources import load_tables


def period_override_audit(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose reporting year is taken from a year in their stage name."""
    t = load_tables(spark, location)
    return audits.period_override_audit(t.tasks, t.stages)


def missing_done_date_audit(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose completion date contradicts their stage's closed flag."""
    t = load_tables(spark, location)
    return audits.missing_done_date_audit(t.tasks, t.stages)


def reference_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Dangling ids between the tables, one row per checked column."""
    return audits.reference_integrity_audit(load_tables(spark, location))


def cycle_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of cycle hours per project and completion year."""
    return audits.cycle_time_quantiles(load_tables(spark, location).tasks)


# Reference SQL (DuckDB dialect).

PERIOD_OVERRIDE_AUDIT_SQL = """
WITH j AS (
  SELECT t.task_id, t.stage_id, s.stage_name,
         COALESCE(t.x_year, CAST(year(COALESCE(t.done_date, t.create_date)) AS INTEGER)) AS stored_year,
         CAST(NULLIF(regexp_extract(s.stage_name, '[12][0-9]{3}'), '') AS INTEGER) AS report_year
  FROM tasks t JOIN stages s ON s.stage_id = t.stage_id)
SELECT * FROM j WHERE report_year IS NOT NULL AND report_year IS DISTINCT FROM stored_year
"""

MISSING_DONE_DATE_AUDIT_SQL = """
WITH j AS (
  SELECT t.task_id, t.stage_id, t.done_date, COALESCE(s.is_closed, FALSE) AS closed
  FROM tasks t LEFT JOIN stages s ON s.stage_id = t.stage_id)
SELECT task_id, stage_id, done_date,
       CASE WHEN closed THEN 'closed_without_date' ELSE 'open_with_date' END AS issue
FROM j WHERE (closed AND done_date IS NULL) OR (NOT closed AND done_date IS NOT NULL)
"""


def _dangling_sql(check: str, source: str, column: str, target: str, target_column: str) -> str:
    return f"""
SELECT '{check}' AS "check", CAST(count(*) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT {column}) AS BIGINT) AS dangling_values
FROM {source} WHERE {column} IS NOT NULL
  AND {column} NOT IN (SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL)"""


REFERENCE_INTEGRITY_AUDIT_SQL = " UNION ALL ".join([
    _dangling_sql("tasks.stage_id", "tasks", "stage_id", "stages", "stage_id"),
    _dangling_sql("tasks.project_id", "tasks", "project_id", "projects", "project_id"),
    _dangling_sql("task_assignees.task_id", "task_assignees", "task_id", "tasks", "task_id"),
    _dangling_sql("task_assignees.user_id", "task_assignees", "user_id", "users", "user_id"),
    _dangling_sql("task_changes.stage_id", "task_changes", "stage_id", "stages", "stage_id"),
    _dangling_sql("task_changes.project_id", "task_changes", "project_id", "projects", "project_id"),
    _dangling_sql("task_changes.changed_by", "task_changes", "changed_by", "users", "user_id"),
    _dangling_sql("task_copies.task_id", "task_copies", "task_id", "tasks", "task_id"),
    _dangling_sql("kpi_requests.user_id", "kpi_requests", "user_id", "users", "user_id"),
    _dangling_sql("kpi_requests.project_id", "kpi_requests", "project_id", "projects", "project_id"),
])
