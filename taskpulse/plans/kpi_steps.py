"""The KPI pipeline step by step: each job returns one intermediate result.

Useful to inspect why a task lands in a given cell: how its stage was read,
which year and quarter it reports under, and which rows the joins produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.functions import metrics
from taskpulse.operators import facts as facts_ops, kpi as kpi_ops, stages as stage_ops
from taskpulse.plans.kpi_reports import STAGE_CLASSIFY_SQL, TASK_FACTS_SQL, TASK_KPI_SQL, build_kpi
from taskpulse.sources import load_tables


def task_scan(spark: SparkSession, location: str) -> DataFrame:
    """The task snapshot as read with its declared schema, unfiltered."""
    return load_tables(spark, location).tasks


def kpi_view(spark: SparkSession, location: str, view_name: str = "task_kpi_view") -> DataFrame:
    """The KPI registered as a temporary view and read back through SQL."""
    build_kpi(spark, location).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT * FROM {view_name}")


def _classified(spark, location) -> DataFrame:
    return stage_ops.classify_stages(load_tables(spark, location).stages)


def stage_closed(spark: SparkSession, location: str) -> DataFrame:
    """Closed flag per stage as task updates use it (``is_closed``, else ``fold``)."""
    stages = load_tables(spark, location).stages
    return stages.select("stage_id", stage_ops.closed_flag(stages).alias("closed"))


def stage_year(spark: SparkSession, location: str) -> DataFrame:
    return _classified(spark, location).select("stage_id", "stage_name", "stage_year")


def stage_archive(spark: SparkSession, location: str) -> DataFrame:
    return _classified(spark, location).select("stage_id", "stage_name", "archive_year", "is_archive")


def stage_done(spark: SparkSession, location: str) -> DataFrame:
    return _classified(spark, location).select("stage_id", "is_done")


def _periods(spark, location) -> DataFrame:
    t = load_tables(spark, location)
    return facts_ops.with_reporting_period(t.tasks, t.stages)


def report_year(spark: SparkSession, location: str) -> DataFrame:
    """Each task's reporting year: stage-name year, else stored year, else year of its dates."""
    return _periods(spark, location).select("task_id", "year")


def report_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Each task's reporting quarter: NULL in an archive stage, else stored, else from its dates."""
    return _periods(spark, location).select("task_id", "quarter")


def task_status(spark: SparkSession, location: str) -> DataFrame:
    return _periods(spark, location).select("task_id", "stage_id", "status")


def task_stage_join(spark: SparkSession, location: str) -> DataFrame:
    """Tasks with their stage's attributes; tasks without a known stage keep NULLs."""
    t = load_tables(spark, location)
    st = _classified(spark, location).drop("norm")
    return (t.tasks.select("task_id", "project_id", "stage_id").join(st, "stage_id", "left")
            .select("task_id", "project_id", "stage_id", "stage_name", "closed", "is_done", "status"))


def task_assignee_join(spark: SparkSession, location: str) -> DataFrame:
    """One row per task and distinct assignee; an unassigned task gets one NULL-user row."""
    t = load_tables(spark, location)
    return (t.tasks.select("task_id")
            .join(facts_ops.distinct_assignees(t.task_assignees), "task_id", "left")
            .select("task_id", "user_id"))


def kpi_labels(spark: SparkSession, location: str) -> DataFrame:
    """KPI rows with user and project names and the quarter label, percentage unrounded."""
    t = load_tables(spark, location)
    listed = kpi_ops.kpi_list(build_kpi(spark, location), t.users, t.projects)
    return listed.withColumn("done_pct", metrics.done_pct())


def done_pct(spark: SparkSession, location: str) -> DataFrame:
    """Per KPI cell: done and total counts and the completion percentage."""
    return build_kpi(spark, location).select(*kpi_ops.KPI_KEYS, "done_count", "total_count", "done_pct")


# Reference SQL (DuckDB dialect).

TASK_SCAN_SQL = "SELECT * FROM tasks"
KPI_VIEW_SQL = TASK_KPI_SQL
STAGE_CLOSED_SQL = "SELECT stage_id, COALESCE(is_closed, FALSE) AS closed FROM stages"
STAGE_YEAR_SQL = f"SELECT stage_id, stage_name, stage_year FROM ({STAGE_CLASSIFY_SQL})"
STAGE_ARCHIVE_SQL = f"SELECT stage_id, stage_name, archive_year, is_archive FROM ({STAGE_CLASSIFY_SQL})"
STAGE_DONE_SQL = f"SELECT stage_id, is_done FROM ({STAGE_CLASSIFY_SQL})"
REPORT_YEAR_SQL = f"SELECT DISTINCT task_id, year FROM ({TASK_FACTS_SQL})"
REPORT_QUARTER_SQL = f"SELECT DISTINCT task_id, quarter FROM ({TASK_FACTS_SQL})"
TASK_STATUS_SQL = f"SELECT DISTINCT task_id, stage_id, status FROM ({TASK_FACTS_SQL})"
TASK_STAGE_JOIN_SQL = f"""
SELECT t.task_id, t.project_id, t.stage_id, s.stage_name, s.closed, s.is_done, s.status
FROM tasks t LEFT JOIN ({STAGE_CLASSIFY_SQL}) s ON s.stage_id = t.stage_id
"""
TASK_ASSIGNEE_JOIN_SQL = f"SELECT task_id, user_id FROM ({TASK_FACTS_SQL})"
KPI_LABELS_SQL = f"""
SELECT k.user_id,
       CASE WHEN k.user_id IS NULL THEN 'Undefined' ELSE u.user_name END AS user_name,
       k.project_id,
       CASE WHEN k.project_id IS NULL THEN 'Undefined' ELSE p.project_name END AS project_name,
       k.year, k.quarter, COALESCE('Q' || k.quarter, 'Undefined') AS quarter_label,
       k.total_count, k.done_count, k.backlog_count, k.todo_count, k.inprogress_count, k.done_pct
FROM ({TASK_KPI_SQL}) k
LEFT JOIN users u ON u.user_id = k.user_id
LEFT JOIN projects p ON p.project_id = k.project_id
"""
DONE_PCT_SQL = f"SELECT user_id, project_id, year, quarter, done_count, total_count, done_pct FROM ({TASK_KPI_SQL})"
