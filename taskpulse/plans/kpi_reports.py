"""Jobs that build the task KPI and the reports read from it.

Each job takes a session and the location of the work-tracking tables and
returns a DataFrame.  Jobs that publish a table write it under the session's
shared folder and return the rows read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskpulse import schemas
from taskpulse.operators import facts as facts_ops, kpi as kpi_ops, stages as stage_ops
from taskpulse.sources import load_tables, read_written, new_location, write_table

# Years shown across the default assignee pivot, and the single year of the
# assignee-and-project pivot.
PIVOT_YEARS = (2024, 2025)
PROJECT_PIVOT_YEARS = (2025,)


def build_facts(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return facts_ops.task_facts(t.tasks, t.stages, t.task_assignees)


def build_kpi(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.task_kpi(build_facts(spark, location))


def task_facts(spark: SparkSession, location: str) -> DataFrame:
    """One row per task and distinct assignee with reporting year, quarter and status."""
    return build_facts(spark, location)


def task_kpi(spark: SparkSession, location: str, view_name: str = "task_kpi") -> DataFrame:
    """Publish the KPI: write it as a table, replacing the last one, and register it as a view."""
    path = write_table(build_kpi(spark, location), new_location(spark, "task_kpi"))
    kpi = read_written(spark, path, schemas.KPI)
    kpi.createOrReplaceTempView(view_name)
    return kpi


def stage_classify(spark: SparkSession, location: str) -> DataFrame:
    """Every stage with its name year, archive year, closed and done flags and status."""
    stages = load_tables(spark, location).stages
    return stage_ops.classify_stages(stages).drop("norm")


def kpi_group_by(spark: SparkSession, location: str) -> DataFrame:
    """The KPI regrouped by assignee, the report's default grouping."""
    return kpi_ops.regroup(build_kpi(spark, location), ["user_id"])


def kpi_by_project(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.regroup(build_kpi(spark, location), ["project_id"])


def kpi_by_period(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.regroup(build_kpi(spark, location), ["year", "quarter"])


def kpi_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Whole reporting years compared."""
    return kpi_ops.regroup(build_kpi(spark, location), ["year"])


def kpi_by_quarter(spark: SparkSession, location: str) -> DataFrame:
    """The seasons of the work: each quarter over all years."""
    return kpi_ops.regroup(build_kpi(spark, location), ["quarter"])


def kpi_by_user_year(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.regroup(build_kpi(spark, location), ["user_id", "year"])


def kpi_row_id(spark: SparkSession, location: str) -> DataFrame:
    """KPI rows numbered 1..n in key order, NULLs first, identical on every rerun."""
    return kpi_ops.with_row_id(build_kpi(spark, location))


def kpi_list(spark: SparkSession, location: str) -> DataFrame:
    """The labelled KPI list, written as a report table."""
    t = load_tables(spark, location)
    report = kpi_ops.kpi_list(build_kpi(spark, location), t.users, t.projects)
    path = write_table(report, new_location(spark, "kpi_list"))
    return spark.read.parquet(path).select(*report.columns)


def kpi_pivot(spark: SparkSession, location: str, years=PIVOT_YEARS) -> DataFrame:
    """Assignees down, the periods of the given years across, total and done counts."""
    periods = kpi_ops.periods_of_years(years)
    table = kpi_ops.pivot(build_kpi(spark, location), ["user_id"], periods=periods)
    path = write_table(table, new_location(spark, "kpi_pivot"))
    return spark.read.parquet(path).select(*table.columns)


def kpi_pivot_project(spark: SparkSession, location: str, years=PROJECT_PIVOT_YEARS) -> DataFrame:
    periods = kpi_ops.periods_of_years(years)
    return kpi_ops.pivot(build_kpi(spark, location), ["user_id", "project_id"], periods=periods)


def kpi_pivot_all_periods(spark: SparkSession, location: str) -> DataFrame:
    """Assignees down, one column pair per reporting period present in the data."""
    return kpi_ops.pivot(build_kpi(spark, location), ["user_id"])


def kpi_pivot_totals(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.pivot_totals(build_kpi(spark, location))


def kpi_chart_series(spark: SparkSession, location: str) -> DataFrame:
    return kpi_ops.chart_series(build_kpi(spark, location))


def kpi_search(spark: SparkSession, location: str, users=(1, 2), years=(2024, 2025),
               quarters=("1", "4"), projects=None) -> DataFrame:
    return kpi_ops.search(build_kpi(spark, location), users=users, projects=projects,
                          years=years, quarters=quarters)


def kpi_search_by_name(spark: SparkSession, location: str, user_text: str = "manager",
                       project_text: str = "genel") -> DataFrame:
    t = load_tables(spark, location)
    return kpi_ops.search_by_name(build_kpi(spark, location), t.users, t.projects,
                                  user_text, project_text)


def kpi_this_year(spark: SparkSession, location: str, today=dt.date(2025, 6, 15)) -> DataFrame:
    return kpi_ops.this_year(build_kpi(spark, location), today)


def project_distinct_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Distinct tasks per project and period, each task counted once."""
    t = load_tables(spark, location)
    periods = facts_ops.with_reporting_period(t.tasks, t.stages)
    return kpi_ops.project_distinct_tasks(periods, t.task_assignees)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names.  Tests compare each job above with the query of its name.

STAGE_CLASSIFY_SQL = r"""
SELECT stage_id, stage_name,
       CAST(NULLIF(regexp_extract(stage_name, '[12][0-9]{3}'), '') AS INTEGER) AS stage_year,
       CAST(NULLIF(regexp_extract(lower(replace(stage_name, 'İ', 'i')),
                   '([12][0-9]{3})[\t\n\x0B\f\r ]*ar[sş]iv', 1), '') AS INTEGER) AS archive_year,
       archive_year IS NOT NULL AS is_archive,
       COALESCE(is_closed, FALSE) AS closed,
       archive_year IS NOT NULL OR COALESCE(is_closed, FALSE) AS is_done,
       CASE WHEN archive_year IS NOT NULL OR COALESCE(is_closed, FALSE) THEN 'done'
            WHEN starts_with(lower(replace(stage_name, 'İ', 'i')), 'backlog') THEN 'backlog'
            WHEN starts_with(lower(replace(stage_name, 'İ', 'i')), 'to do') THEN 'todo'
            ELSE 'in_progress' END AS status
FROM stages
"""

def facts_sql(tasks: str = "tasks") -> str:
    """Fact-row SQL over any relation shaped like ``tasks``."""
    return f"""
WITH st AS ({STAGE_CLASSIFY_SQL}),
t AS (
  SELECT t.task_id, t.project_id, t.stage_id, t.active,
         COALESCE(st.stage_year, t.x_year,
                  CAST(year(COALESCE(t.done_date, t.create_date)) AS INTEGER)) AS year,
         CASE WHEN st.is_archive THEN NULL
              ELSE COALESCE(t.x_quarter,
                            CAST(quarter(COALESCE(t.done_date, t.create_date)) AS VARCHAR)) END AS quarter,
         COALESCE(st.status, 'in_progress') AS status,
         COALESCE(st.is_done, FALSE) AS is_done
  FROM {tasks} t LEFT JOIN st ON st.stage_id = t.stage_id
),
a AS (SELECT DISTINCT task_id, user_id FROM task_assignees)
SELECT t.task_id, a.user_id, t.project_id, t.stage_id, t.year, t.quarter, t.status,
       t.is_done, t.active
FROM t LEFT JOIN a ON a.task_id = t.task_id
"""


def kpi_sql(tasks: str = "tasks") -> str:
    """KPI SQL over any relation shaped like ``tasks``."""
    return f"""
WITH f AS ({facts_sql(tasks)}),
c AS (
  SELECT user_id, project_id, year, quarter,
         CAST(count(*) FILTER (WHERE status = 'backlog') AS BIGINT) AS backlog_count,
         CAST(count(*) FILTER (WHERE status = 'todo') AS BIGINT) AS todo_count,
         CAST(count(*) FILTER (WHERE status = 'in_progress') AS BIGINT) AS inprogress_count,
         CAST(count(*) FILTER (WHERE status = 'done') AS BIGINT) AS done_count,
         CAST(count(*) AS BIGINT) AS total_count
  FROM f GROUP BY ALL
)
SELECT *, CAST(done_count AS DOUBLE) / CAST(total_count AS DOUBLE) * 100 AS done_pct FROM c
"""


TASK_FACTS_SQL = facts_sql()
TASK_KPI_SQL = kpi_sql()


def _regroup_sql(keys: str) -> str:
    return f"""
WITH k AS ({TASK_KPI_SQL}),
c AS (
  SELECT {keys}, CAST(sum(backlog_count) AS BIGINT) AS backlog_count,
         CAST(sum(todo_count) AS BIGINT) AS todo_count,
         CAST(sum(inprogress_count) AS BIGINT) AS inprogress_count,
         CAST(sum(done_count) AS BIGINT) AS done_count,
         CAST(sum(total_count) AS BIGINT) AS total_count
  FROM k GROUP BY {keys}
)
SELECT *, CAST(done_count AS DOUBLE) / CAST(total_count AS DOUBLE) * 100 AS done_pct FROM c
"""


KPI_GROUP_BY_SQL = _regroup_sql("user_id")
KPI_BY_PROJECT_SQL = _regroup_sql("project_id")
KPI_BY_PERIOD_SQL = _regroup_sql("year, quarter")
KPI_BY_YEAR_SQL = _regroup_sql("year")
KPI_BY_QUARTER_SQL = _regroup_sql("quarter")
KPI_BY_USER_YEAR_SQL = _regroup_sql("user_id, year")

KPI_ROW_ID_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, project_id NULLS FIRST,
                                  year NULLS FIRST, quarter NULLS FIRST) AS BIGINT) AS row_id
FROM ({TASK_KPI_SQL})
"""

KPI_LIST_SQL = f"""
SELECT k.user_id,
       CASE WHEN k.user_id IS NULL THEN 'Undefined' ELSE u.user_name END AS user_name,
       k.project_id,
       CASE WHEN k.project_id IS NULL THEN 'Undefined' ELSE p.project_name END AS project_name,
       k.year, k.quarter, COALESCE('Q' || k.quarter, 'Undefined') AS quarter_label,
       k.total_count, k.done_count, k.backlog_count, k.todo_count, k.inprogress_count,
       round(k.done_pct, 2) AS done_pct
FROM ({TASK_KPI_SQL}) k
LEFT JOIN users u ON u.user_id = k.user_id
LEFT JOIN projects p ON p.project_id = k.project_id
"""

KPI_PIVOT_TOTALS_SQL = f"""
WITH k AS ({TASK_KPI_SQL}),
c AS (
  SELECT user_id, project_id, year, quarter,
         CAST(grouping(user_id, project_id, year, quarter) AS INTEGER) AS gid,
         CAST(sum(backlog_count) AS BIGINT) AS backlog_count,
         CAST(sum(todo_count) AS BIGINT) AS todo_count,
         CAST(sum(inprogress_count) AS BIGINT) AS inprogress_count,
         CAST(sum(done_count) AS BIGINT) AS done_count,
         CAST(sum(total_count) AS BIGINT) AS total_count
  FROM k GROUP BY ROLLUP (user_id, project_id), ROLLUP (year, quarter)
)
SELECT *, CAST(done_count AS DOUBLE) / CAST(total_count AS DOUBLE) * 100 AS done_pct FROM c
"""

KPI_CHART_SERIES_SQL = f"""
WITH s AS (
  SELECT user_id, year, quarter,
         CAST(sum(done_count) AS BIGINT) AS done_count,
         CAST(sum(inprogress_count) AS BIGINT) AS inprogress_count,
         CAST(sum(todo_count) AS BIGINT) AS todo_count,
         CAST(sum(backlog_count) AS BIGINT) AS backlog_count
  FROM ({TASK_KPI_SQL}) GROUP BY user_id, year, quarter
)
SELECT user_id, year, quarter, measure, value FROM s
UNPIVOT (value FOR measure IN (done_count, inprogress_count, todo_count, backlog_count))
"""

KPI_SEARCH_SQL = f"""
SELECT * FROM ({TASK_KPI_SQL})
WHERE user_id IN (1, 2) AND year IN (2024, 2025) AND quarter IN ('1', '4')
"""

KPI_SEARCH_BY_NAME_SQL = f"""
SELECT k.* FROM ({TASK_KPI_SQL}) k
WHERE k.user_id IN (SELECT user_id FROM users
                    WHERE contains(lower(replace(user_name, 'İ', 'i')), 'manager'))
  AND k.project_id IN (SELECT project_id FROM projects
                       WHERE contains(lower(replace(project_name, 'İ', 'i')), 'genel'))
"""

KPI_THIS_YEAR_SQL = f"SELECT * FROM ({TASK_KPI_SQL}) WHERE year = 2025"

PROJECT_DISTINCT_TASKS_SQL = f"""
WITH f AS ({TASK_FACTS_SQL}),
t AS (SELECT DISTINCT task_id, project_id, year, quarter, status FROM f),
a AS (SELECT DISTINCT task_id FROM task_assignees)
SELECT t.project_id, t.year, t.quarter, CAST(count(*) AS BIGINT) AS task_count,
       CAST(count(*) FILTER (WHERE t.status = 'done') AS BIGINT) AS done_task_count,
       CAST(count(a.task_id) AS BIGINT) AS assigned_task_count
FROM t LEFT JOIN a ON a.task_id = t.task_id
GROUP BY ALL
"""


def _pivot_sql(rows: str, years) -> str:
    cells = []
    for label in kpi_ops.periods_of_years(years):
        year, quarter = label.split("_")
        cond = (f"year = {year} AND quarter IS NULL" if quarter == "Undefined"
                else f"year = {year} AND quarter = '{quarter[1:]}'")
        for m in ("total_count", "done_count"):
            cells.append(f'CAST(sum({m}) FILTER (WHERE {cond}) AS BIGINT) AS "{label}_{m}"')
    return f"SELECT {rows}, {', '.join(cells)} FROM ({TASK_KPI_SQL}) GROUP BY {rows}"


KPI_PIVOT_SQL = _pivot_sql("user_id", PIVOT_YEARS)
KPI_PIVOT_PROJECT_SQL = _pivot_sql("user_id, project_id", PROJECT_PIVOT_YEARS)
