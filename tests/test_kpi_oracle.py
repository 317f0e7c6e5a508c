"""Each KPI report job matches its reference SQL run by DuckDB on the sample tables."""

import pytest

from taskpulse.plans import kpi_reports as plans
from tests.conftest import assert_same_rows, duck_for, oracle

CASES = [
    ("stage_classify", plans.STAGE_CLASSIFY_SQL),
    ("task_facts", plans.TASK_FACTS_SQL),
    ("task_kpi", plans.TASK_KPI_SQL),
    ("kpi_group_by", plans.KPI_GROUP_BY_SQL),
    ("kpi_by_project", plans.KPI_BY_PROJECT_SQL),
    ("kpi_by_period", plans.KPI_BY_PERIOD_SQL),
    ("kpi_by_year", plans.KPI_BY_YEAR_SQL),
    ("kpi_by_quarter", plans.KPI_BY_QUARTER_SQL),
    ("kpi_by_user_year", plans.KPI_BY_USER_YEAR_SQL),
    ("kpi_row_id", plans.KPI_ROW_ID_SQL),
    ("kpi_list", plans.KPI_LIST_SQL),
    ("kpi_pivot", plans.KPI_PIVOT_SQL),
    ("kpi_pivot_project", plans.KPI_PIVOT_PROJECT_SQL),
    ("kpi_pivot_totals", plans.KPI_PIVOT_TOTALS_SQL),
    ("kpi_chart_series", plans.KPI_CHART_SERIES_SQL),
    ("kpi_search", plans.KPI_SEARCH_SQL),
    ("kpi_search_by_name", plans.KPI_SEARCH_BY_NAME_SQL),
    ("kpi_this_year", plans.KPI_THIS_YEAR_SQL),
    ("project_distinct_tasks", plans.PROJECT_DISTINCT_TASKS_SQL),
]


_ODD = {}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, sql):
    df = getattr(plans, name)(spark, sf_small)
    assert_same_rows(df, oracle(duck_small, sql, df.columns))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name, sql):
    if "con" not in _ODD:
        _ODD["con"] = duck_for(odd_dir)
    df = getattr(plans, name)(spark, odd_dir)
    assert_same_rows(df, oracle(_ODD["con"], sql, df.columns))


def test_kpi_sample_invariants(spark, sf_small):
    from pyspark.sql import functions as F
    kpi = plans.build_kpi(spark, sf_small)
    bad = kpi.where(F.col("backlog_count") + F.col("todo_count") + F.col("inprogress_count")
                    + F.col("done_count") != F.col("total_count")).count()
    assert bad == 0
