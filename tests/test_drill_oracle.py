"""Drill-down and task-list jobs match their reference SQL on the sample tables."""

import pytest

from taskpulse.plans import drilldowns as plans
from tests.conftest import assert_same_rows, duck_for, oracle

CASES = [
    ("drill_total", plans.DRILL_TOTAL_SQL),
    ("drill_done", plans.DRILL_DONE_SQL),
    ("drill_backlog", plans.DRILL_BACKLOG_SQL),
    ("drill_todo", plans.DRILL_TODO_SQL),
    ("drill_in_progress", plans.DRILL_IN_PROGRESS_SQL),
    ("drill_active", plans.DRILL_ACTIVE_SQL),
    ("drill_exact", plans.DRILL_EXACT_SQL),
    ("drill_cells", plans.DRILL_CELLS_SQL),
    ("drill_cells_compat", plans.DRILL_CELLS_COMPAT_SQL),
    ("kpi_row_tasks", plans.KPI_ROW_TASKS_SQL),
    ("drill_mode_diff", plans.DRILL_MODE_DIFF_SQL),
    ("tasks_of_user", plans.TASKS_OF_USER_SQL),
    ("tasks_in_stages", plans.TASKS_IN_STAGES_SQL),
    ("unassigned_tasks", plans.UNASSIGNED_TASKS_SQL),
    ("user_open_load", plans.USER_OPEN_LOAD_SQL),
    ("stage_usage", plans.STAGE_USAGE_SQL),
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


def test_exact_sizes_equal_cell_counts(spark, sf_small):
    from taskpulse.plans.kpi_reports import build_kpi
    from taskpulse.operators.drilldown import cell_condition
    cell = plans.DEFAULT_CELL
    sizes = {r["metric"]: r["count"] for r in
             plans.drill_exact(spark, sf_small).groupBy("metric").count().collect()}
    row = build_kpi(spark, sf_small).where(cell_condition(cell)).collect()
    counts = row[0].asDict() if row else {}
    for metric, column in [("total", "total_count"), ("done", "done_count"),
                           ("backlog", "backlog_count"), ("todo", "todo_count"),
                           ("in_progress", "inprogress_count")]:
        assert sizes.get(metric, 0) == counts.get(column, 0)
