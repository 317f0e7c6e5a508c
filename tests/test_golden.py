"""Hand-built tables with hand-derived expected results.

All rows here are made up for the test: 18 stages that exercise the name
rules, 19 tasks, two users and two projects, and an 18-change log.  The
expected KPI, drill-down lists and completion dates were worked out by hand
from the rules, independently of the code and of the reference SQL.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse import schemas
from taskpulse.operators import drilldown, facts as facts_ops, kpi as kpi_ops, lifecycle
from taskpulse.operators.drilldown import Cell
from taskpulse.operators.replay import replay_log


def d(text):
    return dt.datetime.fromisoformat(text)


STAGES = [
    (1, "Backlog", False, False), (2, "To Do", False, False), (3, "In Progress", False, False),
    (4, "Done", True, True), (5, "Cancelled", True, True), (6, "1998 Arşiv", True, True),
    (7, "1999 ARSIV", False, False), (8, "1998arşiv", False, False), (9, "Sprint 1999", False, False),
    (10, "Product Backlog", False, False), (11, "Backlog 1998 Arşiv", False, False),
    (12, "1997-1998 Arşiv", False, False), (13, "Review", None, True), (14, "TODO", False, False),
    (15, "to do later", False, False), (16, "Ticket 31234", False, False), (17, "1999 ARŞİV", False, False),
    (18, "Backlog dropped", True, False),
]

# (stage_id, stage_year, archive_year, status)
EXPECTED_STAGES = [
    (1, None, None, "backlog"), (2, None, None, "todo"), (3, None, None, "in_progress"),
    (4, None, None, "done"), (5, None, None, "done"), (6, 1998, 1998, "done"), (7, 1999, 1999, "done"),
    (8, 1998, 1998, "done"), (9, 1999, None, "in_progress"), (10, None, None, "in_progress"),
    (11, 1998, 1998, "done"), (12, 1997, 1998, "done"), (13, None, None, "in_progress"),
    (14, None, None, "in_progress"), (15, None, None, "todo"), (16, 1234, None, "in_progress"),
    (17, 1999, 1999, "done"), (18, None, None, "done"),
]

# (task_id, project_id, stage_id, create_date, done_date, active, assignees)
TASKS = [
    (1, 10, 1, "2000-01-15", None, True, [1]), (2, 10, 2, "2000-02-01", None, True, [1]),
    (3, 10, 3, "2000-03-31 23:59:59", None, True, [1, 2]), (4, 10, 4, "1999-12-20", "2000-01-05", True, [1, 2]),
    (5, 10, 10, "2000-02-10", None, True, [1]), (6, 10, None, "2000-02-29", None, True, [1]),
    (7, 10, 5, "2000-03-01", None, False, [1]), (8, 10, 6, "2000-01-10", "2000-02-02", True, [1]),
    (9, 10, 8, "2000-05-05", None, True, [1]), (10, 10, 11, "1998-07-01", None, True, [1]),
    (11, 20, 9, "2000-04-01", None, True, [2]), (12, 20, 12, "2000-08-01", None, True, [2]),
    (13, 10, 13, "2000-01-20", None, True, []), (14, None, 14, "2000-10-01", None, True, [2]),
    (15, 20, 16, "2000-12-31 23:59:59", None, True, [2]), (16, 20, 17, "2000-06-01", None, True, [2]),
    (17, 20, 7, "1999-03-03", None, True, [2]), (18, 20, 15, "2000-07-01", None, True, [1]),
    (19, 20, 18, "2000-06-30", "2000-09-30", True, [1]),
]

# (user, project, year, quarter, backlog, todo, in progress, done, total)
EXPECTED_KPI = [
    (1, 10, 1998, None, 0, 0, 0, 3, 3), (1, 10, 2000, "1", 1, 1, 3, 2, 7),
    (1, 20, 2000, "3", 0, 1, 0, 1, 2), (2, 10, 2000, "1", 0, 0, 1, 1, 2),
    (2, 20, 1234, "4", 0, 0, 1, 0, 1), (2, 20, 1997, None, 0, 0, 0, 1, 1),
    (2, 20, 1999, "2", 0, 0, 1, 0, 1), (2, 20, 1999, None, 0, 0, 0, 2, 2),
    (2, None, 2000, "4", 0, 0, 1, 0, 1), (None, 10, 2000, "1", 0, 0, 1, 0, 1),
]

# (cell, metric, compat task ids, exact task ids)
EXPECTED_DRILLS = [
    (Cell(1, 10, 2000, "1"), "total", {1, 2, 3, 4, 5, 6, 8}, {1, 2, 3, 4, 5, 6, 7}),
    (Cell(1, 10, 2000, "1"), "done", {4, 8}, {4, 7}),
    (Cell(1, 10, 2000, "1"), "backlog", {1, 5}, {1}),
    (Cell(1, 10, 2000, "1"), "todo", {2}, {2}),
    (Cell(1, 10, 2000, "1"), "in_progress", {3}, {3, 5, 6}),
    (Cell(1, 10, 1998, None), "done", {8, 10}, {8, 9, 10}),
    (Cell(1, 10, 1998, None), "backlog", {10}, set()),
    (Cell(2, 20, 1999, "2"), "total", {16}, {11}),
    (Cell(2, 20, 1997, None), "total", set(), {12}),
    (Cell(None, 10, 2000, "1"), "total", {1, 2, 3, 4, 5, 6, 8, 13}, {13}),
    (Cell(1, 10, None, None), "done", {4, 8, 10}, set()),
    (Cell(1, 10, None, None), "in_progress", {3, 9}, set()),
]

# (task_id, seq, changed_at, op, stage_id or "-", done_date or "-", expected done_date)
CHANGES = [
    (1, 1, "2000-01-10", "create", 1, "-", None), (1, 2, "2000-03-20", "write", 4, "-", "2000-03-20"),
    (1, 3, "2000-04-02", "write", 5, "-", "2000-03-20"), (1, 4, "2000-05-01", "write", 3, "-", None),
    (1, 5, "2000-07-07", "write", 4, "-", "2000-07-07"), (2, 1, "2000-02-01", "create", 4, "-", "2000-02-01"),
    (2, 2, "2000-02-05", "write", "-", "-", "2000-02-01"), (2, 3, "2000-02-09", "write", 7, "-", None),
    (3, 1, "2000-02-01", "create", 4, "1999-11-11", "1999-11-11"), (3, 2, "2000-02-02", "write", None, "-", None),
    (4, 1, "2000-03-01", "create", 4, None, None), (4, 2, "2000-04-01", "write", 4, "-", "2000-04-01"),
    (4, 3, "2000-10-01", "write", 5, None, "2000-10-01"), (5, 1, "2000-03-01", "create", 1, "2000-01-01", "2000-01-01"),
    (5, 2, "2000-06-01", "write", 4, "-", "2000-01-01"), (5, 3, "2000-06-02", "write", "-", "2000-05-05", "2000-05-05"),
    (5, 4, "2000-06-03", "write", 3, "2000-05-06", None), (6, 1, "2000-08-01", "create", "-", "-", None),
]
EXPECTED_PERIODS = {1: (2000, "3"), 6: (2000, "3"), 2: (2000, "1"), 3: (2000, "1"), 5: (2000, "1"), 4: (2000, "4")}


@pytest.fixture(scope="module")
def tables(spark):
    stages = spark.createDataFrame([(i, n, None, c, f, None) for i, n, c, f in STAGES], schemas.STAGES)
    rows = [(t, p, s, None, d(c), None, d(x) if x else None, a, None, None) for t, p, s, c, x, a, _ in TASKS]
    tasks = lifecycle.with_periods(spark.createDataFrame(rows, schemas.TASKS))
    assignees = spark.createDataFrame([(t, u) for t, *_, users in TASKS for u in users], schemas.TASK_ASSIGNEES)
    return stages, tasks, assignees


def test_stage_classification(spark, tables):
    from taskpulse.operators.stages import classify_stages
    stages, _, _ = tables
    got = {tuple(r) for r in classify_stages(stages).select("stage_id", "stage_year", "archive_year", "status").collect()}
    assert got == set(EXPECTED_STAGES)


def test_kpi(spark, tables):
    stages, tasks, assignees = tables
    kpi = kpi_ops.task_kpi(facts_ops.task_facts(tasks, stages, assignees))
    got = {tuple(r) for r in kpi.drop("done_pct").collect()}
    assert got == set(EXPECTED_KPI)
    assert kpi.agg(F.sum("total_count")).first()[0] == 21


@pytest.mark.parametrize("cell,metric,compat,exact", EXPECTED_DRILLS)
def test_drill_down(spark, tables, cell, metric, compat, exact):
    stages, tasks, assignees = tables
    got_compat = {r.task_id for r in drilldown.drill_compat(tasks, stages, assignees, cell, metric).collect()}
    assert got_compat == compat
    facts = facts_ops.task_facts(tasks, stages, assignees)
    got_exact = {r.task_id for r in drilldown.drill_exact(facts, cell).where(F.col("metric") == metric).collect()}
    assert got_exact == exact


def test_lifecycle_log(spark, tables):
    stages, _, _ = tables
    rows = []
    for task, seq, at, op, stage, done, _ in CHANGES:
        rows.append((task * 100 + seq, task, d(at), d(at), op, 1,
                     stage != "-", None if stage in ("-", None) else stage,
                     done != "-", None if done in ("-", None) else d(done),
                     False, None, False, None))
    changes = spark.createDataFrame(rows, schemas.TASK_CHANGES)
    replay = replay_log(changes, stages)
    got = {r.change_id: r.done_date for r in replay.history().collect()}
    for task, seq, _, _, _, _, expected in CHANGES:
        assert got[task * 100 + seq] == (d(expected) if expected else None), (task, seq)
    periods = {r.task_id: (r.x_year, r.x_quarter) for r in replay.final_state().collect()}
    assert periods == EXPECTED_PERIODS
