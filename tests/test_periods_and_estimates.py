"""Period backfill, the free-form pivot and the approximate aggregates."""

import math

from pyspark.sql import functions as F

from taskpulse.plans import audit_jobs, kpi_reports, lifecycle_jobs as L
from tests.conftest import assert_same_rows, oracle


def test_task_periods(spark, sf_small, duck_small):
    df = L.task_periods(spark, sf_small)
    assert_same_rows(df, oracle(duck_small, L.TASK_PERIODS_SQL, df.columns))


def test_stored_periods_round_trip(spark, sf_small, duck_small):
    df = L.stored_periods(spark, sf_small)
    assert dict(df.dtypes)["x_quarter"] == "string"
    assert_same_rows(df, oracle(duck_small, L.STORED_PERIODS_SQL, df.columns))


def test_pivot_all_periods_covers_every_period(spark, sf_small):
    kpi = kpi_reports.build_kpi(spark, sf_small)
    wide = kpi_reports.kpi_pivot_all_periods(spark, sf_small)
    labels = {c[: -len("_total_count")] for c in wide.columns if c.endswith("_total_count")}
    want = {r[0] for r in kpi.select(F.concat(F.coalesce(F.col("year").cast("string"), F.lit("Undefined")), F.lit("_"),
                                              F.coalesce(F.concat(F.lit("Q"), "quarter"), F.lit("Undefined"))))
            .distinct().collect()}
    assert labels == want
    total = sum(v for r in wide.select([c for c in wide.columns if c.endswith("_total_count")]).collect()
                for v in r if v is not None)
    assert total == kpi.agg(F.sum("total_count")).first()[0]


def test_distinct_tasks_estimate_within_tolerance(spark, sf_small, duck_small):
    got = {(r.changed_by, r.year, r.quarter): (r.changes, r.tasks_touched)
           for r in L.distinct_tasks_approx(spark, sf_small).collect()}
    exact = duck_small.execute("""
        SELECT changed_by, CAST(year(changed_at) AS INTEGER), CAST(quarter(changed_at) AS VARCHAR),
               count(DISTINCT change_id), count(DISTINCT task_id)
        FROM task_changes GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for by, y, q, changes, tasks in exact:
        g_changes, g_tasks = got[(by, y, q)]
        assert g_changes == changes
        assert g_tasks <= g_changes
        assert abs(g_tasks - tasks) <= 0.05 * tasks


def test_cycle_time_quantile_ranks(spark, sf_small, duck_small):
    got = {(r.project_id, r.done_year): r for r in audit_jobs.cycle_time_quantiles(spark, sf_small).collect()}
    values = duck_small.execute("""
        SELECT project_id, CAST(year(done_date) AS INTEGER),
               list(date_diff('microsecond', create_date, done_date) / 3.6e9)
        FROM tasks WHERE create_date IS NOT NULL AND done_date IS NOT NULL AND done_date >= create_date
        GROUP BY ALL""").fetchall()
    assert len(got) == len(values)
    for project, year, hours in values:
        hours = sorted(hours)
        row = got[(project, year)]
        n = len(hours)
        assert row.n_tasks == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, h in enumerate(hours) if abs(h - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
