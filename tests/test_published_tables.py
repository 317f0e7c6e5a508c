"""Published tables keep their earlier versions, appends add up, and streams resume."""

import datetime as dt
import os
import shutil

import pytest

from taskpulse.operators.kpi import with_row_id
from taskpulse.plans import audit_jobs, drilldowns, kpi_reports, lifecycle_jobs
from taskpulse.sources import load_tables


@pytest.mark.parametrize("job", [kpi_reports.task_kpi, kpi_reports.kpi_list, drilldowns.drill_cells,
                                 lifecycle_jobs.change_log_validate])
def test_a_second_run_leaves_the_first_readable(spark, sf_tiny, odd_dir, job):
    first = job(spark, sf_tiny)
    rows = first.count()
    job(spark, odd_dir)
    assert first.count() == rows


def test_batches_of_new_tasks_add_up(spark, sf_tiny, odd_dir, tmp_path):
    table = str(tmp_path / "tasks")
    one = lifecycle_jobs.task_create(spark, sf_tiny, table, "one").count()
    two = lifecycle_jobs.task_copy(spark, odd_dir, table, "two").count()
    lifecycle_jobs.task_create(spark, sf_tiny, table, "one")
    assert spark.read.option("mergeSchema", True).parquet(table).count() == one + two


def test_refreshing_a_stored_kpi_twice_equals_once(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "kpi")
    first = lifecycle_jobs.kpi_merge_refresh(spark, sf_tiny, store=store)
    once = sorted(map(str, first.collect()))
    twice = lifecycle_jobs.kpi_merge_refresh(spark, sf_tiny, store=store)
    assert sorted(map(str, twice.collect())) == once == sorted(map(str, first.collect()))


@pytest.fixture
def without_closed_flag(spark, sf_tiny, tmp_path):
    for name in ("tasks", "task_assignees"):
        shutil.copy(os.path.join(sf_tiny, f"{name}.parquet"), tmp_path)
    stages = spark.read.parquet(os.path.join(sf_tiny, "stages.parquet"))
    stages.drop("is_closed").write.parquet(str(tmp_path / "stages.parquet"))
    return str(tmp_path)


def test_fold_closes_stages_without_a_closed_flag(spark, without_closed_flag):
    folded = load_tables(spark, without_closed_flag).stages.where("fold").count()
    assert folded > 0
    assert kpi_reports.stage_classify(spark, without_closed_flag).where("closed").count() == folded
    with pytest.raises(ValueError, match="is_closed"):
        kpi_reports.task_kpi(spark, without_closed_flag)


def test_hours_do_not_depend_on_the_session_zone(spark, sf_small):
    plain = sorted(map(str, audit_jobs.cycle_time_quantiles(spark, sf_small).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(map(str, audit_jobs.cycle_time_quantiles(spark, sf_small).collect())) == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_open_by_number_and_metric(spark, sf_tiny):
    kpi = with_row_id(kpi_reports.build_kpi(spark, sf_tiny)).where("done_count > 0").orderBy("row_id").first()
    tasks = drilldowns.kpi_row_tasks(spark, sf_tiny, [kpi.row_id], "done").collect()
    assert len(tasks) == kpi.done_count and {t.status for t in tasks} == {"done"}
    assert drilldowns.kpi_row_tasks(spark, sf_tiny, [0]).count() == 0


def test_half_written_batch_is_replaced(spark, sf_tiny, tmp_path):
    """An interrupted write leaves a folder without Spark's end marker."""
    table = str(tmp_path / "tasks")
    want = sorted(map(tuple, lifecycle_jobs.task_create(spark, sf_tiny, table).collect()), key=repr)
    os.remove(f"{table}/batch=creates/_SUCCESS")
    for name in os.listdir(f"{table}/batch=creates"):
        if name.endswith(".parquet"):
            os.remove(f"{table}/batch=creates/{name}")
    again = lifecycle_jobs.task_create(spark, sf_tiny, table)
    assert sorted(map(tuple, again.collect()), key=repr) == want


def test_stored_kpi_follows_a_newer_export(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "kpi")
    for export_time in (dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 1)):
        found = lifecycle_jobs.kpi_merge_refresh(spark, sf_tiny, export_time, store)
        want = sorted(map(tuple, lifecycle_jobs.kpi_after_changes(spark, sf_tiny, export_time).collect()), key=repr)
        assert sorted(map(tuple, found.collect()), key=repr) == want
        assert sorted(map(tuple, lifecycle_jobs.stored_kpi(spark, store).collect()), key=repr) == want
