"""Each step of the KPI pipeline matches its reference SQL on the sample and odd tables."""

import pytest

from taskpulse.plans import kpi_steps as steps
from tests.conftest import assert_same_rows, duck_for, oracle

NAMES = ['task_scan', 'kpi_view', 'stage_closed', 'stage_year', 'stage_archive', 'stage_done', 'report_year', 'report_quarter', 'task_status', 'task_stage_join', 'task_assignee_join', 'kpi_labels', 'done_pct']
_DUCKS = {}


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_step_matches_reference_sql(spark, sf_small, odd_dir, which, name):
    location = sf_small if which == "sample" else odd_dir
    if location not in _DUCKS:
        _DUCKS[location] = duck_for(location)
    df = getattr(steps, name)(spark, location)
    sql = getattr(steps, name.upper() + "_SQL")
    assert_same_rows(df, oracle(_DUCKS[location], sql, df.columns))
