"""The chunked replay equals a one-change-at-a-time fold, whatever the chunk size."""

import pandas as pd
import pytest

from taskpulse.operators.replay import replay_log
from taskpulse.sources import load_tables
from tests.fold import fold_log


def _norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _expected(spark, location):
    t = load_tables(spark, location)
    changes = t.task_changes.toPandas()
    closed = {int(r.stage_id) for r in t.stages.where("is_closed").select("stage_id").collect()}
    return fold_log(changes, closed)


COLUMNS = ["change_id", "task_id", "stage_id", "project_id", "active", "create_time", "done_date",
           "prev_done_date"]


@pytest.mark.parametrize("chunk_unit", ["hour", "day", "month"])
def test_history_matches_fold(spark, odd_dir, chunk_unit):
    t = load_tables(spark, odd_dir)
    got = replay_log(t.task_changes, t.stages, chunk_unit).history().select(*COLUMNS).toPandas()
    want = _expected(spark, odd_dir)[COLUMNS]
    g = sorted(tuple(_norm(v) for v in r) for r in got.itertuples(index=False))
    w = sorted(tuple(_norm(v) for v in r) for r in want.itertuples(index=False))
    assert len(g) == len(w)
    mismatches = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatches, mismatches[:3]


def test_final_state_is_last_history_row(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    r = replay_log(t.task_changes, t.stages)
    final = r.final_state().toPandas().set_index("task_id")
    want = _expected(spark, odd_dir).groupby("task_id").tail(1).set_index("task_id")
    assert len(final) == len(want)
    for col in ["stage_id", "project_id", "active", "create_time", "done_date"]:
        a = [_norm(v) for v in final[col].sort_index()]
        b = [_norm(v) for v in want[col].sort_index()]
        assert a == b, col
    assert list(final["last_change_id"].sort_index()) == list(want["change_id"].sort_index())
