"""Stores fed batch by batch, and workload reports, against plain replays and hand-made logs."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpulse import schemas
from taskpulse.operators import forecast, lifecycle
from taskpulse.sources import load_tables


def day(text):
    return dt.datetime.fromisoformat(text)


def change(number, task, at, op="write", **fields):
    """A made-up row of the task log that sets the given fields."""
    row = dict.fromkeys(schemas.TASK_CHANGES.fieldNames())
    row |= {"change_id": number, "task_id": task, "changed_at": day(at), "loaded_at": day(at), "op": op, "changed_by": 1}
    row |= {f"sets_{f}": f.removesuffix("_id") in {k.removesuffix("_id") for k in fields} for f in ("stage", "done_date", "project", "active")}
    return tuple((row | fields).values())


def assignment(number, task, user, at, assigned=True):
    return number, task, user, assigned, day(at), day(at), 1


@pytest.fixture(scope="module")
def made_up(spark):
    """Two tasks in stages 1 (open) and 2 (closed), with people coming and going."""
    changes = [change(1, 1, "2024-01-10", "create", stage_id=1), change(2, 1, "2024-02-10", stage_id=2),
               change(3, 1, "2024-05-10", stage_id=1), change(4, 1, "2024-08-10", stage_id=2),
               change(5, 2, "2024-04-01", "create", stage_id=2)]
    people = [assignment(1, 1, 7, "2024-01-11"), assignment(2, 1, 8, "2024-02-10"), assignment(3, 1, 7, "2024-04-01", False),
              assignment(4, 1, 8, "2024-08-10", False), assignment(5, 1, 7, "2024-07-01")]
    stages = [(1, "To do", 1, False, False, day("2024-01-01")), (2, "Finished", 2, True, False, day("2024-01-01"))]
    versions = [(1, day("2024-01-01"), "To do", False, False), (1, day("2024-07-01"), "Backlog", False, False),
                (2, day("2024-03-31T23:59:59"), "Finished", True, False)]
    return (spark.createDataFrame(changes, schemas.TASK_CHANGES), spark.createDataFrame(people, schemas.ASSIGNEE_CHANGES),
            spark.createDataFrame(stages, schemas.STAGES), spark.createDataFrame(versions, schemas.STAGE_VERSIONS))


def _files(rows, folder, parts, order_by):
    """The rows as that many Parquet files of their own, dealt by a checksum."""
    part = F.pmod(F.xxhash64(order_by), F.lit(parts))
    found = []
    for k in range(parts):
        rows.where(part == k).coalesce(1).write.parquet(f"{folder}/{k}")
        found.append(next(f"{folder}/{k}/{name}" for name in os.listdir(f"{folder}/{k}") if name.endswith(".parquet")))
    return found


def test_repairing_again_changes_only_the_mark(spark, sf_tiny):
    t = load_tables(spark, sf_tiny)
    once = lifecycle.fill_done_dates(t.tasks, t.task_changes, t.stages, day("2025-07-01"))
    twice = lifecycle.fill_done_dates(once.drop("repair"), t.task_changes, t.stages, day("2025-07-01"))
    assert once.where("repair = 'filled'").count() > 0
    assert sorted(map(tuple, twice.drop("repair").collect())) == sorted(map(tuple, once.drop("repair").collect()))
    assert twice.where("repair = 'filled'").count() == 0


def plain_chance(outputs, tasks, weeks):
    """The probability that so many random weeks finish the tasks, by adding one week at a time."""
    sums = {0: 1.0}
    for _ in range(weeks):
        after = {}
        for total, chance in sums.items():
            for output in outputs:
                reached = min(tasks, total + output)
                after[reached] = after.get(reached, 0) + chance / len(outputs)
        sums = after
    return sums.get(tasks, 0.0)


def test_forecast_against_plain_sums(monkeypatch):
    assert forecast.weeks_until([0] * 52, 5, [0.5, 0.85]) == [None, None]
    assert forecast.weeks_until([4] * 52, 9, [0.5, 0.85]) == [3, 3]
    assert forecast.weeks_until([1], 1, [0.5]) == [1]
    rng = np.random.default_rng(3)
    for tasks in (1, 7, 40):
        for outputs in ([0] * 51 + [3], rng.poisson(2, 52).tolist(), rng.integers(0, 30, 52).tolist()):
            for chance, weeks in zip((0.5, 0.85), forecast.weeks_until(outputs, tasks, [0.5, 0.85])):
                assert plain_chance(outputs, tasks, weeks) >= chance - 1e-6
                assert plain_chance(outputs, tasks, weeks - 1) <= chance + 1e-6
    outputs = rng.poisson(900, 52).tolist()
    exact = forecast.weeks_until(outputs, 60_000, [0.5, 0.85])
    monkeypatch.setattr(forecast, "MOST_CELLS", 10_000)
    assert np.abs(np.subtract(forecast.weeks_until(outputs, 60_000, [0.5, 0.85]), exact)).max() <= 1
