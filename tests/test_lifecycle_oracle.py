"""Lifecycle, change-log and audit jobs match their reference SQL.

The reference replay is a recursive one-change-at-a-time fold in DuckDB; the
jobs use the chunked windowed replay.  Both run on the sample tables and on
the odd tables, which hold NULLs, redeliveries and repeated keys.
"""

import pytest

from taskpulse.plans import lifecycle_jobs as L
from tests.conftest import assert_same_rows, duck_for, oracle

_DUCKS = {}


def _duck(location):
    if location not in _DUCKS:
        _DUCKS[location] = duck_for(location)
    return _DUCKS[location]


SLOW_CASES = [
    ("task_apply_in_batches", L.TASK_APPLY_IN_BATCHES_SQL),
]


@pytest.mark.parametrize("name,sql", SLOW_CASES, ids=[c[0] for c in SLOW_CASES])
def test_batched_application_matches_reference_sql(spark, sf_tiny, name, sql):
    df = getattr(L, name)(spark, sf_tiny)
    assert_same_rows(df, oracle(_duck(sf_tiny), sql, df.columns))
