"""Column expressions shared by the operators; all are built-in Spark functions."""

from taskpulse.functions.stagenames import (
    norm, stage_year, archive_year, name_contains, ARCHIVE_WORDS,
)
from taskpulse.functions.periods import (
    hours_between, period_label, period_quarter, period_year, quarter_label, seconds_between, seconds_since_1970,
)
from taskpulse.functions.metrics import done_pct

__all__ = [
    "norm", "stage_year", "archive_year", "name_contains", "ARCHIVE_WORDS",
    "period_year", "period_quarter", "quarter_label", "period_label", "done_pct",
    "seconds_between", "seconds_since_1970", "hours_between",
]
