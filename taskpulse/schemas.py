"""Declared schemas of the work-tracking tables and of the KPI output.

Every reader in the library applies these schemas instead of inferring them,
so a file with an extra column, a different column order or a widened type is
read the same way on every run.
"""

from pyspark.sql import types as T

_L, _I, _S, _B, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGES = _schema(
    ("stage_id", _L), ("stage_name", _S), ("sequence", _I),
    ("is_closed", _B), ("fold", _B), ("write_date", _TS),
)

STAGE_VERSIONS = _schema(
    ("stage_id", _L), ("valid_from", _TS), ("stage_name", _S),
    ("is_closed", _B), ("fold", _B),
)

USERS = _schema(
    ("user_id", _L), ("login", _S), ("user_name", _S), ("active", _B), ("create_date", _TS),
)

PROJECTS = _schema(
    ("project_id", _L), ("project_name", _S), ("active", _B), ("create_date", _TS),
)

TASKS = _schema(
    ("task_id", _L), ("project_id", _L), ("stage_id", _L), ("task_name", _S),
    ("create_date", _TS), ("write_date", _TS), ("done_date", _TS), ("active", _B),
    ("x_year", _I), ("x_quarter", _S),
)

TASK_ASSIGNEES = _schema(("task_id", _L), ("user_id", _L))

ASSIGNEE_CHANGES = _schema(
    ("assign_id", _L), ("task_id", _L), ("user_id", _L), ("assigned", _B),
    ("changed_at", _TS), ("loaded_at", _TS), ("changed_by", _L),
)

TASK_CHANGES = _schema(
    ("change_id", _L), ("task_id", _L), ("changed_at", _TS), ("loaded_at", _TS),
    ("op", _S), ("changed_by", _L),
    ("sets_stage", _B), ("stage_id", _L),
    ("sets_done_date", _B), ("done_date", _TS),
    ("sets_project", _B), ("project_id", _L),
    ("sets_active", _B), ("active", _B),
)

TASK_COPIES = _schema(
    ("new_task_id", _L), ("task_id", _L), ("copied_at", _TS), ("copied_by", _L),
)

KPI_REQUESTS = _schema(
    ("request_id", _L), ("user_id", _L), ("project_id", _L), ("year", _I),
    ("quarter", _S), ("metric", _S), ("requested_at", _TS),
)

TABLES = {
    "stages": STAGES,
    "stage_versions": STAGE_VERSIONS,
    "users": USERS,
    "projects": PROJECTS,
    "tasks": TASKS,
    "task_assignees": TASK_ASSIGNEES,
    "assignee_changes": ASSIGNEE_CHANGES,
    "task_changes": TASK_CHANGES,
    "task_copies": TASK_COPIES,
    "kpi_requests": KPI_REQUESTS,
}

# Grouping keys of the KPI: one row per assignee, project, reporting year and quarter.
KPI_KEYS = ["user_id", "project_id", "year", "quarter"]

# The four status counts in the order reports list them, then the total.
STATUS_COUNTS = ["backlog_count", "todo_count", "inprogress_count", "done_count"]
COUNTS = STATUS_COUNTS + ["total_count"]

KPI = _schema(
    ("user_id", _L), ("project_id", _L), ("year", _I), ("quarter", _S),
    ("backlog_count", _L), ("todo_count", _L), ("inprogress_count", _L),
    ("done_count", _L), ("total_count", _L), ("done_pct", T.DoubleType()),
)
