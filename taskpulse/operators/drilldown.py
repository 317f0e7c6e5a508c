"""From a KPI cell and a metric back to tasks.

Two modes:

* ``exact`` filters the KPI's own fact rows on the cell's four keys (NULL
  equals NULL) and on the status, so it always lists exactly the tasks the
  cell counted, inactive ones included.
* ``compat`` applies the legacy drill-down filter that earlier reports used: a NULL key
  adds no condition, the year matches the stored ``x_year`` or an archive
  stage named after it, status words match anywhere in the stage name, tasks
  without a stage never count as in progress, and inactive tasks are hidden
  unless asked for.  Its lists need not match the cell's counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from taskpulse.functions import ARCHIVE_WORDS, name_contains, norm
from taskpulse.operators.stages import STATUSES
from taskpulse.schemas import KPI_KEYS

METRICS = ("total", "done", "backlog", "todo", "in_progress")
TASK_COLUMNS = ["task_id", "project_id", "stage_id", "x_year", "x_quarter", "active"]


@dataclass(frozen=True)
class Cell:
    """One KPI cell; any key may be None, which is a value of its own in the KPI."""

    user_id: int | None = None
    project_id: int | None = None
    year: int | None = None
    quarter: str | None = None


def metric_of(raw: Column) -> Column:
    """A request's metric: an exact, case-sensitive status name, anything else total."""
    return F.when(raw.isin(*METRICS[1:]), raw).otherwise(F.lit("total"))


def _stage_info(stages: DataFrame) -> DataFrame:
    return stages.select("stage_id", norm("stage_name").alias("norm"),
                         F.coalesce(F.col("is_closed"), F.lit(False)).alias("closed"),
                         F.lit(True).alias("has_stage"))


def tasks_with_stage(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Tasks with their stage's normalized name and closed flag; no stage gives NULLs."""
    st = _stage_info(stages)
    return (tasks.join(st, "stage_id", "left")
            .withColumn("has_stage", F.coalesce(F.col("has_stage"), F.lit(False))))


def _archive_phrases(year) -> list[Column]:
    """Phrases naming an archive of ``year``; without a year, any archive word after a space."""
    prefix = F.lit(" ")
    if year is not None:
        prefix = F.coalesce(F.concat(year.cast("string"), F.lit(" ")), prefix)
    return [F.concat(prefix, F.lit(w)) for w in ARCHIVE_WORDS]


def archive_match(year) -> Column:
    """The stage name contains '<year> arşiv' or '<year> arsiv' (or ' arşiv' with no year)."""
    a, b = _archive_phrases(year)
    return F.coalesce(name_contains(F.col("norm"), a) | name_contains(F.col("norm"), b),
                      F.lit(False))


def metric_condition(metric: str, year) -> Column:
    """The compat filter that a metric adds to the cell's scope; ``year`` is a Column or None."""
    arch = archive_match(year)
    is_closed = F.col("has_stage") & F.col("closed")
    open_stage = F.col("has_stage") & ~F.col("closed")
    if metric == "done":
        return is_closed | arch
    if metric == "backlog":
        return open_stage & name_contains(F.col("norm"), "backlog")
    if metric == "todo":
        return open_stage & name_contains(F.col("norm"), "to do")
    if metric == "in_progress":
        return (open_stage & ~name_contains(F.col("norm"), "backlog")
                & ~name_contains(F.col("norm"), "to do") & ~arch)
    return F.lit(True)


def _year_given(year) -> bool:
    return year is not None and year != 0


def compat_scope(tasks: DataFrame, stages: DataFrame, assignees: DataFrame, cell: Cell,
                 include_inactive: bool = False) -> DataFrame:
    """Tasks in the cell's scope under the compat filter, each once, with stage info."""
    out = tasks_with_stage(tasks, stages)
    if cell.user_id is not None:
        mine = assignees.where(F.col("user_id") == F.lit(cell.user_id)).select("task_id")
        out = out.join(mine, "task_id", "left_semi")
    if cell.project_id is not None:
        out = out.where(F.col("project_id") == F.lit(cell.project_id))
    if _year_given(cell.year):
        out = out.where((F.col("x_year") == F.lit(cell.year)) | archive_match(F.lit(cell.year)))
    if cell.quarter is not None:
        out = out.where(F.col("x_quarter") == F.lit(cell.quarter))
    if not include_inactive:
        out = out.where(F.col("active"))
    return out


def drill_compat(tasks: DataFrame, stages: DataFrame, assignees: DataFrame, cell: Cell,
                 metric: str | None = "total", include_inactive: bool = False) -> DataFrame:
    """Tasks the legacy filter lists for a cell and metric (unknown metric: total)."""
    metric = metric if metric in METRICS else "total"
    year = F.lit(cell.year) if _year_given(cell.year) else None
    scope = compat_scope(tasks, stages, assignees, cell, include_inactive)
    return scope.where(metric_condition(metric, year)).select(*TASK_COLUMNS)


def drill_compat_all_metrics(tasks: DataFrame, stages: DataFrame, assignees: DataFrame,
                             cell: Cell, include_inactive: bool = False) -> DataFrame:
    """(metric, task_id) for all five compat metrics of one cell, from one scan of the scope."""
    year = F.lit(cell.year) if _year_given(cell.year) else None
    scope = compat_scope(tasks, stages, assignees, cell, include_inactive)
    hits = F.array(*[F.when(metric_condition(m, year), F.lit(m)) for m in METRICS])
    return (scope.select("task_id", F.explode(F.array_compact(hits)).alias("metric"))
            .select("metric", "task_id"))


def cell_condition(cell: Cell) -> Column:
    cond = F.lit(True)
    for key in KPI_KEYS:
        cond = cond & F.col(key).eqNullSafe(F.lit(getattr(cell, key)))
    return cond


def drill_exact(facts: DataFrame, cell: Cell) -> DataFrame:
    """(metric, task_id) for every metric: the tasks the cell counted under each."""
    rows = facts.where(cell_condition(cell))
    return (rows.select("task_id", F.explode(F.array(F.lit("total"), F.col("status"))).alias("metric"))
            .select("metric", "task_id"))


def drill_cells(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """The tasks each requested cell counted, for a whole table of requests at once.

    One equi-join on the four keys (NULL-safe), so each fact is shuffled once
    at most; the metric is compared while rows are joined.  Repeated requests
    each get their rows; a cell that does not exist gives none.
    """
    req = requests.select("request_id", *KPI_KEYS, metric_of(F.col("metric")).alias("metric"))
    rows = facts.select(*KPI_KEYS, "task_id", "status")
    cond = [req[k].eqNullSafe(rows[k]) for k in KPI_KEYS] + [(req["metric"] == "total") | (req["metric"] == rows["status"])]
    return req.join(rows, cond).select(req["request_id"], rows["task_id"])


def archive_years(stages: DataFrame) -> DataFrame:
    """(stage_id, year) for every year Y such that the name contains 'Y arşiv' or 'Y arsiv'.

    Y's decimal text must end right before ' arşiv', so the candidates are the
    suffixes without a leading zero of the digit run before each archive word,
    and the negated whole run when a minus sign precedes it.
    """
    runs = F.regexp_extract_all(norm("stage_name"), F.lit(r"(-?[0-9]+) ar[sş]iv"), F.lit(1))
    exploded = stages.select("stage_id", F.explode(runs).alias("run"))
    digits = F.regexp_replace("run", "^-", "")
    suffixes = F.transform(F.sequence(F.lit(1), F.length(digits)),
                           lambda i: F.substring(digits, i, 1 << 20))
    positive = F.filter(suffixes, lambda s: ~s.startswith("0"))
    negative = F.when(F.col("run").startswith("-") & ~digits.startswith("0"),
                      F.array(F.concat(F.lit("-"), digits))).otherwise(F.array())
    years = F.explode(F.concat(positive, negative)).alias("y")
    return (exploded.select("stage_id", years)
            .select("stage_id", F.expr("try_cast(y AS INT)").alias("year"))
            .where(F.col("year").isNotNull() & (F.col("year") != 0))
            .distinct())


def drill_cells_compat(tasks: DataFrame, stages: DataFrame, assignees: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Every request answered with the compat filter, NULL-key widening included.

    A request's NULL keys add no condition.  Each task is keyed once per
    request pattern (which keys are given): given keys carry the task's
    value, absent ones NULL, and the year key takes each year that satisfies
    the compat year test (``x_year`` or an archive stage named after it).  One
    NULL-safe equi-join then pairs requests with their candidate tasks, and
    the metric filter runs on the joined rows.  Only the patterns that occur
    among the requests are generated: assignment rows for the patterns with a
    user, task rows for the others, each exploded over its patterns in one
    pass, so the tasks are read twice at most whatever the request mix.
    """
    req = requests.select(
        "request_id", "user_id", "project_id", "quarter",
        F.when(F.col("year") != 0, F.col("year")).alias("year"),
        metric_of(F.col("metric")).alias("metric"))
    req = req.withColumn("pattern", _pattern(F.col("user_id"), F.col("project_id"),
                                             F.col("year"), F.col("quarter")))
    patterns = [r["pattern"] for r in req.select("pattern").distinct().collect()]

    st = tasks_with_stage(tasks.where(F.col("active")), stages)
    arch = archive_years(stages).groupBy("stage_id").agg(F.collect_set("year").alias("arch_years"))
    st = st.join(arch, "stage_id", "left")
    yearset = F.array_distinct(F.array_compact(F.concat(
        F.array(F.col("x_year")), F.coalesce(F.col("arch_years"), F.array().cast("array<int>")))))
    pairs = assignees.select("task_id", "user_id").distinct()

    none_long, none_int = F.lit(None).cast("long"), F.lit(None).cast("int")

    def expand(base: DataFrame, chosen: list[int]) -> DataFrame:
        """Key each base row once per pattern, and once per qualifying year if the pattern has one."""
        rows = base.withColumn("pattern", F.explode(F.array(*[F.lit(p) for p in chosen])))

        def has(bit: int) -> Column:
            return F.col("pattern").bitwiseAND(F.lit(bit)) != 0

        rows = rows.withColumn("k_year", F.explode(F.when(has(2), yearset).otherwise(F.array(none_int))))
        return rows.select(
            "task_id", "norm", "closed", "has_stage", "pattern",
            F.when(has(8), F.col("user_id")).alias("k_user"),
            F.when(has(4), F.col("project_id")).alias("k_project"),
            "k_year",
            F.when(has(1), F.col("x_quarter")).alias("k_quarter"))

    by_user = [p for p in patterns if p & 8]
    without_user = [p for p in patterns if not p & 8]
    parts = []
    if by_user:
        parts.append(expand(st.join(pairs, "task_id"), by_user))
    if without_user:
        parts.append(expand(st.withColumn("user_id", none_long), without_user))
    if not parts:
        return req.select("request_id", none_long.alias("task_id")).limit(0)
    candidates = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    joined = req.join(candidates, [
        req["pattern"] == candidates["pattern"],
        req["user_id"].eqNullSafe(candidates["k_user"]),
        req["project_id"].eqNullSafe(candidates["k_project"]),
        req["year"].eqNullSafe(candidates["k_year"]),
        req["quarter"].eqNullSafe(candidates["k_quarter"]),
    ])
    keep = F.lit(False)
    for m in METRICS:
        keep = keep | ((F.col("metric") == m) & metric_condition(m, F.col("year")))
    return joined.where(keep).select("request_id", "task_id")


def _bit(c: Column, value: int) -> Column:
    return F.when(c.isNotNull(), F.lit(value)).otherwise(F.lit(0))


def _pattern(user, project, year, quarter) -> Column:
    """Which keys a request gives: 8 user, 4 project, 2 year, 1 quarter."""
    return _bit(user, 8) + _bit(project, 4) + _bit(year, 2) + _bit(quarter, 1)


def tasks_of_rows(facts: DataFrame, rows: DataFrame, metric: str | None = "total") -> DataFrame:
    """(row_id, task_id, status) of the tasks that the numbered KPI ``rows`` counted.

    A metric other than a status keeps every task.
    """
    if metric in STATUSES:
        facts = facts.where(F.col("status") == metric)
    keys = [facts[k].eqNullSafe(rows[k]) for k in KPI_KEYS]
    return facts.join(rows, keys).select("row_id", "task_id", "status").distinct()
