"""The task KPI and the ways reports regroup, pivot, label and filter it.

All counts are additive, so every regrouping sums counts and recomputes the
completion percentage from the sums; percentages are never added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from taskpulse.functions import done_pct, norm, period_label, quarter_label
from taskpulse.schemas import COUNTS, KPI_KEYS

KPI_COLUMNS = KPI_KEYS + COUNTS + ["done_pct"]
_STATUS_OF_COUNT = {
    "backlog_count": "backlog",
    "todo_count": "todo",
    "inprogress_count": "in_progress",
    "done_count": "done",
}


def task_kpi(facts: DataFrame) -> DataFrame:
    """Status counts and completion percentage per user, project, year and quarter.

    NULL keys are groups of their own and empty groups have no row.  Because a
    task counts once per assignee, totals across users exceed the task count.
    One hash aggregate with a partial (map-side) phase: hot users, the NULL
    user and the catch-all project are pre-aggregated before the shuffle.
    """
    counts = [F.count_if(F.col("status") == s).alias(c) for c, s in _STATUS_OF_COUNT.items()]
    return (facts.groupBy(*KPI_KEYS)
            .agg(*counts, F.count(F.lit(1)).alias("total_count"))
            .withColumn("done_pct", done_pct())
            .select(*KPI_COLUMNS))


def regroup(kpi: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Sum the counts over the keys not in ``by`` and recompute the percentage."""
    by = list(by)
    return (kpi.groupBy(*by)
            .agg(*[F.sum(c).alias(c) for c in COUNTS])
            .withColumn("done_pct", done_pct())
            .select(*by, *COUNTS, "done_pct"))


def with_row_id(kpi: DataFrame) -> DataFrame:
    """Number KPI rows 1..n by user, project, year and quarter, NULLs first.

    The rows are sorted into ranges of all four keys, so no single user fills
    one.  Each range numbers its own rows, and the ranges' row counts give the
    offsets.
    """
    ranges = kpi.orderBy(*[F.col(k).asc_nulls_first() for k in KPI_KEYS]).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    counts = ranges.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row per range
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_at") - F.shiftleft(part, 33) + 1
    return ranges.withColumn("_part", part).join(offsets, "_part").select(
        *kpi.columns, (F.col("_offset") + place).cast("long").alias("row_id"))


def kpi_list(kpi: DataFrame, users: DataFrame, projects: DataFrame) -> DataFrame:
    """The KPI as a labelled list: user and project names, quarter label, rounded percentage.

    A NULL key reads 'Undefined'; an unknown id or an unnamed user reads NULL.
    """
    u = users.select("user_id", "user_name").dropDuplicates(["user_id"])
    p = projects.select("project_id", "project_name").dropDuplicates(["project_id"])
    out = kpi.join(u, "user_id", "left").join(p, "project_id", "left")
    return out.select(
        "user_id",
        F.when(F.col("user_id").isNull(), F.lit("Undefined")).otherwise(F.col("user_name"))
         .alias("user_name"),
        "project_id",
        F.when(F.col("project_id").isNull(), F.lit("Undefined"))
         .otherwise(F.col("project_name")).alias("project_name"),
        "year", "quarter", quarter_label("quarter").alias("quarter_label"),
        "total_count", "done_count", "backlog_count", "todo_count", "inprogress_count",
        F.round("done_pct", 2).alias("done_pct"),
    )


def periods_of_years(years: Iterable[int]) -> list[str]:
    """Pivot labels Q1..Q4 and Undefined for each year, in calendar order."""
    return [f"{y}_{q}" for y in years for q in ("Q1", "Q2", "Q3", "Q4", "Undefined")]


def pivot(kpi: DataFrame, rows: Sequence[str] = ("user_id",),
          measures: Sequence[str] = ("total_count", "done_count"),
          periods: Sequence[str] | None = None) -> DataFrame:
    """Rows down, reporting periods across, summed measures in each cell.

    Every row key present in the KPI gets a row, even when none of its cells
    falls in the chosen periods; empty cells stay NULL.  Passing ``periods``
    fixes the schema and skips the job that finds the distinct labels.
    """
    labelled = kpi.withColumn("_period", period_label("year", "quarter"))
    grouped = labelled.groupBy(*rows)
    pivoted = grouped.pivot("_period", list(periods)) if periods is not None else grouped.pivot("_period")
    return pivoted.agg(*[F.sum(m).alias(m) for m in measures])


# rollup(user, project) crossed with rollup(year, quarter): nine grouping sets.
PIVOT_TOTAL_SETS = [
    ["user_id", "project_id", "year", "quarter"], ["user_id", "project_id", "year"],
    ["user_id", "project_id"],
    ["user_id", "year", "quarter"], ["user_id", "year"], ["user_id"],
    ["year", "quarter"], ["year"], [],
]


def pivot_totals(kpi: DataFrame) -> DataFrame:
    """Subtotals and grand total on both pivot axes, in long form.

    ``gid`` adds 8 when user is rolled up, 4 for project, 2 for year and 1 for
    quarter, so a rolled-up NULL never mixes with a real NULL key.
    """
    return (kpi.groupingSets(PIVOT_TOTAL_SETS, *KPI_KEYS)
            .agg(F.grouping_id().cast("int").alias("gid"),
                 *[F.sum(c).alias(c) for c in COUNTS])
            .withColumn("done_pct", done_pct())
            .select(*KPI_KEYS, "gid", *COUNTS, "done_pct"))


CHART_MEASURES = ("done_count", "inprogress_count", "todo_count", "backlog_count")


def chart_series(kpi: DataFrame, measures: Sequence[str] = CHART_MEASURES) -> DataFrame:
    """Stacked-bar data: per user and period, each status count summed over projects."""
    keys = ["user_id", "year", "quarter"]
    sums = kpi.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return sums.unpivot(keys, list(measures), "measure", "value")


def search(kpi: DataFrame, users=None, projects=None, years=None, quarters=None) -> DataFrame:
    """Keep rows matching every given field; the values of one field are alternatives.

    ``None`` means no condition on that field; a NULL key matches no value.
    """
    cond = F.lit(True)
    for column, values in (("user_id", users), ("project_id", projects),
                           ("year", years), ("quarter", quarters)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    return kpi.where(cond)


def search_by_name(kpi: DataFrame, users: DataFrame, projects: DataFrame,
                   user_text: str | None = None, project_text: str | None = None) -> DataFrame:
    """Keep rows whose user and project names contain the given texts, case-insensitively.

    Names and texts are compared after the same folding as stage names; blanks
    are kept.  Matching ids come from the filtered dimensions through semi joins,
    so the KPI is never joined with whole dimension rows.
    """
    out = kpi
    if user_text is not None:
        hits = users.where(F.contains(norm("user_name"), F.lit(_fold(user_text)))).select("user_id")
        out = out.join(hits, "user_id", "left_semi")
    if project_text is not None:
        hits = (projects.where(F.contains(norm("project_name"), F.lit(_fold(project_text))))
                .select("project_id"))
        out = out.join(hits, "project_id", "left_semi")
    return out


def _fold(text: str) -> str:
    return text.replace("İ", "i").lower()


def this_year(kpi: DataFrame, today=None) -> DataFrame:
    """Rows of the calendar year of ``today`` (default: the session's current date)."""
    day = F.lit(today) if today is not None else F.current_date()
    return kpi.where(F.col("year") == F.year(day))


def project_distinct_tasks(periods: DataFrame, assignees: DataFrame) -> DataFrame:
    """Distinct tasks per project and reporting period; no task counts twice.

    ``periods`` holds one row per task with its reporting year, quarter and
    status.  ``assigned_task_count`` counts tasks with at least one assignment.
    """
    assigned = assignees.select("task_id").distinct().withColumn("_assigned", F.lit(True))
    marked = periods.join(assigned, "task_id", "left")
    return (marked.groupBy("project_id", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("task_count"),
                 F.count_if(F.col("status") == "done").alias("done_task_count"),
                 F.count_if(F.coalesce(F.col("_assigned"), F.lit(False))).alias("assigned_task_count")))


def signed_counts(facts: DataFrame, sign: int) -> DataFrame:
    """Fact rows as +1/-1 contributions to the KPI counts of their cell."""
    return facts.select(*KPI_KEYS, "status", F.lit(sign).alias("_sign"))


def count_delta(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Per-cell change of the five counts when ``old_facts`` are replaced by ``new_facts``.

    Only the replaced tasks' rows are aggregated, so a restatement costs as
    much as the tasks that changed, not the whole KPI.  Cells whose counts do
    not move are dropped.
    """
    both = signed_counts(old_facts, -1).unionByName(signed_counts(new_facts, 1))
    sums = [F.sum(F.when(F.col("status") == s, F.col("_sign")).otherwise(0)).cast("long").alias(c)
            for c, s in _STATUS_OF_COUNT.items()]
    delta = both.groupBy(*KPI_KEYS).agg(*sums, F.sum("_sign").cast("long").alias("total_count"))
    moved = F.lit(False)
    for c in COUNTS:
        moved = moved | (F.col(c) != 0)
    return delta.where(moved)


def apply_count_delta(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert count changes into a stored KPI: update, insert, and drop emptied cells.

    Cells match null-safely on the four keys; the percentage is recomputed.
    """
    s, d = stored.alias("s"), delta.alias("d")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in KPI_KEYS]
    j = s.join(d, on, "full_outer")
    in_store = F.col("s.total_count").isNotNull()
    keys = [F.when(in_store, F.col(f"s.{k}")).otherwise(F.col(f"d.{k}")).alias(k) for k in KPI_KEYS]
    counts = [(F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))
              .cast("long").alias(c) for c in COUNTS]
    return (j.select(*keys, *counts).where(F.col("total_count") > 0)
            .withColumn("done_pct", done_pct()).select(*KPI_COLUMNS))
