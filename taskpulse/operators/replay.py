"""Replay a log of task changes into task states, in parallel even for hot tasks.

Each change maps a task's previous state to a new one:

* ``create`` resets every field: the supplied stage and project or NULL, the
  supplied ``active`` or true, ``create_time`` = ``changed_at``, and
  ``done_date`` = the supplied date if the call set one (even NULL), else
  ``changed_at`` when the stage is closed, else NULL.
* ``write`` replaces each field its ``sets_*`` flag mentions, even with NULL.
  When it sets the stage, ``done_date`` becomes NULL for an open, unknown or
  NULL stage; for a closed stage it keeps the supplied-or-previous date and
  falls back to ``changed_at`` when that is NULL.
* A task whose first change is a write starts empty, with ``active`` true.

Changes apply per task in ``(changed_at, change_id)`` order.  Every field is
a "last event wins" value, and ``done_date`` changes only by reset to a
constant, identity, or "fill if empty" with ``changed_at``; both kinds
compose associatively.  So instead of one window per task, which would put
all of a hot task's changes into a single task, the log is cut into chunks of
``(task_id, time bucket)``: each chunk is scanned on its own, each chunk's
net effect is summarised, a small running scan over the summaries gives the
state entering each chunk, and a join hands that state back to the rows.
No group larger than one time bucket of one task is ever sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from taskpulse.functions import period_quarter, period_year
from taskpulse.operators.stages import closed_stages

ORDER = ("changed_at", "change_id")
FIELDS = ("stage_id", "project_id", "active", "create_time")
# Seed rows (a task's state before the log) sort before any real change.
SEED_TIME = dt.datetime(1, 1, 1)
STATE_COLUMNS = ["stage_id", "project_id", "active", "create_time", "done_date"]


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: the earliest delivery, ties broken on the row's values."""
    rest = [c for c in changes.columns if c not in ("change_id", "loaded_at")]
    first = F.min(F.struct("loaded_at", *rest)).alias("_r")
    return changes.groupBy("change_id").agg(first).select("change_id", "_r.*")


def dedupe_by_day(changes: DataFrame, chunk_unit: str = "day") -> DataFrame:
    """Like :func:`dedupe_changes`, but leaves each task's changes of one ``chunk`` together, as the replay needs them.

    All deliveries of a change share its task and time, so one shuffle serves both.
    """
    dealt = changes.withColumn("chunk", F.date_trunc(chunk_unit, "changed_at").cast("timestamp_ntz")).repartition("task_id", "chunk")
    keys = ["change_id", "task_id", "chunk"]
    rest = [c for c in changes.columns if c not in ("change_id", "task_id", "loaded_at")]
    return dealt.groupBy(*keys).agg(F.min(F.struct("loaded_at", *rest)).alias("_r")).select(*keys, "_r.*")


def closed_stage_ids(stages: DataFrame) -> DataFrame:
    """Ids of stages that close a task."""
    return closed_stages(stages).withColumn("_closed", F.lit(True))


def with_closed(changes: DataFrame, stages: DataFrame, closed_ids: DataFrame | None = None) -> DataFrame:
    """Flag changes that set a stage existing in ``stages`` with ``is_closed`` true.

    ``closed_ids`` may pass a result of :func:`closed_stage_ids` computed once
    and reused across many batches.
    """
    closed_ids = closed_stage_ids(stages) if closed_ids is None else closed_ids
    out = changes.join(closed_ids, "stage_id", "left")
    return out.withColumn("closed", F.coalesce(F.col("sets_stage") & F.col("_closed"), F.lit(False))) \
              .drop("_closed")


def stage_version_intervals(versions: DataFrame, *columns: str) -> DataFrame:
    """Each stage version's validity interval, with ``columns`` (or ``is_closed``); the earliest also covers all earlier time."""
    v = versions.dropDuplicates(["stage_id", "valid_from"])
    w = Window.partitionBy("stage_id").orderBy("valid_from")
    return v.select(
        "stage_id", *(columns or ["is_closed"]),
        F.when(F.row_number().over(w) == 1, F.lit(None)).otherwise(F.col("valid_from")).alias("_from"),
        F.lead("valid_from").over(w).alias("_to"))


def with_closed_at(changes: DataFrame, versions: DataFrame, at: Column) -> DataFrame:
    """Flag stage moves into a stage closed by the version in force at instant ``at``.

    A broadcast equi-join on the stage with a range condition on the instant;
    each change matches at most one version.  Stages without versions are open.
    """
    iv = stage_version_intervals(versions)
    c = changes.withColumn("_at", at)
    cond = [c["stage_id"] == iv["stage_id"],
            iv["_from"].isNull() | (c["_at"] >= iv["_from"]),
            iv["_to"].isNull() | (c["_at"] < iv["_to"])]
    out = c.join(iv, cond, "left")
    closed = F.coalesce(c["sets_stage"] & iv["is_closed"], F.lit(False))
    return out.select(*[c[x] for x in changes.columns], closed.alias("closed"))


def seeds_from_tasks(tasks: DataFrame) -> DataFrame:
    """Starting states from a task snapshot, shaped as change rows that reset every field."""
    t = F.lit(SEED_TIME).cast("timestamp_ntz")
    return tasks.select(
        "task_id", F.lit(None).cast("long").alias("change_id"), t.alias("changed_at"),
        F.lit("seed").alias("op"),
        F.lit(True).alias("sets_stage"), "stage_id",
        F.lit(True).alias("sets_done_date"), "done_date",
        F.lit(True).alias("sets_project"), "project_id",
        F.lit(True).alias("sets_active"), "active",
        F.lit(False).alias("closed"),
        F.col("create_date").alias("create_time"))


def transitions(ch: DataFrame, chunk_unit: str = "day") -> DataFrame:
    """Per change: which fields it sets and to what, and its effect on ``done_date``."""
    is_reset_all = F.col("op").isin("create", "seed")
    is_create = F.col("op") == "create"
    sets_stage, sets_done = F.col("sets_stage"), F.col("sets_done_date")
    closed = F.col("closed")
    create_time = F.col("create_time") if "create_time" in ch.columns else F.col("changed_at")
    done_reset = is_reset_all | (~sets_stage & sets_done) | (sets_stage & (~closed | sets_done))
    done_fill = ~is_reset_all & sets_stage & closed & ~sets_done
    constant = (F.when(is_create, F.when(sets_done, F.col("done_date"))
                       .when(closed, F.col("changed_at")))
                .when(F.col("op") == "seed", F.col("done_date"))
                .when(~sets_stage, F.col("done_date"))
                .when(closed, F.coalesce(F.col("done_date"), F.col("changed_at"))))
    chunk = F.col("chunk") if "chunk" in ch.columns else (
        F.when(F.col("op") == "seed", F.col("changed_at"))
        .otherwise(F.date_trunc(chunk_unit, F.col("changed_at")).cast("timestamp_ntz")))
    return ch.select(
        "task_id", "change_id", "changed_at", *(c for c in ("loaded_at", "batch") if c in ch.columns), "op", "sets_stage",
        chunk.alias("chunk"),
        (is_reset_all | sets_stage).alias("stage_id_ev"),
        F.when(sets_stage, F.col("stage_id")).alias("stage_id_val"),
        (is_reset_all | F.col("sets_project")).alias("project_id_ev"),
        F.when(F.col("sets_project"), F.col("project_id")).alias("project_id_val"),
        (is_reset_all | F.col("sets_active")).alias("active_ev"),
        F.when(F.col("sets_active"), F.col("active")).otherwise(F.lit(True)).alias("active_val"),
        is_reset_all.alias("create_time_ev"),
        create_time.alias("create_time_val"),
        done_reset.alias("done_reset"),
        F.when(done_reset, constant).when(done_fill, F.col("changed_at")).alias("done_cand"),
    )


def _running_date(rows: DataFrame, order: Window, reset: str, value: str, name: str) -> DataFrame:
    """Add the completion date after each row: the last reset's, or else that of the first row after it with one.

    Only the last row before it that did anything tells whether a row finds the
    date empty: any other than a reset to nothing leaves one.  So one order
    serves all steps, and rows are sorted once.
    """
    does = F.when(F.col(reset) | F.col(value).isNotNull(), F.struct(F.col(value).alias("v")))
    before = F.last(does, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    settles = F.col(reset) | (F.col(value).isNotNull() & F.col("_before.v").isNull())
    date = F.last(F.when(settles, F.struct(F.col(value).alias("v"))), ignorenulls=True)
    rows = rows.select("*", before.alias("_before"))
    return rows.select("*", date.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .getField("v").alias(name)).drop("_before")


def _scan_chunks(tr: DataFrame) -> DataFrame:
    """Running state inside each (task, chunk), plus the same for the previous row.

    All windows share one order, so each (task, chunk) is sorted once.
    """
    order = Window.partitionBy("task_id", "chunk").orderBy(*ORDER)
    frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = _running_date(tr, order, "done_reset", "done_cand", "done_in")
    # Each field's last event carries its value and, for the stage, when it was set.
    at = F.when(F.col("op") != "seed", F.col("changed_at"))
    running = [F.last(F.when(F.col(f"{f}_ev"), F.struct(F.col(f"{f}_val").alias("v"), at.alias("at"))),
                      ignorenulls=True).over(frame).alias(f"{f}_in") for f in FIELDS]
    out = out.select("task_id", "chunk", *ORDER, "op", "sets_stage", "done_in", *running,
                     F.max("done_reset").over(frame).alias("was_reset"))
    return out.select(
        "*",
        F.lag(F.lit(1)).over(order).isNull().alias("first_in_chunk"),
        F.lag("stage_id_in").over(order).alias("prev_stage_in"),
        F.lag("was_reset").over(order).alias("prev_was_reset"),
        F.lag("done_in").over(order).alias("prev_done_in"))


def _chunk_prefixes(scanned: DataFrame) -> DataFrame:
    """State entering and leaving each chunk, from a running scan over chunk summaries."""
    last = F.max(F.struct(*ORDER, *[f"{f}_in" for f in FIELDS], "was_reset", "done_in")).alias("s")
    summary = scanned.groupBy("task_id", "chunk").agg(last).select(
        "task_id", "chunk", *[F.col(f"s.{f}_in").alias(f"{f}_sum") for f in FIELDS],
        F.col("s.was_reset").alias("has_reset"), F.col("s.done_in").alias("done_sum"),
        F.col("s.changed_at").alias("last_changed_at"), F.col("s.change_id").alias("last_change_id"))
    order = Window.partitionBy("task_id").orderBy("chunk")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = _running_date(summary, order, "has_reset", "done_sum", "done_cum").select(
        "task_id", "chunk", "last_changed_at", "last_change_id", "done_cum",
        *[F.last(f"{f}_sum", ignorenulls=True).over(running).alias(f"{f}_cum") for f in FIELDS],
        F.max("has_reset").over(running).alias("reset_cum"))
    return out.select("*", *[F.lag(f"{f}_cum").over(order).alias(f"{f}_pre") for f in FIELDS],
                      F.lag("done_cum").over(order).alias("done_pre"))


def _value(struct_col: Column, field: str) -> Column:
    v = struct_col.getField("v")
    return F.when(struct_col.isNull(), F.lit(True)).otherwise(v) if field == "active" else v


def _with_periods(df: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("done_date"), F.col("create_time"))
    return df.withColumn("x_year", period_year(d)).withColumn("x_quarter", period_quarter(d))


class Replay:
    """A replayed change log: per-change history and per-task final state."""

    def __init__(self, changes: DataFrame, chunk_unit: str = "day"):
        """``changes`` are de-duplicated change rows with a boolean ``closed`` column.

        Optional seed rows from :func:`seeds_from_tasks` set a task's state
        before its first change.  ``chunk_unit`` is the time bucket (``hour``,
        ``day``, ``month``...) that bounds how many of one task's changes are
        ordered together.
        """
        self._scanned = _scan_chunks(transitions(changes, chunk_unit).repartition("task_id", "chunk"))
        self._prefixes = _chunk_prefixes(self._scanned)

    def history(self, include_seeds: bool = False) -> DataFrame:
        """One row per change with the task's state after it and just before it.

        Besides the state columns: ``stage_entered_at`` (when the current stage
        was set), ``prev_stage_id``, ``prev_stage_entered_at`` and
        ``prev_done_date`` describe the state just before the change.
        """
        rows = self._scanned if include_seeds else self._scanned.where(F.col("op") != "seed")
        pre = self._prefixes.select("task_id", "chunk", *[f"{f}_pre" for f in FIELDS], "done_pre")
        j = rows.join(pre, ["task_id", "chunk"])
        state = {f: _value(F.coalesce(F.col(f"{f}_in"), F.col(f"{f}_pre")), f) for f in FIELDS}
        done = F.when(F.col("was_reset"), F.col("done_in")) \
                .otherwise(F.coalesce(F.col("done_pre"), F.col("done_in")))
        prev_stage_struct = F.when(F.col("first_in_chunk"), F.col("stage_id_pre")) \
                             .otherwise(F.coalesce(F.col("prev_stage_in"), F.col("stage_id_pre")))
        stage_struct = F.coalesce(F.col("stage_id_in"), F.col("stage_id_pre"))
        prev_done = (F.when(F.col("first_in_chunk"), F.col("done_pre"))
                     .when(F.col("prev_was_reset"), F.col("prev_done_in"))
                     .otherwise(F.coalesce(F.col("done_pre"), F.col("prev_done_in"))))
        out = j.select("task_id", "change_id", "changed_at", "op", "sets_stage",
                       *[state[f].alias(f) for f in FIELDS], done.alias("done_date"),
                       stage_struct.getField("at").alias("stage_entered_at"),
                       prev_stage_struct.getField("v").alias("prev_stage_id"),
                       prev_stage_struct.getField("at").alias("prev_stage_entered_at"),
                       prev_done.alias("prev_done_date"))
        return _with_periods(out)

    def effects(self) -> DataFrame:
        """What the log does to each task: per field the last value set, if any, and the completion date.

        Each field is a struct with the value in ``v``, NULL if no change set
        it.  Unless ``was_reset``, ``done_date`` only stands in for a missing one.
        """
        last = F.max(F.struct("chunk", *[f"{f}_cum" for f in FIELDS], "done_cum", "reset_cum",
                              "last_changed_at", "last_change_id")).alias("s")
        return self._prefixes.groupBy("task_id").agg(last).select(
            "task_id", *[F.col(f"s.{f}_cum").alias(f) for f in FIELDS], F.col("s.done_cum").alias("done_date"),
            F.col("s.reset_cum").alias("was_reset"), "s.last_changed_at", "s.last_change_id")

    def final_state(self) -> DataFrame:
        """One row per task: its state after its last change, and that change's id."""
        return _with_periods(self.effects().select(
            "task_id", *[_value(F.col(f), f).alias(f) for f in FIELDS], "done_date", "last_changed_at", "last_change_id"))


def replay_log(changes: DataFrame, stages: DataFrame, chunk_unit: str = "day") -> Replay:
    """De-duplicate a raw change log, flag closed stages and replay it."""
    return Replay(with_closed(dedupe_by_day(changes, chunk_unit), stages), chunk_unit)
