"""Classify workflow stages once, before any join with tasks.

Stages are a small dimension: every regular expression runs once per stage
here, and the result is broadcast to the task scan instead of being evaluated
on each joined row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taskpulse.functions import norm, stage_year, archive_year

STATUSES = ("done", "backlog", "todo", "in_progress")


def closed_flag(stages: DataFrame):
    """Closed for the lifecycle: ``is_closed`` if the column exists, else ``fold``, else false.

    A NULL flag reads as false; ``fold`` is consulted only when ``is_closed`` is
    absent from the schema, never to fill a NULL ``is_closed``.
    """
    if "is_closed" in stages.columns:
        return F.coalesce(F.col("is_closed"), F.lit(False))
    if "fold" in stages.columns:
        return F.coalesce(F.col("fold"), F.lit(False))
    return F.lit(False)


def status_of(is_done, normalized):
    """Done first, then the 'backlog' and 'to do' prefixes, else in progress."""
    return (F.when(is_done, F.lit("done"))
            .when(normalized.startswith("backlog"), F.lit("backlog"))
            .when(normalized.startswith("to do"), F.lit("todo"))
            .otherwise(F.lit("in_progress")))


def classify_stages(stages: DataFrame) -> DataFrame:
    """One row per stage with its name year, archive year, closed and done flags and status."""
    n = norm("stage_name")
    closed = closed_flag(stages)
    out = (stages
           .withColumn("norm", n)
           .withColumn("stage_year", stage_year("stage_name"))
           .withColumn("archive_year", archive_year("stage_name"))
           .withColumn("is_archive", F.col("archive_year").isNotNull())
           .withColumn("closed", closed))
    out = out.withColumn("is_done", F.col("is_archive") | F.col("closed"))
    out = out.withColumn("status", status_of(F.col("is_done"), F.col("norm")))
    return out.select("stage_id", "stage_name", "stage_year", "archive_year", "is_archive",
                      "closed", "is_done", "status", "norm")


def reporting_stages(stages: DataFrame) -> DataFrame:
    """Stage attributes the KPI needs; reporting requires the ``is_closed`` column.

    Done for reporting means an archive stage or ``is_closed`` true; ``fold``
    plays no part here.
    """
    if "is_closed" not in stages.columns:
        raise ValueError("stages has no is_closed column; the KPI cannot tell done stages")
    classified = classify_stages(stages.select("stage_id", "stage_name", "is_closed"))
    return classified.select("stage_id", "norm", "stage_year", "is_archive", "closed",
                             "is_done", "status")


def closed_stages(stages: DataFrame) -> DataFrame:
    """Ids of stages that count as closed when a task enters them."""
    return stages.where(closed_flag(stages)).select("stage_id").distinct()
