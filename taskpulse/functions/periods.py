"""Calendar reporting periods: year and quarter of a timestamp, and their labels."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def period_year(ts) -> Column:
    return F.year(_col(ts))


def period_quarter(ts) -> Column:
    """Quarter as the string '1'..'4'; NULL when the timestamp is NULL."""
    return F.quarter(_col(ts)).cast("string")


def quarter_label(quarter="quarter") -> Column:
    """'Q1'..'Q4', or 'Undefined' for the NULL quarter of archive rows."""
    return F.coalesce(F.concat(F.lit("Q"), _col(quarter)), F.lit("Undefined"))


def period_label(year="year", quarter="quarter") -> Column:
    """Pivot column label such as 2024_Q3 or 2024_Undefined; never NULL.

    A NULL year (a task with neither dates nor a year in its stage name) reads
    'Undefined' as well, so it never becomes a column named ``null``.
    """
    year_text = F.coalesce(_col(year).cast("string"), F.lit("Undefined"))
    return F.concat(year_text, F.lit("_"), quarter_label(quarter))


def seconds_since_1970(ts) -> Column:
    """A zoneless time as a number that grows with it in every session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (_col(ts) - epoch).cast("interval second").cast("decimal(20,6)")


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one zoneless time to another, the same in every session time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)")


def hours_between(start: str, end: str) -> Column:
    return seconds_between(start, end).cast("double") / 3600
