"""Derived measures."""

from pyspark.sql import Column, functions as F


def done_pct(done="done_count", total="total_count") -> Column:
    """Completion percentage: done divided by total, then times 100; 0 for an empty total.

    Dividing first keeps the result identical to the SQL form ``done / total * 100``.
    """
    done = F.col(done) if isinstance(done, str) else done
    total = F.col(total) if isinstance(total, str) else total
    ratio = F.try_divide(done.cast("double"), total.cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))
