"""Forecast when open tasks will be finished, from what was finished in past weeks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

#: Sums of outputs that are told apart.  With more open tasks, sums are kept in steps of several tasks.
MOST_CELLS = 1 << 17


def _distribution(outputs: np.ndarray, cells: int, step: int) -> np.ndarray:
    """Probability of each sum below ``cells`` steps after one week; a sum between two steps is shared out by distance."""
    low, part = np.divmod(outputs, step)
    found = np.zeros(cells)
    for place, share in ((low, 1 - part / step), (low + 1, part / step)):
        np.add.at(found, place[place < cells], share[place < cells] / outputs.size)
    return found


def _sum_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distribution of the sum of two independent numbers, without sums that reach the end."""
    size = 1 << (2 * a.size - 1).bit_length()
    return np.maximum(np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:a.size], 0)


def weeks_until(outputs: list[int], tasks: int, chances: list[float]) -> list[int | None]:
    """For each chance, the fewest weeks after which ``tasks`` are finished with at least that probability.

    Every week has one of the ``outputs``, drawn at random.  The distribution of
    their sum is doubled from one week to two, four and so on until it is likely
    enough to reach the number of tasks; the weeks are then found by bisection.
    """
    outputs = np.asarray(outputs, np.int64)
    if not outputs.any():
        return [None] * len(chances)
    step = math.ceil(tasks / MOST_CELLS)
    powers = [_distribution(outputs, math.ceil(tasks / step), step)]
    while powers[-1].sum() > 1 - max(chances):
        powers.append(_sum_of(powers[-1], powers[-1]))
    found = []
    for chance in chances:
        weeks, reached = 0, None
        for k in range(len(powers) - 1, -1, -1):
            longer = powers[k] if reached is None else _sum_of(reached, powers[k])
            if longer.sum() > 1 - chance + 1e-9:
                weeks, reached = weeks + (1 << k), longer
        found.append(weeks + 1)
    return found


def forecast_weeks(outputs: Column, tasks: Column, chances: list[float]) -> Column:
    """:func:`weeks_until` over an array column of weekly outputs and a column of open tasks."""
    def run(weekly: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([weeks_until(o, n, chances) for o, n in zip(weekly, count)])

    return F.pandas_udf(run, "array<long>")(outputs, tasks)
