"""Find linked sets with a tree of token bitmaps.

Leaves are the sets, each with a bitmap of its hashed tokens.  A node above
holds the OR of its children's bitmaps and their range of sizes.  Two nodes
are walked down together, and a pair is left as soon as the largest overlap
that any two of its sets could have is too small, or when all their sets are
already known to be linked with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 15


@dataclass
class Level:
    """Nodes of one height: bitmaps, size ranges, tokens hidden by shared bits, and the component if there is one."""

    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    component: np.ndarray


def _leaves(sets: list[np.ndarray], component: np.ndarray) -> Level:
    sizes = np.array([s.size for s in sets])
    width = int(min(16384, max(256, 2 ** np.ceil(np.log2(2 * sizes.max())))))
    on = np.zeros((len(sets), width), bool)
    on[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(width)] = True
    return Level(np.packbits(on, axis=1).view(np.uint64), sizes, sizes, sizes - on.sum(axis=1), component)


def _above(level: Level) -> Level:
    first = np.arange(0, len(level.smallest), FAN_OUT)
    low, high = (f.reduceat(level.component, first) for f in (np.minimum, np.maximum))
    return Level(np.bitwise_or.reduceat(level.bits, first, axis=0),
                 np.minimum.reduceat(level.smallest, first), np.maximum.reduceat(level.largest, first),
                 np.maximum.reduceat(level.hidden, first), np.where((low == high), low, -1))


def _can_link(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below ``a`` and ``b`` could reach the similarity.

    Of the tokens that two sets share, each sets a common bit or is hidden
    behind another token of its set.
    """
    shared = np.concatenate([
        np.bitwise_count(level.bits[a[k:k + PAIRS_AT_ONCE]] & level.bits[b[k:k + PAIRS_AT_ONCE]]).sum(axis=1, dtype=np.int64)
        for k in range(0, a.size, PAIRS_AT_ONCE)] or [np.empty(0, np.int64)])
    most = np.minimum(shared + np.minimum(level.hidden[a], level.hidden[b]),
                      np.minimum(level.largest[a], level.largest[b]))
    apart = (level.component[a] != level.component[b]) | (level.component[a] < 0)
    return apart & ((100 + percent) * most >= percent * (level.smallest[a] + level.smallest[b]))


def candidate_pairs(sets: list[np.ndarray], component: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose sets may link and aren't in one component yet."""
    levels = [_leaves(sets, component)]
    while len(levels[-1].smallest) > 1:
        levels.append(_above(levels[-1]))
    a = b = np.zeros(1, np.int64)
    for level in levels[-2::-1]:
        step = np.arange(FAN_OUT)
        a, b = (np.broadcast_to(x, (a.size, FAN_OUT, FAN_OUT)).ravel() for x in
                ((a * FAN_OUT)[:, None, None] + step[None, :, None], (b * FAN_OUT)[:, None, None] + step[None, None, :]))
        n = len(level.smallest)
        real = (a < n) & (b < n) & ((a < b) if level is levels[0] else (a <= b))
        a, b = a[real], b[real]
        keep = _can_link(level, a, b, percent)
        a, b = a[keep], b[keep]
    return (a, b) if len(sets) > 1 else (a[:0], b[:0])


def _linked_with(pivot: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.array([o.size for o in others])
    tokens = np.concatenate(others)
    at = np.minimum(np.searchsorted(pivot, tokens), pivot.size - 1)
    common = np.add.reduceat((pivot[at] == tokens).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (pivot.size + sizes - common)


def linked_components(sets: list[np.ndarray], percent: int, component: np.ndarray | None = None) -> np.ndarray:
    """Number the connected components of the similarity links between non-empty sets.

    Sets are sorted arrays of distinct tokens.  Two link when ``100 * shared >=
    percent * union``.  Sets that share a number in ``component`` are taken as
    linked already.  Every other pair that may still join two components is
    compared exactly.
    """
    order = np.lexsort(([s[0] for s in sets], [s.size for s in sets]))
    sets = [sets[k] for k in order]
    component = np.arange(len(sets)) if component is None else component[order].copy()

    def join(pivot: int, others: np.ndarray) -> None:
        linked = others[_linked_with(sets[pivot], [sets[k] for k in others], percent)]
        component[np.isin(component, component[linked])] = component[pivot]

    others = np.flatnonzero(component != component[len(sets) // 2])
    if others.size:  # one comparison with the middle set settles most of a group of near copies
        join(len(sets) // 2, others)
    a, b = candidate_pairs(sets, component, percent)
    while a.size:
        pivot = np.bincount(np.concatenate([a, b])).argmax()
        here = (a == pivot) | (b == pivot)
        join(pivot, np.where(a[here] == pivot, b[here], a[here]))
        left = ~here & (component[a] != component[b])
        a, b = a[left], b[left]
    result = np.empty(len(sets), np.int64)
    result[order] = component
    return result
