"""An R-tree over count vectors that bounds how much two sets can share.

A set's members are hashed into groups and the numbers of members by group are
its point. Two sets share at most the sum over groups of the smaller count. A
tree node keeps each coordinate's maximum and the smallest set size below it, so
the same sum over two nodes bounds every pair below them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

GROUPS = 128
#: Groups of the vectors that screen single pairs: enough to tell sets of many thousand members apart.
FINE_GROUPS = 1024
PAGE = 32  #: points of a leaf, and children of an inner node


def point(members: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Number of 64-bit hashes in each group (a power of two)."""
    return np.bincount((members & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Members that sets of sizes a and b share at least at this Jaccard similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _pages(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order points so that each page holds near ones: by size, then along the widest coordinate."""
    order = np.argsort(sizes, kind="stable")
    for at in range(0, len(order), PAGE * PAGE):
        run = order[at:at + PAGE * PAGE]
        widest = int(np.argmax(points[run].std(axis=0)))
        order[at:at + PAGE * PAGE] = run[np.argsort(points[run, widest], kind="stable")]
    return order


def _expand(pairs: np.ndarray, count: int) -> np.ndarray:
    """All child pairs below node pairs; a node paired with itself gives each child pair once."""
    a = pairs[:, :1] * PAGE + np.repeat(np.arange(PAGE), PAGE)
    b = pairs[:, 1:] * PAGE + np.tile(np.arange(PAGE), PAGE)
    keep = (a < count) & (b < count) & (a <= b)
    return np.column_stack([a[keep], b[keep]])


def close_pairs(points: np.ndarray, sizes: np.ndarray, percent: int, block: int = 64,
                wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Row pairs whose count vectors allow a Jaccard similarity of ``percent``: all such pairs.

    With ``wanted``, only those for whose rows it returns true; the others' vectors are not read.
    """
    order = _pages(points, sizes)
    levels = [(points[order], sizes[order])]
    while len(levels[-1][1]) > 1:
        tops, least = levels[-1]
        starts = np.arange(0, len(least), PAGE)
        levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts)))
    pairs = np.zeros((1, 2), np.int64)
    for tops, least in reversed(levels[:-1]):
        kept = []
        for at in range(0, len(pairs), block):
            some = _expand(pairs[at:at + block], len(least))
            a, b = some.T
            if tops is levels[0][0]:  # points: sizes alone rule many out before vectors are read
                low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
                some = some[(a != b) & (100 * low >= percent * high)]
                if wanted:
                    some = some[wanted(*order[some].T)]
                a, b = some.T
            shared = np.minimum(tops[a], tops[b]).sum(axis=1)
            kept.append(some[shared >= needed(least[a], least[b], percent)])
        pairs = np.concatenate(kept) if kept else np.zeros((0, 2), np.int64)
    return order[pairs] if len(levels) > 1 else np.zeros((0, 2), np.int64)
