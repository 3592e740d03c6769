"""Binary masks as horizontal runs, and 8-connected components over runs.

A run is ``(y, x_start, x_end)`` with ``x_end`` one past the last pixel. Two
runs in adjacent rows touch (by a side or a corner) when
``a.x_start <= b.x_end`` and ``b.x_start <= a.x_end``; connected components
are then found with union-find over the touching pairs, which costs about as
much as the number of runs rather than the number of pixels.
"""

from __future__ import annotations

import numpy as np


def mask_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal horizontal runs of true pixels, in row-major order."""
    if mask.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    padded = np.zeros((mask.shape[0], mask.shape[1] + 2), dtype=np.int8)
    padded[:, 1:-1] = mask
    d = np.diff(padded, axis=1)
    starts = np.argwhere(d == 1)
    ends = np.argwhere(d == -1)
    return starts[:, 0], starts[:, 1], ends[:, 1]


def value_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero values: ``(y, x_start, x_end, value)``."""
    h, w = labels.shape
    if labels.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty
    change = np.ones((h, w), dtype=bool)
    change[:, 1:] = labels[:, 1:] != labels[:, :-1]
    ys, xs = np.nonzero(change)
    vals = labels[ys, xs]
    nxt = np.empty_like(xs)
    nxt[:-1] = np.where(ys[1:] == ys[:-1], xs[1:], w)
    if len(xs):
        nxt[-1] = w
    keep = vals != 0
    return ys[keep], xs[keep], nxt[keep], vals[keep]


def _find(parent: list[int], i: int) -> int:
    root = i
    while parent[root] != root:
        root = parent[root]
    while parent[i] != root:
        parent[i], i = root, parent[i]
    return root


def count_components(ys: np.ndarray, x0: np.ndarray, x1: np.ndarray) -> int:
    """Number of 8-connected components formed by runs (sorted row-major)."""
    n = len(ys)
    if n == 0:
        return 0
    parent = list(range(n))
    # For each run, the runs of the next row: indices [lo, hi) of that row.
    next_lo = np.searchsorted(ys, ys + 1, side="left")
    next_hi = np.searchsorted(ys, ys + 1, side="right")
    components = n
    for a in range(n):
        lo, hi = next_lo[a], next_hi[a]
        if lo >= hi:
            continue
        # runs of a row are disjoint and sorted, so x_end is sorted too
        first = lo + np.searchsorted(x1[lo:hi], x0[a], side="left")
        last = lo + np.searchsorted(x0[lo:hi], x1[a], side="right")
        for b in range(first, last):
            ra, rb = _find(parent, a), _find(parent, b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                components -= 1
    return components


def label_runs(ys: np.ndarray, x0: np.ndarray, x1: np.ndarray) -> np.ndarray:
    """Component label (smallest run index of the component) of every run."""
    n = len(ys)
    parent = list(range(n))
    next_lo = np.searchsorted(ys, ys + 1, side="left")
    next_hi = np.searchsorted(ys, ys + 1, side="right")
    for a in range(n):
        lo, hi = next_lo[a], next_hi[a]
        if lo >= hi:
            continue
        first = lo + np.searchsorted(x1[lo:hi], x0[a], side="left")
        last = lo + np.searchsorted(x0[lo:hi], x1[a], side="right")
        for b in range(first, last):
            ra, rb = _find(parent, a), _find(parent, b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return np.array([_find(parent, i) for i in range(n)], dtype=np.int64)


def component_boxes(mask: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Per 8-connected component: ``(x1, y1, x2, y2, area)`` with exclusive x2, y2."""
    ys, x0, x1 = mask_runs(mask)
    if len(ys) == 0:
        return []
    labels = label_runs(ys, x0, x1)
    out = []
    for lab in np.unique(labels):
        sel = labels == lab
        out.append(
            (int(x0[sel].min()), int(ys[sel].min()), int(x1[sel].max()), int(ys[sel].max()) + 1, int((x1[sel] - x0[sel]).sum()))
        )
    return out


def roi_from_runs(ys, x0, x1, width: int, height: int, margin: int = 5):
    """Padded, clamped box round all runs (``x2 <= W-1``, ``y2 <= H-1``), or None."""
    if len(ys) == 0:
        return None
    return (
        max(int(x0.min()) - margin, 0),
        max(int(ys.min()) - margin, 0),
        min(int(x1.max()) - 1 + 1 + margin, width - 1),
        min(int(ys.max()) + 1 + margin, height - 1),
    )
