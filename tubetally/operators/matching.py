"""One-to-one matching of two sets of boxes on one image."""

from __future__ import annotations

import numpy as np

from tubetally.operators.metrics import iou_matrix


def match_boxes(one: list[list[float]], other: list[list[float]], min_iou: float = 0.5) -> list[tuple[int, int, float]]:
    """Pairs ``(i, j, iou)`` such that no box is in two of them.

    Pairs that overlap by ``min_iou`` at least are visited by falling overlap,
    those that overlap alike by ``i``, then ``j``; a pair counts when neither
    box has been matched before. Boxes are corners ``x1, y1, x2, y2``.
    """
    if not one or not other:
        return []
    ious = iou_matrix(np.array(one, np.float64), np.array(other, np.float64))
    i, j = np.nonzero(ious >= min_iou)
    order = np.lexsort((j, i, -ious[i, j]))
    free_one, free_other = np.ones(len(one), bool), np.ones(len(other), bool)
    matched = []
    for a, b in zip(i[order].tolist(), j[order].tolist(), strict=True):
        if free_one[a] and free_other[b]:
            free_one[a] = free_other[b] = False
            matched.append((a, b, float(ious[a, b])))
    return matched
